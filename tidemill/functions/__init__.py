"""Column expressions shared by the operators."""

from tidemill.functions.parse import (
    split_exact, strict_int, strict_integer, strict_long, strict_timestamp_ntz)
from tidemill.functions.time import (
    epoch_millis_to_ntz, epoch_seconds_to_ntz, ntz_to_epoch_seconds, window_start_seconds)

__all__ = [
    "split_exact", "strict_int", "strict_integer", "strict_long", "strict_timestamp_ntz",
    
    "epoch_millis_to_ntz", "epoch_seconds_to_ntz", "ntz_to_epoch_seconds",
    "window_start_seconds",
]
