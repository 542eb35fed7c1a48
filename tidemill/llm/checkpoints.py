"""Cutting lineage in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemill.session import shared_folder


# whether Spark deletes a query's shuffle files at its end, not when the driver collects its garbage
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the checkpoint folder.

    Later steps then read the same rows, also after an executor is lost.  What was shuffled
    on the way is of no more use and leaves the disks at once.
    """
    shared_folder(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        # the setting holds for queries planned from now on, so not for df itself
        return df.select("*").checkpoint()
    finally:
        conf.set(_CLEAN_UP, before)
