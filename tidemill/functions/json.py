"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` gives NULL for NULL, empty, cut-short or otherwise invalid
text.  Each field is read with its JSON type checked, so a quoted number is not
an integer and ``1.9`` is not an integer either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.parse import strict_integer, strict_timestamp_ntz

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text -> VARIANT, NULL when the whole text is not one valid JSON value.

    The parser stops after the first value, whatever follows.  The text is therefore
    parsed as the first of two elements of an array, and the second, a hash of the
    text, must come out as it went in and be the last.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(both, "$[1]", "bigint") == mark) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value (OBJECT<...>, ARRAY<...>, BIGINT, STRING, VOID, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def has_field(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def integer_field(v: Column, key: str, type_name: str = "int") -> Column:
    """A JSON integer that fits ``type_name``; NULL for any other type or when absent."""
    f = field(v, key)
    return F.when(json_type(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", type_name))


def string_field(v: Column, key: str) -> Column:
    """A JSON string; NULL for any other type or when absent."""
    f = field(v, key)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def timestamp_text_field(v: Column, key: str) -> Column:
    """A JSON string in ``yyyy-MM-dd HH:mm:ss`` form -> TIMESTAMP_NTZ, else NULL."""
    return strict_timestamp_ntz(string_field(v, key))


def lenient_integer(f: Column, type_name: str = "bigint") -> Column:
    """Any JSON value -> integer: fractions truncate toward zero, integer text parses,
    anything else (null, other text, booleans, objects) gives 0."""
    t = json_type(f)
    as_number = (F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(f, "$", type_name))
                 .when(t.startswith("DECIMAL"),
                       # the digits before the point: a cast would round long fractions
                       F.regexp_extract(F.try_variant_get(f, "$", "string"), "^-?[0-9]+", 0)
                       .try_cast(type_name))
                 .when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(f, "$", "double")
                       .try_cast(type_name))
                 .when(t == "STRING", strict_integer(F.try_variant_get(f, "$", "string"),
                                                     type_name)))
    return F.coalesce(as_number, F.lit(0).cast(type_name))


def text_or_json(f: Column) -> Column:
    """The text of a JSON string, or the JSON text of any other value (null -> 'null')."""
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string")) \
            .otherwise(F.to_json(f))
