"""Typed reads from parsed JSON (Spark VARIANT values).

The accounting API is loose: numbers arrive as text, objects where text is
expected, booleans as text.  The rules here give each declared column type one
meaning:

* text is kept exactly; a JSON number or boolean becomes its text, an object or
  array gives NULL;
* integers come from JSON integers or integer text;
* decimals come from JSON numbers or numeric text, rounded half-up to 6
  places, NULL when they do not fit decimal(22,6);
* booleans come only from JSON true and false;
* dates and printed times come from day-first text.

A parsed number no longer tells how it was written; where its text matters, parse
``exact_numbers`` of the JSON instead.

A missing, NULL or non-object step on the path gives NULL.  ``present`` tells a
value that was there (and so may have failed typing) from one that was absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.dates import parse_day_first, parse_day_first_time

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_NUMERIC_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What lies before the next number (strings as a whole), and the number.
_NEXT_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
                r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)")


def exact_numbers(json: Column) -> Column:
    """JSON text whose numbers are strings, written as they were: 1.50 becomes "1.50"."""
    return F.regexp_replace(json, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def _path(path: str) -> str:
    return "$" if not path else "$." + path


def value_at(v: Column, path: str) -> Column:
    """The variant at a path (SQL NULL when a step is missing)."""
    return F.try_variant_get(v, _path(path), "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON
    null), a numeric type name, or NULL for a missing value."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, path: str) -> Column:
    """True when the path holds a non-null JSON value."""
    at = value_at(v, path)
    return at.isNotNull() & ~F.coalesce(F.is_variant_null(at), F.lit(True))


def text(v: Column, path: str) -> Column:
    at = value_at(v, path)
    k = kind(at)
    return F.when(~k.isin("OBJECT", "ARRAY", "VOID"), F.try_variant_get(at, "$", "string"))


def integer(v: Column, path: str, dtype: str = "bigint") -> Column:
    at = value_at(v, path)
    k = kind(at)
    as_text = F.try_variant_get(at, "$", "string")
    ok = k.isin(*_INTEGER_TYPES) | ((k == "STRING") & as_text.rlike(_INTEGER_TEXT))
    return F.when(ok, F.try_variant_get(at, "$", dtype))


def decimal(v: Column, path: str, dtype: str = "decimal(22,6)") -> Column:
    at = value_at(v, path)
    k = kind(at)
    as_text = F.try_variant_get(at, "$", "string")
    numeric = k.isin(*_INTEGER_TYPES, "DECIMAL", "DOUBLE", "FLOAT")
    ok = numeric | ((k == "STRING") & as_text.rlike(_NUMERIC_TEXT))
    return F.when(ok, F.try_variant_get(at, "$", dtype))


def boolean(v: Column, path: str) -> Column:
    at = value_at(v, path)
    return F.when(kind(at) == "BOOLEAN", F.try_variant_get(at, "$", "boolean"))


def day_first_date(v: Column, path: str) -> Column:
    return parse_day_first(text(v, path))


def day_first_time(v: Column, path: str) -> Column:
    return parse_day_first_time(text(v, path))


def typed(v: Column, path: str, dtype: str) -> Column:
    """Read a path as a declared column type."""
    if dtype == "string":
        return text(v, path)
    if dtype in ("bigint", "int"):
        return integer(v, path, dtype)
    if dtype.startswith("decimal"):
        return decimal(v, path, dtype)
    if dtype == "boolean":
        return boolean(v, path)
    if dtype == "date":
        return day_first_date(v, path)
    if dtype == "timestamp_ntz":
        return day_first_time(v, path)
    raise ValueError(f"no JSON reading for type {dtype}")
