"""CSV landing files: one folder per entity and run interval.

A landing is written with a header line and read back with the table's
declared schema, so codes keep leading zeros and text such as 'NA' or 'null'
stays text.  Values are quoted RFC-4180 style (a quote is doubled), outer
spaces are kept, line breaks (CR LF included) survive inside quoted values,
NULL is an empty field and an empty string a quoted empty field, and
timestamps keep their microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
}


# On read, an unquoted empty field (a NULL) is first turned into this NUL
# character and then into NULL, while a quoted empty field stays "".
_NULL_ON_READ = "\u0000"


def landing_name(entity: str, start: dt.date, end: dt.date | None = None) -> str:
    """``<entity>_<yyyyMMdd>`` or ``<entity>_<yyyyMMdd>_<yyyyMMdd>``."""
    name = f"{entity}_{start:%Y%m%d}"
    return name if end is None else f"{name}_{end:%Y%m%d}"


def land_csv(df: DataFrame, landing_root: str, name: str) -> str:
    """Write (or overwrite) a landing folder; returns its path."""
    path = f"{landing_root.rstrip('/')}/{name}"
    df.write.mode("overwrite").options(**_OPTIONS) \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("nullValue", "").option("emptyValue", '""') \
        .csv(path)
    return path


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landing with the declared schema; a missing landing is an error."""
    return spark.read.options(**_OPTIONS).schema(schema) \
        .option("multiLine", "true").option("mode", "FAILFAST") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("nullValue", _NULL_ON_READ).option("emptyValue", "") \
        .csv(path)
