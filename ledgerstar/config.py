"""Run parameters and session settings shared by every job."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default calendar of the date dimension: start included, end excluded.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2110, 12, 31)


@dataclass(frozen=True)
class RunParams:
    """The parameters of one pipeline run.

    The clock is always an argument, so that a rerun with the same parameters
    writes identical tables.
    """

    window_start: dt.date = dt.date(2026, 12, 1)
    window_end: dt.date = dt.date(2026, 12, 31)
    run_ts: dt.datetime = dt.datetime(2027, 1, 4, 2, 15, 0)
    as_of: dt.date = dt.date(2026, 12, 28)
    age_as_of: dt.date = dt.date(2027, 1, 4)
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    # Folder of the lasting warehouse that load runs build on; None: a new one.
    warehouse: str | None = None


DEFAULT_RUN = RunParams()

# Settings a job relies on.  They only change how Spark plans and executes,
# never what a query returns.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes (UTC wall clock, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``).  Jobs write their
    own tables below it, so it must be visible to every executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, DBFS, ...) before running jobs that write tables"
        )
    return found.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgerstar/{name}-{uuid.uuid4().hex[:12]}"
