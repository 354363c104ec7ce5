"""An idempotent per-epoch sink for streaming aggregations in update mode.

Each micro-batch's updated rows are written to their own ``epoch=N`` folder,
overwriting it, so a batch replayed after a restart writes the same folder
again instead of adding a copy.  The current state of every key is its row
from the highest epoch.

``compact_state`` writes that current state as a snapshot covering every
epoch up to the newest one; readers then combine the newest snapshot with only
the epochs after it (partition-pruned), so reads stop growing with the
stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.sources.store import if_present


def epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def _epochs(spark: SparkSession, path: str) -> DataFrame | None:
    return if_present(
        lambda: spark.read.option("basePath", path).parquet(f"{path}/epoch=*"))


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    snaps = if_present(lambda: spark.read.option("basePath", f"{path}/snapshot")
                       .parquet(f"{path}/snapshot/upto=*"))
    if snaps is None:
        return None
    upto = snaps.select(F.max("upto")).first()[0]
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def latest_state(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The row of each key from its highest epoch (or from the newest snapshot
    when no later epoch updated it)."""
    names = [f.name for f in schema.fields]
    parts = []
    snap = _newest_snapshot(spark, path)
    start = -1
    if snap is not None:
        start, rows = snap
        parts.append(rows.select(*names, F.lit(start).cast("long").alias("epoch")))
    epochs = _epochs(spark, path)
    if epochs is not None:
        parts.append(epochs.where(F.col("epoch") > start)
                     .select(*names, F.col("epoch").cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact_state(spark: SparkSession, path: str, keys: list[str], schema) -> int | None:
    """Write the current state as a snapshot up to the newest epoch; returns
    that epoch (None when there is nothing to compact).  Run it between
    micro-batches or after a stream stops; earlier folders are left in place."""
    epochs = _epochs(spark, path)
    if epochs is None:
        return None
    upto = epochs.select(F.max("epoch")).first()[0]
    snap = _newest_snapshot(spark, path)
    if snap is not None and snap[0] >= upto:
        return snap[0]  # already compacted up to the newest epoch
    state = latest_state(spark, path, keys, schema)
    state.write.mode("errorifexists").parquet(f"{path}/snapshot/upto={upto}")
    return upto
