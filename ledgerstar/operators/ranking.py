"""Ordering and ranking without a single-task window.

A window partitioned by a key sorts all of that key's rows in one task; a hot
key then becomes one huge task.  Here rows are range-partitioned on the sort
order across all tasks instead, sorted within each partition, and numbered by
their position in the partition plus the rows of all earlier partitions.  The
positioned rows are checkpointed in the shared folder, so the counts and the
positions come from one materialised split even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _positioned(spark: SparkSession, df: DataFrame, order: list[Column]) -> DataFrame:
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    out = ranged.select("*", F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    # monotonically_increasing_id is (partition << 33) + position in the partition.
    return out.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)) \
        .drop("_mid")


def row_numbers(spark: SparkSession, df: DataFrame, order: list[Column],
                name: str = "row_no") -> DataFrame:
    """Gapless numbers 1..N over the whole frame in ``order``."""
    p = _positioned(spark, df, order)
    counts = p.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return p.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_part", "_pos", "_off")


def rank_desc_within(spark: SparkSession, df: DataFrame, group: str, value: str,
                     name: str = "rank") -> DataFrame:
    """SQL ``rank()`` of ``value`` descending within each ``group`` (NULL
    groups form their own group): equal values share a rank, the next skips."""
    # The other columns keep many equal values from falling to one task.
    order = [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last(),
             *[F.col(c) for c in df.columns if c not in (group, value)]]
    p = _positioned(spark, df, order)
    per = p.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_part", F.col(group).alias("_g"), "_first",
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    located = p.join(per, (p["_part"] == per["_part"]) & p[group].eqNullSafe(per["_g"])) \
        .select(*[p[c] for c in df.columns],
                (per["_off"] + p["_pos"] - per["_first"] + 1).alias("_gpos"))
    ties = located.groupBy(F.col(group).alias("_tg"), F.col(value).alias("_tv")) \
        .agg(F.min("_gpos").alias(name))
    out = located.join(ties, located[group].eqNullSafe(ties["_tg"])
                       & located[value].eqNullSafe(ties["_tv"]))
    return out.select(*[located[c] for c in df.columns], F.col(name).cast("int").alias(name))


def running_total_within(spark: SparkSession, df: DataFrame, group: str, order: list[str],
                         value: str, total: str = "running_total",
                         position: str = "seq_no") -> DataFrame:
    """Running sum of ``value`` and 1-based position within each ``group`` in
    ``order`` (ties broken by the order columns, which should be unique).

    The rows are range-partitioned on (group, order) over all tasks; each task
    holds one chunk of a group, so the window runs per (group, chunk) and the
    totals of earlier chunks are added from a table of one row per chunk.
    """
    cols = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    p = _positioned(spark, df, cols)
    in_chunk = Window.partitionBy(group, "_part").orderBy(*[F.col(c).asc_nulls_first()
                                                            for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.select("*", F.sum(value).over(in_chunk).alias("_run"),
                 F.count(F.lit(1)).over(in_chunk).alias("_cnt"))
    chunks = p.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_cp")).agg(
        F.sum(value).alias("_csum"), F.count(F.lit(1)).alias("_cn"))
    before = Window.partitionBy("_g").orderBy("_cp").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_g", "_cp",
                           F.coalesce(F.sum("_csum").over(before), F.lit(0)).alias("_off_sum"),
                           F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_off_n"))
    out = p.join(chunks, p[group].eqNullSafe(chunks["_g"]) & (p["_part"] == chunks["_cp"]))
    return out.select(*[p[c] for c in df.columns],
                      (F.col("_off_sum") + F.col("_run")).alias(total),
                      (F.col("_off_n") + F.col("_cnt")).cast("bigint").alias(position))
