"""Mixing document sources to target weights by weighted fair queueing.

Every source queues its documents in a fixed shuffled order, once per allowed
repeat.  A queued document's virtual finish time is the number of its source's
words up to and including it, divided by the source's weight.  Serving all
queues in the order of finish time and stopping at the total budget gives each
source its weighted share; a source that runs out leaves the rest to the others.

Only ids, sources and sizes are sorted; texts are read once, for their size.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.tables import corpus_table, saved
from ledgerstar.operators.ranking import running_total_within

WORD = r"[^\x20\x09-\x0D]+"
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights dealt to the sources in code-point order, null last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                                               (place - 1) % len(cycle) + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's share of the budget: source, source_size, weight, target.

    Shares follow the weights; none is above ``max_repeats`` times the source's
    size, and what a full source cannot take is shared among the others by
    weight.  That is min(limit, weight * level) for the one level that spends
    the budget.  With sources in the order of limit / weight, every prefix taken
    as full gives a lower bound of the level, and the right prefix reaches it.
    ``sizes`` has one row per source.
    """
    s = sizes.join(F.broadcast(weights.withColumnRenamed("source", "_s")),
                   F.col("source").eqNullSafe(F.col("_s"))).drop("_s") \
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(every) * F.lit(budget_share)
    level = F.max("_level").over(every)
    return s.withColumn("_level", (budget - full) / open_weight) \
        .select("source", "source_size", "weight",
                F.least("_limit", F.col("weight") * level).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame | None = None,
                budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS,
                key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often each document goes into the mix: one row per row of ``docs``.

    Returns ``key`` (the columns that name a document), source, size (words), source_size, target (of the source, in
    words), copies and taken (size * copies).  ``weights`` (source, weight > 0)
    defaults to ``cyclic_weights``.

    A null source is a source of its own; null and empty texts have size 0 and
    take nothing from the budget.  Repeated rows are separate documents.  The
    order is a hash of ``key``, so reruns agree; the last document is taken if at
    least half of it fits the budget.  Other columns of ``docs`` are ignored.  An
    empty table gives an empty result.
    """
    sized = saved(docs.select(*key, F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights if weights is not None
                                   else cyclic_weights(sizes), budget_share, max_repeats),
                    "mix-targets")
    queued = running_total_within(
        spark, sized.withColumn("_shuffled", F.xxhash64(F.lit("mix"), *key)),
        "source", ["_shuffled", *key, "size"], "size", total="_served", position="_place")
    t = F.broadcast(targets.withColumnRenamed("source", "_s"))  # one row per source
    queued = saved(queued.join(t, F.col("source").eqNullSafe(F.col("_s"))).select(
        *key, "source", "size", "source_size", "target", "weight", "_served"), "mix-queues")

    def finish(repeat) -> Column:
        return (F.col("_served") + repeat * F.col("source_size")) / F.col("weight")

    repeats = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    served = running_total_within(
        spark, queued.filter("size > 0").select("size", "_served", "source_size", "weight",
                                                repeats.alias("_repeat"))
        .select("size", finish(F.col("_repeat")).alias("_finish"), F.lit(0).alias("_all")),
        "_all", ["_finish", "size"], "size", total="_total", position="_place")
    budget = sizes.agg((F.sum("source_size") * F.lit(budget_share)).alias("budget"))
    last = served.filter(F.col("_total") - F.col("size") / 2 <= budget.scalar()) \
        .agg(F.max("_finish"))
    copies = sum((F.when(finish(F.lit(r)) <= F.col("_last"), 1).otherwise(0)
                  for r in range(max_repeats)), F.lit(0))
    return queued.withColumn("_last", last.scalar()) \
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0)) \
        .select(*key, "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: words each document and source contribute."""
    return mix_sources(spark, corpus_table(spark, tables_dir, "documents"))
