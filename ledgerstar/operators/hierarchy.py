"""Category trees whose parents are referred to by name.

Each round climbs one level for every chain still open, as a join of the open
chains with the parent links; chains stop at a root (no parent, or a parent
name that matches no category) or when they revisit a category (a cycle).
The number of rounds is the depth of the deepest tree, and each round's
chains are checkpointed so the plan never grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_links(categories: DataFrame) -> DataFrame:
    """(kind, id, name, parent_id): the parent is the smallest id in the same
    kind whose name equals parent_name exactly."""
    by_name = categories.groupBy(F.col("kind").alias("_pkind"), F.col("name").alias("_pname")) \
        .agg(F.min("id").alias("parent_id"))
    return categories.join(by_name, (F.col("kind") == F.col("_pkind"))
                           & (F.col("parent_name") == F.col("_pname")), "left") \
        .select("kind", "id", "name", "parent_id")


def resolve(categories: DataFrame) -> DataFrame:
    """Root, depth, path and cycle flag of every category.

    ``categories`` has columns kind, id, name, parent_name.
    """
    links = parent_links(categories).cache()
    step = links.select(F.col("kind").alias("_k"), F.col("id").alias("_cur"),
                        F.col("name").alias("_cur_name"), F.col("parent_id").alias("_next"))
    chains = links.select("kind", "id", "name", F.col("id").alias("cur"),
                          F.array("id").alias("ids"), F.array("name").alias("names"))
    finished = []
    while True:
        moved = chains.join(step, (F.col("kind") == F.col("_k")) & (F.col("cur") == F.col("_cur")))
        state = moved.select(
            "kind", "id", "name", "ids", "names", "_next",
            F.when(F.col("_next").isNull(), "root")
            .when(F.array_contains("ids", F.col("_next")), "cycle").alias("_end"))
        state = state.checkpoint(eager=True)
        finished.append(state.where(F.col("_end").isNotNull())
                        .select("kind", "id", "name", "names", F.col("_end")))
        chains = state.where(F.col("_end").isNull()).join(
            step.select(F.col("_k"), F.col("_cur"), F.col("_cur_name")),
            (F.col("kind") == F.col("_k")) & (F.col("_next") == F.col("_cur"))) \
            .select("kind", "id", "name", F.col("_next").alias("cur"),
                    F.concat("ids", F.array("_next")).alias("ids"),
                    F.concat("names", F.array("_cur_name")).alias("names"))
        if chains.isEmpty():  # every chain ends at a root or in a cycle
            break
    done = finished[0]
    for f in finished[1:]:
        done = done.unionByName(f)
    cyc = F.col("_end") == "cycle"
    links.unpersist()
    return done.select(
        "kind", "id", "name",
        F.when(~cyc, F.element_at("names", -1)).alias("root_name"),
        F.when(~cyc, F.size("names") - 1).cast("int").alias("depth"),
        F.when(~cyc, F.reverse("names")).alias("path"),
        cyc.alias("in_cycle"))


def category_hierarchy(customer_categories: DataFrame, item_categories: DataFrame) -> DataFrame:
    cats = customer_categories.select(F.lit("customer").alias("kind"), "id", "name",
                                      "parent_name") \
        .unionByName(item_categories.select(F.lit("item").alias("kind"), "id", "name",
                                            "parent_name"))
    return resolve(cats)

