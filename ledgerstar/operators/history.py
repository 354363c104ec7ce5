"""Change capture and type-2 history of the customer master.

The stored master and the new extract meet in one full outer join on id;
every column except the extraction time is compared NULL-safely, giving the
change kind and the names of the changed columns in one pass.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.dates import ts_lit
from ledgerstar.schemas import Table


def compared_columns(spec: Table) -> list[str]:
    return [c for c in spec.columns if c not in (spec.key, "extracted_at")]


def master_changes(stored: DataFrame, incoming: DataFrame, spec: Table) -> DataFrame:
    """One row per id: change ('insert', 'delete', 'update' or NULL when
    unchanged), changed_columns, and both sides' rows as structs."""
    cols = compared_columns(spec)
    s = stored.select(F.col(spec.key).alias("id"), F.struct(*spec.columns).alias("old"))
    i = incoming.select(F.col(spec.key).alias("id"), F.struct(*spec.columns).alias("new"))
    j = s.join(i, "id", "full_outer")
    diffs = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                      for c in sorted(cols)])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(F.size(changed) > 0, "update"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return j.select("id", change.alias("change"),
                    F.when(both, changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"), "old", "new")


def master_change_capture(stored: DataFrame, incoming: DataFrame, spec: Table) -> DataFrame:
    return master_changes(stored, incoming, spec).where(F.col("change").isNotNull()) \
        .select("id", "change", "changed_columns")


HISTORY_COLUMNS = ("name", "category_name", "branch_id")
VERSION_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


def scd2_start(stored: DataFrame, spec: Table) -> DataFrame:
    """Initial history: every stored row is version 1, valid from its
    extraction time and still open."""
    return stored.select(*spec.columns, F.lit(1).alias("version"),
                         F.col("extracted_at").alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                         F.lit(True).alias("is_current"))


def scd2_apply(history: DataFrame, incoming: DataFrame, spec: Table,
               refreshed_at: dt.datetime) -> DataFrame:
    """Apply one refresh to a type-2 history of full rows.

    The current versions are compared with the extract: an update closes the
    current version at the refresh time and opens the next one; an insert (a
    new id, or one that returns after a delete) opens the next version number;
    a delete closes the current version.  Unchanged ids and closed versions
    are kept as they are.
    """
    at = ts_lit(refreshed_at)
    current = history.where("is_current").select(*spec.columns)
    ch = master_changes(current, incoming, spec)
    closing = ch.where(F.col("change").isin("update", "delete")) \
        .select(F.col("id").alias("_close_id"), F.lit(True).alias("_close"))
    key = spec.key
    kept = history.join(closing, (F.col(key) == F.col("_close_id")) & F.col("is_current"),
                        "left")
    kept = kept.select(
        *spec.columns, "version", "valid_from",
        F.when(F.col("_close").isNotNull(), at).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_close").isNull()).alias("is_current"))
    top = history.groupBy(F.col(key).alias("_top_id")).agg(F.max("version").alias("_top"))
    opened = ch.where(F.col("change").isin("insert", "update")) \
        .select("id", *[F.col(f"new.{c}").alias(c) for c in spec.columns if c != key]) \
        .withColumnRenamed("id", key) \
        .join(top, F.col(key) == F.col("_top_id"), "left") \
        .select(*spec.columns,
                (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("version"),
                at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                F.lit(True).alias("is_current"))
    return kept.unionByName(opened)


def scd2_view(history: DataFrame, spec: Table) -> DataFrame:
    """The published projection: key, version, the tracked attributes and the
    validity interval."""
    return history.select(F.col(spec.key).alias("id"), F.col("version").cast("int"),
                          *HISTORY_COLUMNS, "valid_from", "valid_to", "is_current")


def scd2_history(stored: DataFrame, incoming: DataFrame, spec: Table,
                 refreshed_at: dt.datetime) -> DataFrame:
    """Customer versions with validity intervals after one refresh of the
    stored master."""
    return scd2_view(scd2_apply(scd2_start(stored, spec), incoming, spec, refreshed_at), spec)


def sales_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Invoices added, removed, moved or amended between two states of the header table.

    An invoice's place is its month and currency.  One row per place and change, with
    the number of invoices and what they change in the place's invoiced and open amounts.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        place = F.struct(F.year("trans_date").alias("year"), F.month("trans_date").alias("month"),
                         "currency_code")
        amounts = [F.coalesce(c, F.lit(0).cast("decimal(22,6)")).alias(c)
                   for c in ("total_amount", "outstanding")]
        return df.select("invoice_id", F.struct(place.alias("place"), *amounts).alias(name))

    def change(name: str, place: str, sign: tuple[int, int]) -> Column:
        parts = [reduce(Column.__add__, [F.coalesce(F.col(f"{s}.{c}") * k, F.lit(0))
                                         for s, k in zip(("old", "new"), sign) if k])
                 .cast("decimal(38,6)").alias(c) for c in ("total_amount", "outstanding")]
        return F.struct(F.col(f"{place}.place").alias("place"), F.lit(name).alias("change"), *parts)

    both = side(before, "old").join(side(after, "new"), "invoice_id", "full_outer")
    moved = ~F.col("old.place").eqNullSafe(F.col("new.place"))
    changes = F.when(F.col("old").isNull(), F.array(change("added", "new", (0, 1)))) \
        .when(F.col("new").isNull(), F.array(change("removed", "old", (-1, 0)))) \
        .when(moved, F.array(change("moved_out", "old", (-1, 0)), change("moved_in", "new", (0, 1)))) \
        .when((F.col("old.total_amount") != F.col("new.total_amount"))
              | (F.col("old.outstanding") != F.col("new.outstanding")),
              F.array(change("amended", "new", (-1, 1))))
    return both.select(F.inline(changes)).groupBy("place", "change").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total_amount").cast("decimal(38,6)").alias("total_change"),
        F.sum("outstanding").cast("decimal(38,6)").alias("outstanding_change")) \
        .select("place.*", "change", "invoices", "total_change", "outstanding_change")
