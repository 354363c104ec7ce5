"""The invoice listing of a window and its reconciliation with detail fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import json as J
from ledgerstar.sources.detail_fetches import detail_fetch_status
from ledgerstar.sources.list_pages import object_records


def invoice_listing_window(pages: DataFrame, entity: str = "salesInvoice") -> DataFrame:
    """Distinct listed invoice ids with the number and date of their last listing."""
    recs = object_records(pages, entity)
    rec = F.col("rec")
    listed = recs.select(
        J.integer(rec, "id").alias("invoice_id"),
        F.struct("page", "position").alias("_at"),
        J.text(rec, "number").alias("invoice_number"),
        J.day_first_date(rec, "transDate").alias("trans_date"),
    ).where(F.col("invoice_id").isNotNull())
    return listed.groupBy("invoice_id").agg(
        F.max_by(F.struct("invoice_number", "trans_date"), F.col("_at")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("listings"),
    ).select("invoice_id", "_last.invoice_number", "_last.trans_date", "listings")


def listing_fetch_gap(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Ids listed but never usable, and ids fetched but never listed."""
    listed = invoice_listing_window(pages).select("invoice_id", F.lit(True).alias("_listed"))
    status = detail_fetch_status(fetches).select("invoice_id", "attempts", "usable")
    j = listed.join(status, "invoice_id", "full_outer")
    gap = (F.when(F.col("_listed").isNull(), "not_listed")
           .when(F.col("attempts").isNull(), "not_fetched")
           .when(~F.col("usable"), "unusable"))
    return j.select("invoice_id", gap.alias("gap"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts")) \
        .where(F.col("gap").isNotNull())
