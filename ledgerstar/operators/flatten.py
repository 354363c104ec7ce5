"""Flattening JSON records into typed rows of the raw tables.

The table specs in ``ledgerstar.schemas`` give each column's JSON path and
type; ``ledgerstar.functions.json`` gives each type one reading.  Every output
row also gets the run's extraction time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions import json as J
from ledgerstar.functions.dates import date_lit, ts_lit
from ledgerstar.schemas import Table
from ledgerstar.sources.detail_fetches import chosen_documents
from ledgerstar.sources.list_pages import object_records

# Source columns carried alongside flattened rows for tracing and tie-breaks.
TRACE = ["_page", "_position"]


def typed_columns(rec: Column, spec: Table, run_ts: dt.datetime,
                  overrides: dict[str, Column] | None = None) -> list[Column]:
    overrides = overrides or {}
    cols = []
    for f in spec.fields:
        if f.name in overrides:
            cols.append(overrides[f.name].cast(f.dtype).alias(f.name))
        elif f.name == "extracted_at":
            cols.append(ts_lit(run_ts).alias("extracted_at"))
        elif f.path:
            cols.append(J.typed(rec, f.path, f.dtype).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dtype).alias(f.name))
    return cols


def flatten_master(pages: DataFrame, spec: Table, run_ts: dt.datetime,
                   keep_trace: bool = False) -> DataFrame:
    """Typed rows of a master table from the list records of its entity."""
    recs = object_records(pages, spec.entity)
    trace = [F.col("page").alias("_page"), F.col("position").alias("_position")] \
        if keep_trace else []
    return recs.select(*typed_columns(F.col("exact"), spec, run_ts), *trace)


def flatten_invoice(fetches: DataFrame, run_ts: dt.datetime, age_as_of: dt.date) -> DataFrame:
    """One typed header row per chosen invoice document."""
    return invoice_headers(chosen_documents(fetches), run_ts, age_as_of)


def invoice_headers(docs: DataFrame, run_ts: dt.datetime, age_as_of: dt.date) -> DataFrame:
    """Typed header rows of chosen documents (``invoice_id, fetched_at, doc``)."""
    doc = F.col("doc")
    age = F.datediff(date_lit(age_as_of), J.day_first_date(doc, "transDate"))
    return docs.select(*typed_columns(doc, schemas.INVOICE, run_ts,
                                      {"invoice_age_days": age}))


def _line_elements(fetches: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    if docs is None:
        docs = chosen_documents(fetches)
    items = F.try_variant_get(F.col("doc"), "$.detailItem", "array<variant>")
    return docs.select("invoice_id", "doc", F.posexplode(items).alias("_pos", "line")) \
        .select("invoice_id", "doc", (F.col("_pos") + 1).cast("int").alias("position"), "line")


def explode_invoice_lines(fetches: DataFrame, run_ts: dt.datetime,
                          docs: DataFrame | None = None) -> DataFrame:
    """One typed line row per detailItem object of each chosen document
    (``docs`` may pass the chosen documents when they are already at hand)."""
    elems = _line_elements(fetches, docs).where(J.is_object(F.col("line")))
    doc = F.col("doc")
    return elems.select(*typed_columns(
        F.col("line"), schemas.INVOICE_DETAIL, run_ts,
        {"invoice_id": J.integer(doc, "id"), "invoice_number": J.text(doc, "number")}))


def line_rejects(fetches: DataFrame) -> DataFrame:
    """(invoice_id, position) of detailItem elements that are not JSON objects."""
    elems = _line_elements(fetches).where(~J.is_object(F.col("line")))
    return elems.select("invoice_id", "position")


def list_rejects(pages: DataFrame) -> DataFrame:
    from ledgerstar.sources.list_pages import list_records

    return list_records(pages).where(~J.is_object(F.col("rec"))) \
        .select("entity", "page", "position")


def reject_split(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every rejected record, line or fetch, with its reason."""
    from ledgerstar.sources.detail_fetches import fetch_outcomes

    lists = list_rejects(pages).select(
        F.lit("list").alias("source"), "entity", F.col("page").cast("bigint").alias("ref"),
        F.col("position").cast("int").alias("position"), F.lit("not_object").alias("reason"))
    outcomes = fetch_outcomes(fetches)
    failed = outcomes.where(~F.col("usable")).select(
        F.lit("detail").alias("source"), F.lit("invoice").alias("entity"),
        F.col("invoice_id").alias("ref"), F.lit(None).cast("int").alias("position"),
        F.when(F.col("http_status") != 200, "fetch_failed").otherwise("bad_json").alias("reason"))
    lines = line_rejects(fetches).select(
        F.lit("detail").alias("source"), F.lit("invoiceDetail").alias("entity"),
        F.col("invoice_id").alias("ref"), "position", F.lit("not_object").alias("reason"))
    return lists.unionByName(failed).unionByName(lines)
