"""Batch constraints, checked before anything is written.

Parquet tables enforce no keys, nullability or lengths, so the warehouse's
constraints run here as DataFrame checks over each incoming entity:
repeated keys, required columns, text lengths and values that could not be
typed.  ``validate`` splits a batch into loadable rows and a quarantine.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions import json as J
from ledgerstar.functions.dates import ts_lit
from ledgerstar.operators.flatten import typed_columns
from ledgerstar.schemas import Table
from ledgerstar.sources.detail_fetches import chosen_documents
from ledgerstar.sources.list_pages import list_records

BATCH_ENTITIES = ("customerCategory", "itemCategory", "warehouse", "customer", "item", "invoice",
                  "invoiceDetail")


@dataclass
class Units:
    """The units of one entity of an incoming batch, before any check.

    ``rows`` holds the source variant ``src`` (the record, document or line),
    ``is_obj``, the typed columns and ``_page``/``_position`` for ordering.
    ``inherited`` names the columns that come from outside ``src``, each with the
    column that tells whether its source held a value.
    """

    spec: Table
    rows: DataFrame
    inherited: dict[str, str] = field(default_factory=dict)


def batch_units(pages: DataFrame, fetches: DataFrame, run_ts: dt.datetime,
                age_as_of: dt.date, entities=BATCH_ENTITIES) -> dict[str, Units]:
    """Entities of an extract (all seven by default) as typed units with their
    sources; only the requested entities are built."""
    from ledgerstar.functions.dates import date_lit

    out = {}
    for spec in schemas.MASTER_TABLES:
        if spec.entity not in entities:
            continue
        recs = list_records(pages, spec.entity, exact=True)
        rec = F.col("rec")
        out[spec.entity] = Units(spec, recs.select(
            rec.alias("src"), J.is_object(rec).alias("is_obj"),
            F.col("page").alias("_page"), F.col("position").alias("_position"),
            *typed_columns(F.col("exact"), spec, run_ts)))
    if "invoice" not in entities and "invoiceDetail" not in entities:
        return out
    docs = chosen_documents(fetches)
    doc = F.col("doc")
    age = F.datediff(date_lit(age_as_of), J.day_first_date(doc, "transDate"))
    out["invoice"] = Units(schemas.INVOICE, docs.select(
        doc.alias("src"), F.lit(True).alias("is_obj"),
        F.lit(None).cast("int").alias("_page"), F.lit(None).cast("int").alias("_position"),
        *typed_columns(doc, schemas.INVOICE, run_ts, {"invoice_age_days": age})))
    items = F.try_variant_get(doc, "$.detailItem", "array<variant>")
    elems = docs.select("doc", F.posexplode(items).alias("_pos", "line"))
    line = F.col("line")
    out["invoiceDetail"] = Units(schemas.INVOICE_DETAIL, elems.select(
        line.alias("src"), J.is_object(line).alias("is_obj"),
        F.lit(None).cast("int").alias("_page"), (F.col("_pos") + 1).cast("int").alias("_position"),
        *typed_columns(line, schemas.INVOICE_DETAIL, run_ts,
                       {"invoice_id": J.integer(doc, "id"),
                        "invoice_number": J.text(doc, "number")}),
        J.present(doc, "number").alias("_has_invoice_number")),
        {"invoice_number": "_has_invoice_number"})
    return {e: u for e, u in out.items() if e in entities}


def violations(u: Units) -> Column:
    """An array of (column_name, reason) structs for one unit's typed row,
    in column order: too_long, then not_typed."""
    checks = []
    for f in u.spec.fields:
        if f.dtype == "string" and f.max_len is not None:
            checks.append((f.name, "too_long", F.char_length(F.col(f.name)) > f.max_len))
        if f.path:
            checks.append((f.name, "not_typed",
                           J.present(F.col("src"), f.path) & F.col(f.name).isNull()))
        elif f.name in u.inherited:
            checks.append((f.name, "not_typed",
                           F.col(u.inherited[f.name]) & F.col(f.name).isNull()))
    structs = [F.when(cond, F.struct(F.lit(n).alias("column_name"), F.lit(r).alias("reason")))
               for n, r, cond in checks]
    return F.filter(F.array(*structs), lambda x: x.isNotNull())


def _required(u: Units) -> list[str]:
    return [f.name for f in u.spec.fields if f.required and f.name != "extracted_at"]


def check_unique(units: dict[str, Units]) -> DataFrame:
    """Key values occurring in more than one row of an entity, with the number
    of rows and of distinct row versions among them."""
    parts = []
    for entity, u in units.items():
        key = u.spec.key
        rows = u.rows.where(F.col("is_obj") & F.col(key).isNotNull()).select(*u.spec.columns)
        versions = rows.groupBy(*u.spec.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("_n").cast("int").alias("occurrences"),
            F.count(F.lit(1)).cast("int").alias("versions"))
        parts.append(per_key.where(F.col("occurrences") > 1)
                     .select(F.lit(entity).alias("entity"), "key_value", "occurrences",
                             "versions"))
    return _union(parts)


def check_not_null(units: dict[str, Units]) -> DataFrame:
    """NULL counts of each required column per entity, zero counts included."""
    parts = []
    for entity, u in units.items():
        req = _required(u)
        rows = u.rows.where(F.col("is_obj"))
        agg = rows.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in req])
        stack = ", ".join(f"'{c}', _n_{c}" for c in req)
        parts.append(agg.selectExpr(
            f"'{entity}' as entity", f"stack({len(req)}, {stack}) as (column_name, null_rows)",
            "total_rows").select("entity", "column_name", F.col("null_rows").cast("bigint"),
                                 F.col("total_rows").cast("bigint")))
    return _union(parts)


def check_bounds(units: dict[str, Units]) -> DataFrame:
    """One row per value that is too long or could not be typed."""
    parts = []
    for entity, u in units.items():
        rows = u.rows.where(F.col("is_obj"))
        parts.append(rows.select(F.lit(entity).alias("entity"),
                                 F.col(u.spec.key).alias("row_id"),
                                 F.explode(violations(u)).alias("_v"))
                     .select("entity", "row_id", "_v.column_name", "_v.reason"))
    return _union(parts)


def classify(u: Units) -> DataFrame:
    """Each unit with its quarantine reason (NULL when it may load), first
    reason first: not_object, null_required, too_long, not_typed."""
    req = _required(u)
    null_req = F.lit(False)
    for c in req:
        null_req = null_req | F.col(c).isNull()
    v = violations(u)
    first_too_long = F.exists(v, lambda x: x["reason"] == "too_long")
    first_not_typed = F.exists(v, lambda x: x["reason"] == "not_typed")
    reason = (F.when(~F.col("is_obj"), "not_object").when(null_req, "null_required")
              .when(first_too_long, "too_long").when(first_not_typed, "not_typed"))
    return u.rows.withColumn("reason", reason)


def classify_all(units: dict[str, Units], materialize: bool = True) -> dict[str, Units]:
    """Every entity's units with their reason column, computed once.

    Quarantine, loadable rows and counts all read the classified units; with
    ``materialize`` they are checkpointed in the shared folder, so parsing,
    typing and checking run once however many consumers follow.
    """
    out = {}
    for entity, u in units.items():
        c = classify(u)
        out[entity] = Units(u.spec, c.checkpoint(eager=True) if materialize else c, u.inherited)
    return out


def _classified(u: Units) -> DataFrame:
    return u.rows if "reason" in u.rows.columns else classify(u)


def validate_batch(units: dict[str, Units]) -> DataFrame:
    """Quarantined units per entity and reason."""
    parts = []
    for entity, u in units.items():
        parts.append(_classified(u).where(F.col("reason").isNotNull())
                     .groupBy("reason").agg(F.count(F.lit(1)).alias("units"))
                     .select(F.lit(entity).alias("entity"), "reason", "units"))
    return _union(parts)


def quarantine(units: dict[str, Units]) -> DataFrame:
    """The quarantined units themselves: entity, reason, key and source JSON."""
    parts = []
    for entity, u in units.items():
        parts.append(_classified(u).where(F.col("reason").isNotNull()).select(
            F.lit(entity).alias("entity"), "reason",
            F.col(u.spec.key).cast("bigint").alias("key"), "_page", "_position",
            F.to_json("src").alias("source")))
    return _union(parts)


def loadable(u: Units) -> DataFrame:
    """The rows of one entity that pass every check, with their trace columns."""
    return _classified(u).where(F.col("reason").isNull()).select(*u.spec.columns, "_page",
                                                                  "_position")


def apply_defaults(df: DataFrame, spec: Table, run_ts: dt.datetime) -> DataFrame:
    """The full declared schema: absent columns NULL, an absent extraction
    time the run time; present columns keep their values, NULLs included."""
    present = set(df.columns)
    cols = []
    for f in spec.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dtype).alias(f.name))
        elif f.name == "extracted_at":
            cols.append(ts_lit(run_ts).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dtype).alias(f.name))
    return df.select(*cols)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
