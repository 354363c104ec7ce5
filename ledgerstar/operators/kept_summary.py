"""The monthly sales summary, kept as a table and brought up to date after each load.

Sales are kept summed by header month, calendar month and customer.  After a load only
the months whose invoices or lines have new folders are summed again; the others keep
their sums.  Categories are looked up last, over these few sums, since a refreshed
customer master counts for all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schemas
from ledgerstar.config import RunParams
from ledgerstar.functions.dates import date_lit
from ledgerstar.functions.money import exact_sum
from ledgerstar.operators.load import HEADERS, LINES
from ledgerstar.sources.store import PART, TableStore

SUMS = "sales_sums"
SUMMARY = "sales_summary"
_MEASURES = ("quantity", "gross_amount", "sales_amount")
_AMOUNTS = [T.StructField("lines", T.LongType()),
            *[T.StructField(m, T.DecimalType(38, 6)) for m in _MEASURES]]
_MONTH = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
_SUMS = T.StructType([*_MONTH, T.StructField("customer_id", T.LongType()), *_AMOUNTS])
_SUMMARY = T.StructType([*_MONTH, T.StructField("category_name", T.StringType()), *_AMOUNTS])


def changed_months(store: TableStore, since: TableStore) -> set:
    """Months whose stored headers or lines are not in the folders they were in at ``since``."""
    parts = {part for name in (HEADERS, LINES)
             for part, _ in set(store.entries(name)) ^ set(since.entries(name))}
    return {None if p == "NULL" else p for p in parts}


def _month_sums(store: TableStore, months: set, run: RunParams) -> DataFrame:
    dated = F.when((F.col("trans_date") >= date_lit(run.calendar_start))
                   & (F.col("trans_date") < date_lit(run.calendar_end)), F.col("trans_date"))
    headers = store.read_parts(HEADERS, schemas.INVOICE.struct(), months).select(
        "invoice_id", "customer_id", F.year(dated).alias("year"), F.month(dated).alias("month"), PART)
    # Lines are first summed per invoice: fewer rows to shuffle.
    lines = store.read_parts(LINES, schemas.INVOICE_DETAIL.struct(), months).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), *[exact_sum(m).alias(m) for m in _MEASURES])
    return _added_up(lines.join(headers, "invoice_id"), "year", "month", "customer_id", PART)


def _added_up(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("lines").alias("lines"),
                                 *[exact_sum(m).alias(m) for m in _MEASURES])


def update_sales_summary(store: TableStore, run: RunParams, run_id: str) -> DataFrame:
    """Bring the kept summary up to date with the stored tables, and return it.

    The first call sums everything.  Without changes since the last one, nothing is
    written.
    """
    since = store.at(store.version(SUMS))
    months = changed_months(store, since)
    if months or since.entries("customer") != store.entries("customer"):
        with store.transaction(run_id):
            if months:
                path = store.stage(SUMS, _month_sums(store, months, run).select(*_SUMS.names, PART),
                                   run_id, partitioned=True)
                store.publish_parts(SUMS, path, months, run_id)
            customers = store.read("customer", schemas.CUSTOMER.struct()) \
                .select(F.col("id").alias("customer_id"), "category_name").dropDuplicates(["customer_id"])
            summary = _added_up(store.read(SUMS, _SUMS).join(customers, "customer_id", "left"),
                                "year", "month", "category_name")
            store.publish_full(SUMMARY, store.stage(SUMMARY, summary, run_id), run_id)
            if not months:  # the sums are up to date with the new customers, too
                store.publish_parts(SUMS, None, set(), run_id)
    return store.read(SUMMARY, _SUMMARY)
