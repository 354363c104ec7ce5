"""One job per report or load step.

Each job takes ``(spark, tables_dir)``: the folder holding the stored raw tables
and the two extract tables of a run, as ``<name>.parquet``.  Parameters such as
the load window and the run time default to ``ledgerstar.config.DEFAULT_RUN``.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas as _schemas
from ledgerstar.config import DEFAULT_RUN, RunParams, configure, new_workspace
from ledgerstar.operators import (billing, customer_reports, flatten, hierarchy, history, integrity,
                                  kept_summary, listing, load, marts, quality, sales_reports, staging,
                                  star_reports, stock_control)
from ledgerstar.operators.marts import Star
from ledgerstar.plans import pipeline
from ledgerstar.sources import cleanup, csv_landing, detail_fetches, extract, jdbc_store, list_pages
from ledgerstar.sources.store import Journal, TableStore
from ledgerstar.sources.tables import Warehouse, table_path
from ledgerstar.streaming import late_arrival, latest_document


def _star(spark: SparkSession, tables_dir: str, run: RunParams) -> Star:
    configure(spark)
    return Star(spark, Warehouse(spark, tables_dir), run.run_ts, run.calendar_start,
                run.calendar_end)


def dim_branch(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Branch dimension: hashed key and address of every stored branch."""
    return _star(spark, tables_dir, run).dim_branch()


def dim_customer(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Customer dimension: hashed key, billing address, credit-limit flags, version columns."""
    return _star(spark, tables_dir, run).dim_customer()


def dim_item(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Item dimension: hashed key, prices, tax label, ledger accounts, version columns."""
    return _star(spark, tables_dir, run).dim_item()


def dim_warehouse(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Warehouse dimension: hashed key, location, person in charge, type and status labels."""
    return _star(spark, tables_dir, run).dim_warehouse()


def dim_date(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Calendar dimension over the run's calendar range (end excluded)."""
    return _star(spark, tables_dir, run).dim_date()


def sales_summary(spark: SparkSession, tables_dir: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Lines, quantity, gross and net sales per year, month and customer category."""
    star = _star(spark, tables_dir, run)
    return star_reports.sales_summary(star.fact_sales(), star.dim_date(), star.dim_customer())


def sales_by_branch_month(spark: SparkSession, tables_dir: str,
                          run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Line count and net sales per year, month and branch."""
    star = _star(spark, tables_dir, run)
    return star_reports.sales_by_branch_month(star.fact_sales(), star.dim_date(),
                                              star.dim_branch())


def fact_unresolved_keys(spark: SparkSession, tables_dir: str,
                         run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Fact rows whose dimension keys did not resolve, per key column."""
    star = _star(spark, tables_dir, run)
    return star_reports.fact_unresolved_keys(star.fact_sales(keep_natural_keys=True))


# --- billing checks and receivables ------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, tables_dir)


def sync_header_totals(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Header totals recomputed from their lines, written back to the stored
    header table; returns the updated amounts."""
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "sync_header_totals"))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    return load.sync_stored_totals(store, "sync").select(
        "invoice_id", "status", "sub_total", "total_amount", "outstanding")


def invoice_totals(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Line count and gross/net totals per invoice id, orphan lines included."""
    return billing.invoice_totals(_raw(spark, tables_dir).invoice_detail)


def header_line_reconciliation(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Headers whose subtotal or total disagrees with their lines."""
    w = _raw(spark, tables_dir)
    return billing.header_line_reconciliation(w.invoice, w.invoice_detail)


def line_amount_check(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Recomputed gross per line, whether it agrees, and the effective discount."""
    return billing.line_amount_check(_raw(spark, tables_dir).invoice_detail)


def due_date_check(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices whose due date disagrees with their payment term."""
    return billing.due_date_check(_raw(spark, tables_dir).invoice)


def overdue_receivables(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices past due at the run's as-of date with an amount outstanding."""
    return billing.overdue_receivables(_raw(spark, tables_dir).invoice, run.as_of)


def receivables_aging(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Outstanding amounts per customer and currency in days-past-due buckets."""
    return billing.receivables_aging(_raw(spark, tables_dir).invoice, run.as_of)


def credit_limit_breach(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Customers whose open receivables exceed their set credit limit."""
    w = _raw(spark, tables_dir)
    return billing.credit_limit_breach(w.customer, w.invoice)


def invoice_status_summary(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Counts and amounts per payment status and currency."""
    return billing.invoice_status_summary(_raw(spark, tables_dir).invoice)


# --- integrity and enrichment ------------------------------------------------------


def _raw_tables(w: Warehouse) -> dict:
    from ledgerstar import schemas

    return {t.name: w.raw(t.name) for t in schemas.RAW_TABLES}


def table_counts(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Row count of each stored raw table."""
    return integrity.table_counts(_raw_tables(_raw(spark, tables_dir)))


def lines_per_invoice(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices that have lines, and their smallest and largest line count."""
    return integrity.lines_per_invoice(_raw(spark, tables_dir).invoice_detail)


def orphan_invoice_lines(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Lines whose invoice header is not stored, per invoice id."""
    w = _raw(spark, tables_dir)
    return integrity.orphan_invoice_lines(w.invoice, w.invoice_detail)


def foreign_key_orphans(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Non-null references that resolve to no master row, per reference and value."""
    return integrity.foreign_key_orphans(_raw_tables(_raw(spark, tables_dir)))


def duplicate_invoice_numbers(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoice numbers carried by more than one invoice id."""
    return integrity.duplicate_invoice_numbers(_raw(spark, tables_dir).invoice)


def date_window(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Each header marked inside or outside the run's load window."""
    return integrity.date_window(_raw(spark, tables_dir).invoice, run.window_start,
                                 run.window_end)


def global_line_ids(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Gapless numbers for all stored lines in invoice and line order."""
    return integrity.global_line_ids(spark, _raw(spark, tables_dir).invoice_detail)


def serial_unit_expand(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """One row per whole unit sold of serial-numbered items."""
    w = _raw(spark, tables_dir)
    return integrity.serial_unit_expand(w.invoice_detail, w.item)


def invoice_customer_enrich(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Master customer name and branch on headers whose customer exists."""
    w = _raw(spark, tables_dir)
    return integrity.invoice_customer_enrich(w.invoice, w.customer)


def line_enrich(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Item, item category (by name) and warehouse master data on each line."""
    w = _raw(spark, tables_dir)
    return integrity.line_enrich(w.invoice_detail, w.item, w.item_category, w.warehouse)


def item_price_drift(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Charged prices against each item's master price."""
    w = _raw(spark, tables_dir)
    return integrity.item_price_drift(w.invoice_detail, w.item)


def discount_by_category(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Gross and net sales per item category and the share given away."""
    w = _raw(spark, tables_dir)
    return integrity.discount_by_category(w.invoice_detail, w.item_category)


# --- sales analytics ------------------------------------------------------------------


def running_customer_balance(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Running invoiced total per customer in date order."""
    return sales_reports.running_customer_balance(spark, _raw(spark, tables_dir).invoice)


def year_over_year_item_sales(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Net sales per item and month, 2026 against 2025, with growth."""
    w = _raw(spark, tables_dir)
    return sales_reports.year_over_year_item_sales(w.invoice_detail, w.invoice, 2026)


def top_items_by_month(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The ten best-selling items of each month by net sales."""
    w = _raw(spark, tables_dir)
    return sales_reports.top_items_by_month(w.invoice_detail, w.invoice, 10)


def item_abc_classes(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """All items classed by their share of 2026 net sales."""
    w = _raw(spark, tables_dir)
    return stock_control.item_abc_classes(spark, w.item, w.invoice_detail, w.invoice, 2026)


def quantity_outliers(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Lines whose quantity is over 50 times the item's median, likely typing errors."""
    return stock_control.quantity_outliers(spark, _raw(spark, tables_dir).invoice_detail)


def item_demand_forecast(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Each item's demand of September to November 2026 beside its forecast, and that of the
    first three months of 2027."""
    w = _raw(spark, tables_dir)
    return stock_control.item_demand_forecast(w.invoice_detail, w.invoice, dt.date(2026, 9, 1))


def customer_rank_in_branch(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Customers of each branch ranked by 2026 net sales."""
    w = _raw(spark, tables_dir)
    return sales_reports.customer_rank_in_branch(spark, w.invoice_detail, w.invoice, 2026)


def warehouse_monthly_volume(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Quantity shipped per warehouse and month, in sales and base units."""
    w = _raw(spark, tables_dir)
    return sales_reports.warehouse_monthly_volume(w.invoice_detail, w.invoice)


def daily_sales_calendar(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices and totals for every day of 2026, empty days as zero."""
    return sales_reports.daily_sales_calendar(spark, _raw(spark, tables_dir).invoice,
                                              dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def weekday_sales_profile(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices and invoiced amount per day of week, with shares."""
    return sales_reports.weekday_sales_profile(_raw(spark, tables_dir).invoice)


def customer_purchase_span(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """First and last invoice, invoices, active months and total per customer."""
    return sales_reports.customer_purchase_span(_raw(spark, tables_dir).invoice)


def monthly_cohort_retention(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Active customers of each first-purchase cohort in each later month."""
    return sales_reports.monthly_cohort_retention(_raw(spark, tables_dir).invoice)


def approx_distinct_customers_monthly(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Invoices and an HLL estimate of distinct customers per branch and month."""
    return sales_reports.approx_distinct_customers_monthly(_raw(spark, tables_dir).invoice)


def invoice_value_quantiles(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Approximate median, 90th and 99th percentile rupiah invoice totals per branch."""
    return sales_reports.invoice_value_quantiles(_raw(spark, tables_dir).invoice)


def bought_together_items(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The ten items most often bought with each item, for cross-selling."""
    return sales_reports.bought_together_items(_raw(spark, tables_dir).invoice_detail)


def customer_deep_dive(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Sales, last purchase, range of items and best-selling item of every customer."""
    star = _star(spark, tables_dir, run)
    return customer_reports.customer_deep_dive(star.fact_sales(), star.dim_date(),
                                               star.dim_customer(), star.dim_item())


def customer_duplicate_groups(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Customers entered more than once, grouped by shared e-mail, phone or tax number."""
    return customer_reports.customer_duplicate_groups(_raw(spark, tables_dir).customer)


def customer_scd2_fact_join(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Every sales line with the customer version valid on its transaction date."""
    w = _raw(spark, tables_dir)
    versions = customer_reports.customer_versions(w.customer_refreshes, _schemas.CUSTOMER)
    return customer_reports.customer_scd2_fact_join(w.invoice, w.invoice_detail, versions)


def staging_profile(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Expose the staging views and count rows, NULLs and distinct values per column."""
    views = _star(spark, tables_dir, run).staging()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return staging.staging_profile(views)


# --- extracts: list pages and detail fetches ---------------------------------------------


def paged_scan(spark, tables_dir, run: RunParams = DEFAULT_RUN, entity: str = "customer"):
    """The list records of one entity as raw JSON, one row per record."""
    return list_pages.paged_scan(_raw(spark, tables_dir).list_pages, entity)


def _flatten_master(spark, tables_dir, run, spec):
    return flatten.flatten_master(_raw(spark, tables_dir).list_pages, spec, run.run_ts)


def flatten_customer_category(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Typed customer-category rows from the list extract."""
    return _flatten_master(spark, tables_dir, run, _schemas.CUSTOMER_CATEGORY)


def flatten_item_category(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Typed item-category rows from the list extract."""
    return _flatten_master(spark, tables_dir, run, _schemas.ITEM_CATEGORY)


def flatten_warehouse(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Typed warehouse rows from the list extract."""
    return _flatten_master(spark, tables_dir, run, _schemas.WAREHOUSE)


def flatten_customer(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Typed customer rows, sub-objects included, from the list extract."""
    return _flatten_master(spark, tables_dir, run, _schemas.CUSTOMER)


def flatten_item(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Typed item rows, sub-objects included, from the list extract."""
    return _flatten_master(spark, tables_dir, run, _schemas.ITEM)


def flatten_invoice(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """One typed header row per chosen invoice document."""
    return flatten.flatten_invoice(_raw(spark, tables_dir).doc_fetches, run.run_ts, run.age_as_of)


def explode_invoice_lines(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """One typed line row per valid detailItem element of the chosen documents."""
    return flatten.explode_invoice_lines(_raw(spark, tables_dir).doc_fetches, run.run_ts)


def reject_split(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Rejected units, written with their reasons; good rows flow on unchanged."""
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "reject_split"))
    path = store.stage("rejects", flatten.reject_split(w.list_pages, w.doc_fetches), "rejects")
    store.publish_full("rejects", path, "rejects")
    return spark.read.schema("source string, entity string, ref bigint, position int, "
                             "reason string").parquet(path)


def invoice_listing_window(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Distinct listed invoice ids with their last listed number and date."""
    return listing.invoice_listing_window(_raw(spark, tables_dir).list_pages)


def detail_fetch_status(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Attempts, failures, last status and usability per requested invoice id."""
    return detail_fetches.detail_fetch_status(_raw(spark, tables_dir).doc_fetches)


def listing_fetch_gap(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Ids listed but never usable, and ids fetched but never listed."""
    w = _raw(spark, tables_dir)
    return listing.listing_fetch_gap(w.list_pages, w.doc_fetches)


def _units(spark, tables_dir, run):
    w = _raw(spark, tables_dir)
    return quality.batch_units(w.list_pages, w.doc_fetches, run.run_ts, run.age_as_of)


def check_unique(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Key values repeated within an incoming batch, per entity."""
    return quality.check_unique(_units(spark, tables_dir, run))


def check_not_null(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """NULL counts of the required columns, per entity of an incoming batch."""
    return quality.check_not_null(_units(spark, tables_dir, run))


def check_bounds(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Values too long or not typable, per entity of an incoming batch."""
    return quality.check_bounds(_units(spark, tables_dir, run))


def apply_defaults(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """A branch list without address or extraction time given the full raw schema."""
    branches = _raw(spark, tables_dir).branch.select("id", "name")
    return quality.apply_defaults(branches, _schemas.BRANCH, run.run_ts)


# --- loads and end-to-end runs --------------------------------------------------------------


def _stored_invoices(spark, tables_dir, name):
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, name))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    return w, store


def _replace(spark, tables_dir, run, name, stop_after=None):
    w, store = _stored_invoices(spark, tables_dir, name)
    load.window_replace(store, w.doc_fetches, run.window_start, run.window_end, run.run_ts,
                        run.age_as_of, stop_after)
    return w, store


def invoice_window_replace(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The header table after replacing the load window with the fetched documents."""
    _, store = _replace(spark, tables_dir, run, "invoice_window_replace")
    return store.read(load.HEADERS, _schemas.INVOICE.struct())


def window_replace_lines(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The line table after the window replace."""
    _, store = _replace(spark, tables_dir, run, "window_replace_lines")
    return store.read(load.LINES, _schemas.INVOICE_DETAIL.struct())


def window_replace_restart(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The replace stopped twice on its way, restarted each time, and restarted once
    more after completing; the header table is returned."""
    w, store = _stored_invoices(spark, tables_dir, "window_replace_restart")
    args = (store, w.doc_fetches, run.window_start, run.window_end, run.run_ts, run.age_as_of)
    for step in ("change_kept", "staged"):
        try:
            load.window_replace(*args, stop_after=step)
        except load.RunStopped:
            pass
    load.window_replace(*args)
    load.window_replace(*args)
    return store.read(load.HEADERS, _schemas.INVOICE.struct())


def older_run_resumed(spark, tables_dir, run: RunParams = DEFAULT_RUN,
                      newer_start: dt.date = dt.date(2026, 12, 16),
                      newer_ts: dt.datetime = dt.datetime(2027, 1, 4, 6, 0)):
    """Stored headers, with their number of lines, after a window replace that stopped
    before publishing was resumed behind a newer one.

    The older run had each invoice's earliest usable answer, the newer one its latest;
    the newer one's window begins at ``newer_start``.  Its rows stay in place.
    """
    w, store = _stored_invoices(spark, tables_dir, "older_run_resumed")
    older = (store, detail_fetches.first_answers(w.doc_fetches), run.window_start, run.window_end,
             run.run_ts, run.age_as_of)
    try:
        load.window_replace(*older, stop_after="staged")
    except load.RunStopped:
        pass
    late = pipeline.fetches_dated(w.doc_fetches, newer_start - dt.timedelta(days=1))[1]
    load.window_replace(store, late, newer_start, run.window_end, newer_ts, run.age_as_of)
    load.window_replace(*older)
    load.window_replace(*older)  # changes nothing
    headers = store.read(load.HEADERS, _schemas.INVOICE.struct())
    lines = store.read(load.LINES, _schemas.INVOICE_DETAIL.struct()).groupBy("invoice_id") \
        .agg(F.count(F.lit(1)).alias("lines"))
    return headers.join(lines, "invoice_id", "left").select(
        "invoice_id", "trans_date", "status", "total_amount", "outstanding", "extracted_at",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def monthly_sales_bridge(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """What a window replace changed in each month's invoiced and open amounts, and how."""
    w, store = _stored_invoices(spark, tables_dir, "monthly_sales_bridge")
    before = store.at(store.head())
    load.window_replace(store, w.doc_fetches, run.window_start, run.window_end, run.run_ts,
                        run.age_as_of)
    # Months whose folders are the same on both sides hold the same rows.
    months = {None if part == "NULL" else part
              for part, _ in set(before.entries(load.HEADERS)) ^ set(store.entries(load.HEADERS))}
    return history.sales_bridge(*(s.read_parts(load.HEADERS, _schemas.INVOICE.struct(), months)
                                  for s in (before, store)))


def open_invoice_refresh(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Every stored invoice with an open amount, before and after it was fetched again."""
    w, store = _stored_invoices(spark, tables_dir, "open_invoice_refresh")
    before = store.at(store.head())
    refreshed = load.refresh_open_invoices(store, w.doc_fetches, run.run_ts, run.age_as_of)
    was, now = (s.read(load.HEADERS, _schemas.INVOICE.struct()) for s in (before, store))
    return was.where("outstanding > 0").select(
        "invoice_id", F.col("outstanding").alias("outstanding_before")) \
        .join(refreshed.withColumn("refreshed", F.lit(True)), "invoice_id", "left") \
        .join(now.select("invoice_id", F.col("outstanding").alias("outstanding_after"),
                         F.col("status").alias("status_after")), "invoice_id") \
        .select("invoice_id", F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
                "outstanding_before", "outstanding_after", "status_after")


def append_load(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The header table after appending new headers by key."""
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "append_load"))
    store.adopt(load.HEADERS, f"{tables_dir.rstrip('/')}/raw_invoice.parquet")
    units = quality.batch_units(w.list_pages, w.doc_fetches, run.run_ts, run.age_as_of,
                                ["invoice"])
    incoming = quality.loadable(units["invoice"]).drop("_page", "_position")
    load.append_headers(store, incoming, "append")
    return store.read(load.HEADERS, _schemas.INVOICE.struct())


def master_full_refresh(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Validate and replace the five master tables; rows loaded and quarantined."""
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "master_full_refresh"))
    return load.master_full_refresh(store, w.list_pages, w.doc_fetches, run.run_ts,
                                    run.age_as_of, "master-refresh")


def validate_batch(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Quarantine counts per entity and reason; quarantined units are written."""
    w = _raw(spark, tables_dir)
    units = quality.classify_all(
        quality.batch_units(w.list_pages, w.doc_fetches, run.run_ts, run.age_as_of))
    store = TableStore(spark, new_workspace(spark, "validate_batch"))
    path = store.stage("quarantine", quality.quarantine(units), "validate")
    store.publish_full("quarantine", path, "validate")
    return quality.validate_batch(units)


def fact_sales(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Build and write the sales fact; returns the written table."""
    star = _star(spark, tables_dir, run)
    store = TableStore(spark, new_workspace(spark, "fact_sales"))
    store.publish_full("fact_sales", pipeline.stage_fact(store, star, "fact"), "fact", partitioned=True)
    return pipeline.read_fact(store)


def mart_build(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Rebuild staging and all marts in full; row count of each mart."""
    configure(spark)
    store = TableStore(spark, new_workspace(spark, "mart_build"))
    pipeline.adopt_raw(store, tables_dir, pipeline.STORED_NAME)
    return pipeline.build_marts(spark, store, run, "marts")


def fact_sales_month_refresh(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The fact after a window replace and a refresh of the touched months only."""
    w, store = _stored_invoices(spark, tables_dir, "fact_sales_month_refresh")
    pipeline.adopt_raw(store, tables_dir, ["raw_branch", "raw_warehouse", "raw_customer",
                                           "raw_item"])
    star = marts.Star(spark, pipeline.StoredRaw(store), run.run_ts, run.calendar_start,
                      run.calendar_end)
    store.publish_full("fact_sales", pipeline.stage_fact(store, star, "fact-before"), "fact-before", True)
    result = load.window_replace(store, w.doc_fetches, run.window_start, run.window_end,
                                 run.run_ts, run.age_as_of)
    pipeline.refresh_fact_months(spark, store, result["months"], run, "fact-refresh")
    return pipeline.read_fact(store)


# --- streaming --------------------------------------------------------------------------------


def invoice_doc_stream_latest(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Newest usable document per invoice, kept as streaming state."""
    configure(spark)
    return latest_document.run_latest_documents(
        spark, table_path(tables_dir, "invoice_doc_fetches"),
        new_workspace(spark, "invoice_doc_stream_latest"))


def late_arrival_report(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Per transaction month, invoices extracted more than a week late (streamed)."""
    configure(spark)
    return late_arrival.run_late_arrivals(spark, table_path(tables_dir, "raw_invoice"),
                                          new_workspace(spark, "late_arrival_report"))


# --- master data: hierarchy, change capture, history --------------------------------------


def category_hierarchy(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Root, depth, path and cycle flag of every customer and item category."""
    w = _raw(spark, tables_dir)
    return hierarchy.category_hierarchy(w.customer_category, w.item_category)


def _incoming_customers(w: Warehouse, run: RunParams):
    units = quality.batch_units(w.list_pages, w.doc_fetches, run.run_ts, run.age_as_of,
                                ["customer"])
    return load.latest_per_key(quality.loadable(units["customer"]), _schemas.CUSTOMER)


def master_change_capture(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Customers inserted, updated or deleted by the new extract, with changed columns."""
    w = _raw(spark, tables_dir)
    return history.master_change_capture(w.customer, _incoming_customers(w, run),
                                         _schemas.CUSTOMER)


def customer_scd2_history(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Customer versions with validity intervals after the refresh; written."""
    w = _raw(spark, tables_dir)
    hist = history.scd2_history(w.customer, _incoming_customers(w, run), _schemas.CUSTOMER,
                                run.run_ts)
    store = TableStore(spark, new_workspace(spark, "customer_scd2_history"))
    path = store.stage("customer_history", hist, "history")
    store.publish_full("customer_history", path, "history")
    return spark.read.parquet(path)


# --- landing files and the BI store --------------------------------------------------------------


def csv_land_and_scan(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Land the item table as CSV and read it back with the declared schema."""
    items = _raw(spark, tables_dir).item
    root = new_workspace(spark, "landing")
    name = csv_landing.landing_name("item", run.window_start, run.window_end)
    path = csv_landing.land_csv(items, root, name)
    return csv_landing.scan_csv(spark, path, _schemas.ITEM.struct())


# An in-process database: visible only to this job's own JVM, no server.
EMBEDDED_BI_STORE = "jdbc:derby:memory:ledgerstar_bi;create=true"
EMBEDDED_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def jdbc_publish(spark, tables_dir, run: RunParams = DEFAULT_RUN, url: str = EMBEDDED_BI_STORE,
                 properties: dict | None = None):
    """Publish the sales fact to the BI store in batches and read it back."""
    props = properties or EMBEDDED_DRIVER
    fact = fact_sales(spark, tables_dir, run)
    jdbc_store.publish_jdbc(fact, url, "FACT_SALES", props, batch_size=500)
    back = jdbc_store.read_jdbc(spark, url, "FACT_SALES", props, column="detail_nk")
    return back.select(*[back[c].cast(t).alias(c) for c, t in fact.dtypes])


def _warehouse(spark, tables_dir, run, name, history=True):
    configure(spark)
    return pipeline.open_warehouse(spark, run.warehouse or new_workspace(spark, name), tables_dir,
                                   history)


def weekly_incremental_run(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Master refresh, window replace and mart rebuild; rows per written table.

    With ``run.warehouse`` it builds on what earlier runs left in that folder.
    """
    w = _raw(spark, tables_dir)
    store = _warehouse(spark, tables_dir, run, "weekly_incremental_run")
    return pipeline.weekly_run(spark, store, w.list_pages, w.doc_fetches, run, w.branch)


def consecutive_weekly_runs(spark, tables_dir, run: RunParams = DEFAULT_RUN,
                            first_end: dt.date = dt.date(2026, 12, 15)):
    """The load window in two runs on one warehouse, split after ``first_end``;
    rows per run and table."""
    w = _raw(spark, tables_dir)
    root = run.warehouse or new_workspace(spark, "consecutive_weekly_runs")
    early, late = pipeline.fetches_dated(w.doc_fetches, first_end)
    windows = ((early, run.window_start, first_end),
               (late, first_end + dt.timedelta(days=1), run.window_end))
    counts = []
    for number, (fetches, start, end) in enumerate(windows, start=1):
        part = replace(run, warehouse=root, window_start=start, window_end=end)
        # Each run opens the warehouse anew, as a process of its own would.
        store = _warehouse(spark, tables_dir, part, "")
        rows = pipeline.weekly_run(spark, store, w.list_pages, fetches, part, w.branch)
        counts.append(rows.select(F.lit(number).alias("run"), "table_name", "row_count"))
    return counts[0].unionByName(counts[1])


def weekly_run_undone(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Rows and new rows of every table before a weekly run, after it, once it was taken
    back, and after it was done again."""
    w = _raw(spark, tables_dir)
    store = _warehouse(spark, tables_dir, run, "weekly_run_undone")
    with store.transaction("stored"):
        for spec in _schemas.MASTER_TABLES:
            store.publish_full(spec.stored, store.stage(spec.stored, w.raw(spec.name), "stored"), "stored")
        pipeline.build_marts(spark, store, run, "stored")
    args = (spark, store, w.list_pages, w.doc_fetches, run, w.branch)
    moments = {"before": store.head()}
    pipeline.weekly_run(*args)
    moments["run"] = store.head()
    store.restore(moments["before"])
    moments["undone"] = store.head()
    pipeline.weekly_run(*args)
    moments["again"] = store.head()
    then = {moment: store.at(number) for moment, number in moments.items()}
    new = {name: pipeline.new_row_counts(then["before"], then, name) for name in pipeline.WEEKLY_TABLES}
    rows = [(moment, r.table_name, r.row_count, new[r.table_name][moment])
            for moment, tables in then.items()
            for r in pipeline.table_row_counts(tables, pipeline.WEEKLY_TABLES).collect()]
    return spark.createDataFrame(rows, "moment string, table_name string, row_count bigint, new_rows bigint")


def warehouse_cleanup(spark, tables_dir, run: RunParams = DEFAULT_RUN,
                      since: dt.datetime = dt.datetime(2026, 1, 4, 3),
                      staged_from: dt.datetime = dt.datetime(2024, 6, 30)):
    """Every kept refresh of the customer master, published in turn, and whether it is still
    there once states replaced before ``since`` were deleted.

    A run that was staged from the state of ``staged_from`` has not finished, so that one stays.
    """
    states = _raw(spark, tables_dir).customer_refreshes.distinct()
    store = TableStore(spark, new_workspace(spark, "warehouse_cleanup"))
    moments = [r[0] for r in states.select("refreshed_at").distinct().orderBy("refreshed_at").collect()]
    rows = {}
    for moment in moments:
        run_id = f"refresh-{moment:%Y%m%d%H%M%S%f}"
        path = store.stage("customer", states.where(F.col("refreshed_at") == F.lit(moment)), run_id)
        with store.transaction(run_id, moment):
            store.publish_full("customer", path, run_id)
        rows[store.head()] = (moment, store.written["customer"])
    begun = max((n for n, (moment, _) in rows.items() if moment <= staged_from), default=None)
    if begun is not None:
        Journal(store).mark("unfinished", "staged", json.dumps({"begun": begun}))
    cleanup.clean_up(store, since, delete=True)
    return spark.createDataFrame(
        [(*row, all(store.log.exists(p) for _, p in store.at(n).entries("customer")))
         for n, row in rows.items()], "refreshed_at timestamp_ntz, row_count bigint, kept boolean")


def sales_summary_refresh(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """The kept monthly sales summary, brought up to date after a weekly run."""
    w = _raw(spark, tables_dir)
    store = _warehouse(spark, tables_dir, run, "sales_summary_refresh")
    if not store.exists("customer"):
        store.publish_full("customer", store.stage("customer", w.customer, "stored"), "stored")
    kept_summary.update_sales_summary(store, run, "summary-before")
    pipeline.weekly_run(spark, store, w.list_pages, w.doc_fetches, run, w.branch)
    return kept_summary.update_sales_summary(store, run, "summary-after")


def new_warehouse_from_api(spark, tables_dir, run: RunParams = DEFAULT_RUN,
                           transport_factory=None):
    """Set up a new warehouse from an API extract; rows per written table.

    ``transport_factory`` builds the API's client and makes the job fetch the
    extract first.  Without it the extract already landed in ``tables_dir`` is
    loaded.  Only the branch list comes from ``tables_dir`` in both cases.
    """
    store = _warehouse(spark, tables_dir, run, "new_warehouse_from_api", history=False)
    landed = tables_dir
    if transport_factory is not None:
        landed = new_workspace(spark, "extract")
        extract.land_extract(spark, transport_factory, landed, run.window_start, run.window_end)
    w = _raw(spark, landed)
    return pipeline.new_warehouse(spark, store, w.list_pages, w.doc_fetches, run)


def historical_backfill(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Load every entity of the extract into empty targets; status per entity."""
    w = _raw(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "historical_backfill"))
    backfill_run = RunParams(window_start=dt.date(2021, 1, 1), window_end=dt.date(2026, 12, 31),
                             run_ts=run.run_ts, as_of=run.as_of, age_as_of=run.age_as_of)
    return pipeline.backfill(spark, store, lambda: w.list_pages, lambda: w.doc_fetches,
                             backfill_run)


def sales_by_root_category_month(spark, tables_dir, run: RunParams = DEFAULT_RUN):
    """Lines and net sales per year, month and root item category."""
    star = _star(spark, tables_dir, run)
    w = Warehouse(spark, tables_dir)
    tree = hierarchy.category_hierarchy(w.customer_category, w.item_category) \
        .where("kind = 'item'")
    return star_reports.sales_by_root_category_month(star.fact_sales(), star.dim_date(),
                                                     star.dim_item(), tree)
