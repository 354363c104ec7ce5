"""Physical-plan properties: no Python in the data path, no cartesian
products, and month reads that prune to the requested months."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerstar import schemas
from ledgerstar.config import new_workspace
from ledgerstar.operators import load
from ledgerstar.plans import jobs
from ledgerstar.sources.store import TableStore
from ledgerstar.sources.tables import Warehouse

READ_ONLY_JOBS = [
    "dim_branch", "dim_customer", "dim_item", "dim_warehouse", "sales_summary",
    "sales_by_branch_month", "sales_by_root_category_month", "fact_unresolved_keys",
    "invoice_totals", "header_line_reconciliation", "line_amount_check", "due_date_check",
    "overdue_receivables", "receivables_aging", "credit_limit_breach", "invoice_status_summary",
    "table_counts", "lines_per_invoice", "orphan_invoice_lines", "foreign_key_orphans",
    "duplicate_invoice_numbers", "date_window", "serial_unit_expand", "invoice_customer_enrich",
    "line_enrich", "item_price_drift", "discount_by_category", "year_over_year_item_sales",
    "top_items_by_month", "warehouse_monthly_volume", "daily_sales_calendar",
    "weekday_sales_profile", "customer_purchase_span", "monthly_cohort_retention",
    "approx_distinct_customers_monthly", "invoice_value_quantiles", "paged_scan",
    "flatten_customer_category", "flatten_item_category", "flatten_warehouse", "flatten_customer",
    "flatten_item", "flatten_invoice", "explode_invoice_lines", "invoice_listing_window",
    "detail_fetch_status", "listing_fetch_gap", "check_unique", "check_not_null", "check_bounds",
    "apply_defaults", "master_change_capture",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_stays_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_month_reads_prune_partitions(spark, sf_small):
    w = Warehouse(spark, sf_small)
    store = TableStore(spark, new_workspace(spark, "plan-test"))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    df = store.read_parts(load.HEADERS, schemas.INVOICE.struct(), {"2026-12"})
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(load_month" in plan and "2026-12" in plan
    months = {r.load_month for r in df.select("load_month").distinct().collect()}
    assert months == {"2026-12"}


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.overdue_receivables(spark, sf_small))
    assert "PushedFilters: [IsNotNull(outstanding), IsNotNull(due_date), " \
           "GreaterThan(outstanding,0.000000)" in plan
    plan = _plan(jobs.top_items_by_month(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit before the shuffle
