"""Reports over the stored tables against their SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerstar import schemas
from ledgerstar.operators import billing, customer_reports, integrity, sales_reports, staging, stock_control
from ledgerstar.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    ("invoice_totals", billing.INVOICE_TOTALS_SQL),
    ("sync_header_totals", billing.SYNC_HEADER_TOTALS_SQL),
    ("header_line_reconciliation", billing.HEADER_LINE_RECONCILIATION_SQL),
    ("line_amount_check", billing.LINE_AMOUNT_CHECK_SQL),
    ("due_date_check", billing.DUE_DATE_CHECK_SQL),
    ("overdue_receivables", billing.OVERDUE_RECEIVABLES_SQL),
    ("receivables_aging", billing.RECEIVABLES_AGING_SQL),
    ("credit_limit_breach", billing.CREDIT_LIMIT_BREACH_SQL),
    ("invoice_status_summary", billing.INVOICE_STATUS_SUMMARY_SQL),
    ("table_counts", integrity.TABLE_COUNTS_SQL),
    ("lines_per_invoice", integrity.LINES_PER_INVOICE_SQL),
    ("orphan_invoice_lines", integrity.ORPHAN_INVOICE_LINES_SQL),
    ("foreign_key_orphans", integrity.FOREIGN_KEY_ORPHANS_SQL),
    ("duplicate_invoice_numbers", integrity.DUPLICATE_INVOICE_NUMBERS_SQL),
    ("date_window", integrity.DATE_WINDOW_SQL),
    ("global_line_ids", integrity.GLOBAL_LINE_IDS_SQL),
    ("serial_unit_expand", integrity.SERIAL_UNIT_EXPAND_SQL),
    ("invoice_customer_enrich", integrity.INVOICE_CUSTOMER_ENRICH_SQL),
    ("line_enrich", integrity.LINE_ENRICH_SQL),
    ("item_price_drift", integrity.ITEM_PRICE_DRIFT_SQL),
    ("discount_by_category", integrity.DISCOUNT_BY_CATEGORY_SQL),
    ("running_customer_balance", sales_reports.RUNNING_CUSTOMER_BALANCE_SQL),
    ("year_over_year_item_sales", sales_reports.YEAR_OVER_YEAR_ITEM_SALES_SQL),
    ("top_items_by_month", sales_reports.TOP_ITEMS_BY_MONTH_SQL),
    ("customer_rank_in_branch", sales_reports.CUSTOMER_RANK_IN_BRANCH_SQL),
    ("warehouse_monthly_volume", sales_reports.WAREHOUSE_MONTHLY_VOLUME_SQL),
    ("daily_sales_calendar", sales_reports.DAILY_SALES_CALENDAR_SQL),
    ("weekday_sales_profile", sales_reports.WEEKDAY_SALES_PROFILE_SQL),
    ("customer_purchase_span", sales_reports.CUSTOMER_PURCHASE_SPAN_SQL),
    ("monthly_cohort_retention", sales_reports.MONTHLY_COHORT_RETENTION_SQL),
    ("bought_together_items", sales_reports.BOUGHT_TOGETHER_ITEMS_SQL),
    ("customer_deep_dive", customer_reports.CUSTOMER_DEEP_DIVE_SQL),
    ("customer_duplicate_groups", customer_reports.CUSTOMER_DUPLICATE_GROUPS_SQL),
    ("customer_scd2_fact_join", customer_reports.CUSTOMER_SCD2_FACT_JOIN_SQL),
    ("item_abc_classes", stock_control.ITEM_ABC_CLASSES_SQL),
    ("quantity_outliers", stock_control.QUANTITY_OUTLIERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def test_approx_distinct_customers_within_bounds(spark, sf_mid):
    got = {(r.branch_id, r.year, r.month): (r.invoices, r.customers_approx)
           for r in jobs.approx_distinct_customers_monthly(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute("""
        SELECT branch_id, year(trans_date), month(trans_date), count(*), count(DISTINCT customer_id)
        FROM raw_invoice WHERE trans_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for b, y, m, n, d in exact:
        inv, est = got[(b, y, m)]
        assert inv == n
        if d < 100:
            assert est == d
        else:
            assert abs(est - d) <= 0.05 * d


def test_invoice_value_quantiles_within_bounds(spark, sf_mid):
    import math

    rows = duck(sf_mid).execute("""
        SELECT branch_id, list(CAST(total_amount AS DOUBLE) ORDER BY total_amount)
        FROM raw_invoice WHERE currency_code = 'IDR' AND total_amount IS NOT NULL
        GROUP BY 1""").fetchall()
    got = {r.branch_id: r for r in jobs.invoice_value_quantiles(spark, sf_mid).collect()}
    assert len(got) == len(rows)
    for b, values in rows:
        r = got[b]
        assert r.invoices == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_staging_profile_counts_each_column(spark, folder):
    con = duck(folder)
    got = {(r.view_name, r.column_name): tuple(r)[2:]
           for r in jobs.staging_profile(spark, folder).collect()}
    seen = 0
    for spec in schemas.RAW_TABLES:
        for field in spec.fields:
            want = con.execute(f"SELECT count(*), count(*) - count({field.name}), "
                               f"count(DISTINCT {field.name}) FROM {spec.name}").fetchone()
            view = spec.name.replace("raw_", "stg_")
            assert got[view, field.stg_name or field.name] == want
            seen += 1
    assert len(got) == seen
    assert spark.table("stg_item_category").columns[0] == "item_category_id"


def test_staging_profile_of_an_empty_view(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert sorted(map(tuple, staging.staging_profile({"v": empty}).collect())) == \
        [("v", "a", 0, 0, 0), ("v", "b", 0, 0, 0)]


def test_volume_of_very_large_quantities(spark):
    from ledgerstar.operators.sales_reports import warehouse_monthly_volume

    # Made-up lines: sums beyond what one decimal product holds, halves and negative fractions.
    rows = [(1, 1, D("200000000000000"), D("12.5")), (1, 2, D("0.000001"), D("0.5")),
            (1, 3, D("-0.000001"), D("0.5")), (1, 4, D("1.5"), None), (1, 4, None, D("3"))]
    lines = spark.createDataFrame(rows, "invoice_id bigint, warehouse_id bigint, "
                                        "quantity decimal(22,6), unit_ratio decimal(22,6)")
    headers = spark.createDataFrame([(1, dt.date(2026, 1, 2))], "invoice_id bigint, trans_date date")
    got = {r.warehouse_id: r.base_quantity for r in warehouse_monthly_volume(lines, headers).collect()}
    assert got == {1: D("2500000000000000"), 2: D("0.000001"), 3: D("-0.000001"), 4: D("1.5")}


def test_weekday_shares_of_nothing(spark):
    from ledgerstar.operators.sales_reports import weekday_sales_profile

    rows = [(dt.date(2026, 1, 5), D(3)), (dt.date(2026, 1, 6), D(-3))]
    headers = spark.createDataFrame(rows, "trans_date date, total_amount decimal(22,6)")
    assert [r.amount_share for r in weekday_sales_profile(headers).collect()] == [None, None]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_plain_ones(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = jobs.item_demand_forecast(spark, folder).collect()
    usual = dict(duck(folder).execute("""
        SELECT l.item_id, sum(l.quantity * coalesce(l.unit_ratio, 1))::DOUBLE / 12
        FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
        WHERE h.trans_date >= '2025-09-01' AND h.trans_date < '2026-09-01' GROUP BY 1""").fetchall())
    tested = [(r.forecast, float(r.actual), usual.get(r.item_id) or 0) for r in rows if r.year == 2026]
    off = sum(abs(f - a) for f, a, _ in tested)
    assert 2 * len(tested) == len(rows)
    assert off <= sum(abs(a) for _, a, _ in tested)
    assert off <= sum(abs(m - a) for _, a, m in tested)


def test_forecast_of_tested_months_ignores_them(spark):
    # Made-up lines: 12 in each month of a year, then a leap.
    months = [dt.date(2025 + (8 + k) // 12, (8 + k) % 12 + 1, 5) for k in range(16)]
    headers = spark.createDataFrame(list(enumerate(months)), "invoice_id bigint, trans_date date")
    lines = spark.createDataFrame(
        [(k, 7, D(4 if k < 12 else 900), D(3) if k % 2 else None) for k in range(16)]
        + [(3, None, D(5), None), (15, 8, D(5), None), (99, 9, D(5), None), (2, 10, None, None)],
        "invoice_id bigint, item_id bigint, quantity decimal(22,6), unit_ratio decimal(22,6)")
    got = {(r.item_id, r.year, r.month): (r.actual, r.forecast) for r in stock_control
           .item_demand_forecast(lines, headers, dt.date(2026, 9, 1)).collect()}
    assert got[7, 2026, 9] == (900, 8.0) and got[7, 2026, 10] == (2700, 8.0)
    assert got[7, 2027, 1] == (None, 12.0) and got[10, 2026, 11] == (0, 0.0)
    assert {k[0] for k in got} == {7, 10} and len(got) == 12
