"""The star schema against its reference SQL, and its documented edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators import marts, star_reports
from ledgerstar.plans import jobs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.mark.parametrize("name,sql", [
    ("dim_branch", marts.DIM_BRANCH_SQL),
    ("dim_customer", marts.DIM_CUSTOMER_SQL),
    ("dim_item", marts.DIM_ITEM_SQL),
    ("dim_warehouse", marts.DIM_WAREHOUSE_SQL),
    ("dim_date", marts.DIM_DATE_SQL),
])
def test_dimensions_match_reference(spark, sf_mid, con, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_mid), con, sql)


def test_sales_summary(spark, sf_mid, con):
    assert_same(jobs.sales_summary(spark, sf_mid), con, star_reports.SALES_SUMMARY_SQL)


def test_sales_by_branch_month(spark, sf_mid, con):
    assert_same(jobs.sales_by_branch_month(spark, sf_mid), con,
                star_reports.SALES_BY_BRANCH_MONTH_SQL)


def test_fact_unresolved_keys(spark, sf_mid, con):
    assert_same(jobs.fact_unresolved_keys(spark, sf_mid), con,
                star_reports.FACT_UNRESOLVED_KEYS_SQL)


def test_calendar_edges(spark):
    cal = marts.dim_date(spark).cache()
    assert cal.count() == 36888
    flags = cal.agg(F.count_if("is_month_end"), F.count_if("is_quarter_end"),
                    F.count_if("is_year_end")).first()
    assert tuple(flags) == (1211, 403, 100)
    row = cal.where(F.col("date_day") == dt.date(2010, 1, 3)).first()
    assert (row.day_of_week, row.week_of_year, row.iso_week_of_year, row.year) == (0, 53, 200953, 2010)
    row = cal.where(F.col("date_day") == dt.date(2024, 12, 30)).first()
    assert (row.day_of_week, row.week_of_year, row.iso_week_of_year, row.year) == (1, 1, 202501, 2024)
    cal.unpersist()


def test_surrogate_key_text(spark):
    from ledgerstar.functions.keys import surrogate_key

    row = spark.range(1).select(surrogate_key(F.lit(1)).alias("a"),
                                surrogate_key(F.lit(dt.date(2025, 10, 3))).alias("b")).first()
    assert row.a == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.b == "bf0a083522c6ac734d3d28c942c78670"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_fact_sales_written_matches_sql(spark, any_folder):
    assert_same(jobs.fact_sales(spark, any_folder), duck(any_folder), marts.FACT_SALES_SQL)


def test_late_arrival_stream_matches_sql(spark, any_folder):
    from ledgerstar.streaming import late_arrival

    assert_same(jobs.late_arrival_report(spark, any_folder), duck(any_folder),
                late_arrival.LATE_ARRIVAL_REPORT_SQL)


def test_mart_build_counts(spark, sf_mid, con):
    got = {r.mart: r.row_count for r in jobs.mart_build(spark, sf_mid).collect()}
    want = {
        "dim_branch": con.execute("SELECT count(*) FROM raw_branch").fetchone()[0],
        "dim_customer": con.execute("SELECT count(*) FROM raw_customer").fetchone()[0],
        "dim_item": con.execute("SELECT count(*) FROM raw_item").fetchone()[0],
        "dim_warehouse": con.execute("SELECT count(*) FROM raw_warehouse").fetchone()[0],
        "dim_date": 36888,
        "fact_sales": con.execute("SELECT count(*) FROM raw_invoice_detail l JOIN raw_invoice h "
                                  "USING (invoice_id)").fetchone()[0],
    }
    assert got == want


def test_fact_properties(spark, sf_mid):
    from ledgerstar.operators.marts import FACT_KEYS
    from ledgerstar.sources.tables import Warehouse

    star = marts.Star(spark, Warehouse(spark, sf_mid), dt.datetime(2027, 1, 4, 2, 15))
    fact = star.fact_sales().cache()
    assert fact.count() == fact.select("id").distinct().count()
    dims = {"item_id": star.dim_item(), "customer_id": star.dim_customer(),
            "branch_id": star.dim_branch(), "warehouse_id": star.dim_warehouse()}
    for key in FACT_KEYS:
        dim = dims.get(key, star.dim_date())
        unresolved = fact.where(F.col(key).isNotNull()).join(
            dim.select(F.col("id").alias(key)), key, "left_anti")
        assert unresolved.count() == 0, key
    w = Warehouse(spark, sf_mid)
    with_header = w.invoice_detail.join(w.invoice.select("invoice_id").distinct(), "invoice_id",
                                        "left_semi")
    sums = [F.sum(c).alias(c) for c in ("quantity", "gross_amount", "sales_amount")]
    assert tuple(fact.agg(*sums).first()) == tuple(with_header.agg(*sums).first())
    fact.unpersist()


def test_replace_leaves_rows_outside_the_window(spark, sf_mid):
    from ledgerstar.sources.tables import Warehouse

    w = Warehouse(spark, sf_mid)
    after = jobs.invoice_window_replace(spark, sf_mid)
    fetched = w.doc_fetches.select("invoice_id").distinct()
    outside = w.invoice.where(~F.coalesce(F.col("trans_date").between(
        dt.date(2026, 12, 1), dt.date(2026, 12, 31)), F.lit(False)))
    untouched = outside.join(fetched, "invoice_id", "left_anti")
    assert untouched.exceptAll(after).count() == 0
