"""Runs that overlap, are taken back or refresh single invoices, on the given tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.config import DEFAULT_RUN as RUN
from ledgerstar.config import new_workspace
from ledgerstar.operators import flatten, kept_summary, load
from ledgerstar.operators.marts import Star
from ledgerstar.operators.star_reports import sales_summary
from ledgerstar.plans import jobs, pipeline
from ledgerstar.sources.detail_fetches import first_answers
from ledgerstar.sources.store import PART, TablesChanged, TableStore
from ledgerstar.sources.tables import Warehouse


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_resumed_older_run_leaves_newer_rows(spark, sf_mid):
    """As if the older run had ended before the newer one began."""
    w = Warehouse(spark, sf_mid)
    store = TableStore(spark, new_workspace(spark, "in-order"))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    load.window_replace(store, first_answers(w.doc_fetches), RUN.window_start, RUN.window_end,
                        RUN.run_ts, RUN.age_as_of)
    late = pipeline.fetches_dated(w.doc_fetches, dt.date(2026, 12, 15))[1]
    newer = dt.datetime(2027, 1, 4, 6)
    load.window_replace(store, late, dt.date(2026, 12, 16), RUN.window_end, newer, RUN.age_as_of)
    got = jobs.older_run_resumed(spark, sf_mid)
    want = store.read(load.HEADERS, schemas.INVOICE.struct())
    columns = ["invoice_id", "trans_date", "status", "total_amount", "outstanding", "extracted_at"]
    _same(got.select(*columns), want.select(*columns))
    assert got.agg(F.sum("lines")).first()[0] == store.read(
        load.LINES, schemas.INVOICE_DETAIL.struct()).join(want, "invoice_id", "left_semi").count()
    assert {r[0] for r in got.select("extracted_at").distinct().collect()} >= {newer, RUN.run_ts}


def test_resumed_run_uses_the_months_it_noted(spark, sf_small, monkeypatch):
    searched = []
    touched = load._touched_months

    def noted(store, change):
        searched.append(change.run_ts)
        return touched(store, change)

    monkeypatch.setattr(load, "_touched_months", noted)
    jobs.older_run_resumed(spark, sf_small)
    assert searched == [RUN.run_ts.isoformat(), "2027-01-04T06:00:00"]


def test_two_writers_of_one_table(spark):
    one = TableStore(spark, new_workspace(spark, "writers"))
    other = TableStore(spark, one.root)
    rows = spark.range(3)
    with pytest.raises(TablesChanged):
        with one.transaction("one"):
            one.publish_full("a", one.stage("a", rows, "one"), "one")
            other.publish_full("a", other.stage("a", rows, "other"), "other")
    assert one.runs() == ["other"] and one.read("a", rows.schema).count() == 3
    with one.transaction("one"):  # another table does not stand in the way
        one.publish_full("a", one.stage("a", rows.limit(1), "one"), "one")
        other.publish_full("b", other.stage("b", rows, "other"), "other-b")
        assert other.read("a", rows.schema).count() == 3
    assert other.read("a", rows.schema).count() == 1 and one.read("b", rows.schema).count() == 3


def test_weekly_run_taken_back_and_done_again(spark, sf_small):
    rows = defaultdict(dict)
    for r in jobs.weekly_run_undone(spark, sf_small).collect():
        rows[r.moment][r.table_name] = (r.row_count, r.new_rows)
    assert rows["undone"] == rows["before"] and rows["again"] == rows["run"]
    assert all(new == 0 for _, new in rows["before"].values())
    assert rows["run"]["customer"][1] == rows["run"]["customer"][0]  # all carry the new run's time
    assert 0 < rows["run"]["invoice"][1] < rows["run"]["invoice"][0]


def test_sales_bridge_explains_the_difference(spark, sf_mid):
    before = Warehouse(spark, sf_mid).invoice
    after = jobs.invoice_window_replace(spark, sf_mid)

    def sums(df, sign):
        zero = F.lit(0).cast("decimal(22,6)")
        return df.select(F.year("trans_date").alias("year"), F.month("trans_date").alias("month"),
                         "currency_code", *[(F.coalesce(c, zero) * sign).alias(n) for c, n in (
                             ("total_amount", "t"), ("outstanding", "o"))])

    want = {tuple(r)[:3]: tuple(r)[3:] for r in sums(before, -1).unionByName(sums(after, 1))
            .groupBy("year", "month", "currency_code").agg(F.sum("t"), F.sum("o")).collect()}
    got, kinds = defaultdict(lambda: (0, 0)), set()
    for r in jobs.monthly_sales_bridge(spark, sf_mid).collect():
        place = (r.year, r.month, r.currency_code)
        got[place] = (got[place][0] + r.total_change, got[place][1] + r.outstanding_change)
        kinds.add(r.change)
    assert {k: v for k, v in want.items() if any(v)} == {k: v for k, v in got.items() if any(v)}
    assert kinds == {"added", "removed", "moved_in", "moved_out", "amended"}


def test_open_invoices_are_refreshed(spark, sf_mid):
    w = Warehouse(spark, sf_mid)
    docs = {r.invoice_id: r for r in
            flatten.flatten_invoice(w.doc_fetches, RUN.run_ts, RUN.age_as_of).collect()}
    stored = {r.invoice_id: r for r in w.invoice.where("outstanding > 0").collect()}
    got = {r.invoice_id: r for r in jobs.open_invoice_refresh(spark, sf_mid).collect()}
    assert got.keys() == stored.keys() and 0 < sum(r.refreshed for r in got.values()) < len(got)
    for i, r in got.items():
        now = docs.get(i, stored[i])
        assert tuple(r)[1:] == (i in docs, stored[i].outstanding, now.outstanding, now.status)


def test_kept_summary_equals_a_new_one(spark, sf_mid, monkeypatch):
    read, store_of = [], []
    month_sums = kept_summary._month_sums

    def noted(store, months, run):
        read.append(months)
        store_of.append(store)
        return month_sums(store, months, run)

    monkeypatch.setattr(kept_summary, "_month_sums", noted)
    got = jobs.sales_summary_refresh(spark, sf_mid)
    store = store_of[0]
    star = Star(spark, pipeline.StoredRaw(store), RUN.run_ts)
    want = sales_summary(star.fact_sales(), star.dim_date(), star.dim_customer())
    assert Counter(got.collect()) == Counter(want.select(got.columns).collect())
    assert len(read) == 2 and "2026-12" in read[1] and len(read[1]) < len(read[0]) / 4
    commits = store.head()
    kept_summary.update_sales_summary(store, RUN, "again")
    assert store.head() == commits


def test_id_ranges_leave_out_gaps(spark):
    ids = spark.createDataFrame([(i,) for i in [5, 6, 7, 900, 901, 10**12, 10**12 + 3]], "i bigint")
    assert load.id_ranges(ids, "i", 2) == [(5, 901), (10**12, 10**12 + 3)]
    assert load.id_ranges(ids.where("i < 0"), "i") == []
    assert load.id_ranges(ids.where("i = 5"), "i") == [(5, 5)]


def test_new_rows_of_later_states(spark):
    schema = "a bigint, b bigint, c string"
    store = TableStore(spark, new_workspace(spark, "new_rows"))

    def published(run, rows):
        store.publish_full("customer_notes", store.stage("customer_notes", spark.createDataFrame(
            rows, schema), run), run)
        return store.at(store.head())

    before = published("old", [(1, None, "x"), (2, 2, None), (2, 2, None)])
    later = {"same": before, "rewritten": published("again", [(2, 2, None), (1, None, "x")]),
             "new": published("new", [(None, 1, "x"), (None, 1, "x"), (2, 2, None), (2, 2, "")])}
    assert pipeline.new_row_counts(before, later, "customer_notes") == {"same": 0, "rewritten": 0, "new": 3}


def test_rows_that_are_not_gathered_stay_in_their_tasks(spark):
    rows = spark.range(0, 40, 1, 4).select("id", F.lit("2026-12").alias(PART))
    store = TableStore(spark, new_workspace(spark, "gather"))
    files = {gather: spark.read.parquet(store.stage(
        "t", rows, f"run-{gather}", True, ("id",), gather, lambda df: df.withColumn("twice", 2 * F.col("id")))
    ) for gather in (True, False)}
    assert {gather: len(df.inputFiles()) for gather, df in files.items()} == {True: 1, False: 4}
    for df in files.values():
        assert sorted((r.id, r.twice) for r in df.collect()) == [(i, 2 * i) for i in range(40)]


def test_taking_over_history_shuffles_lines_once(spark, sf_small, monkeypatch):
    gathered = {}

    def stage(self, name, df, *args, **options):
        gathered[name] = options.get("gather", True)
        return staged(self, name, df, *args, **options)

    staged = TableStore.stage
    monkeypatch.setattr(TableStore, "stage", stage)
    source = Warehouse(spark, sf_small)
    store = TableStore(spark, new_workspace(spark, "history"))
    load.import_invoices(store, source.invoice, source.invoice_detail)
    assert gathered[load.LINES] is False  # the join by invoice is the only shuffle
    read = store.read(load.LINES, schemas.INVOICE_DETAIL.struct())
    assert read.exceptAll(source.invoice_detail).isEmpty()
    assert read.count() == source.invoice_detail.count()


def test_taking_over_history_writes_headers_where_they_are_read(spark):
    # Made-up headers of one month, read by four tasks.
    empty = spark.createDataFrame([], schemas.INVOICE.struct())
    ids = spark.range(1, 41, 1, 4).select(F.col("id").alias("invoice_id"))
    headers = ids.select("invoice_id", *[
        (F.lit("2026-12-05") if f.name == "trans_date" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in empty.schema if f.name != "invoice_id"]).select(empty.columns)
    store = TableStore(spark, new_workspace(spark, "headers"))
    load.import_invoices(store, headers, spark.createDataFrame([], schemas.INVOICE_DETAIL.struct()))
    read = store.read(load.HEADERS, schemas.INVOICE.struct())
    assert store.parts(load.HEADERS) == {"2026-12"}
    assert len(read.inputFiles()) == 4  # one if the month had been shuffled into one task
    assert Counter(read.collect()) == Counter(headers.collect())
