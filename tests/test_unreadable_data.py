"""Data that cannot be read stops a run and changes no table; loads that build on each other."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.config import DEFAULT_RUN as RUN
from ledgerstar.config import new_workspace
from ledgerstar.functions import json as J
from ledgerstar.operators import billing, load, quality, sales_reports
from ledgerstar.plans import pipeline
from ledgerstar.sources import rest_api
from ledgerstar.sources.store import TableStore
from ledgerstar.sources.tables import Warehouse
from ledgerstar.streaming.late_arrival import run_late_arrivals


def _store(spark, folder, name):
    w = Warehouse(spark, folder)
    store = TableStore(spark, new_workspace(spark, name))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    return w, store


def test_cut_off_list_page_changes_no_table(spark, sf_small):
    w, store = _store(spark, sf_small, "cut-page")
    pipeline.adopt_raw(store, sf_small, ["raw_branch", "raw_customer"])
    # A list page cut off on its way, made up for the test.
    cut = w.list_pages.withColumn("body", F.when(
        (F.col("entity") == "customer") & (F.col("page") == 1), F.expr("left(body, 200)"))
        .otherwise(F.col("body")))
    before = store.head(), store.log.numbers()
    with pytest.raises(Exception):
        pipeline.weekly_run(spark, store, cut, w.doc_fetches, RUN, w.branch)
    again = TableStore(spark, store.root)
    assert (again.head(), again.log.numbers()) == before and not again.exists("item")


def test_unreadable_staged_folder_is_an_error(spark, sf_small):
    _, store = _store(spark, sf_small, "lost-folder")
    with pytest.raises(Exception):
        store.publish_parts(load.HEADERS, f"{store.root}/invoice/data/gone", {"2026-12"}, "x")
    assert TableStore(spark, store.root).version(load.HEADERS) == 1


class ErrorPage:
    """A made-up API that answers page 2 with an error page and status 200."""

    def request(self, method, path, params):
        page = int(params["sp.page"])
        return 200, "<html>busy</html>" if page == 2 else json.dumps({"d": [page]})


def test_error_page_with_status_200_fails_the_listing():
    reader = rest_api._SlicedReader({"entity": "customer", "requestsPerSecond": "0"}, ErrorPage)
    with pytest.raises(RuntimeError, match="page 2"):
        list(reader.read(reader.partitions()[0]))


def test_no_connection_is_a_failed_status():
    # Nothing listens on port 9 of this machine.
    api = rest_api.HttpTransport("http://127.0.0.1:9", timeout=0.2)
    assert api.request("GET", "x", {}) == (rest_api.NO_ANSWER, None)


def test_stream_reads_a_table_folder(spark, sf_small, tmp_path):
    folder = str(tmp_path / "raw_invoice.parquet")
    Warehouse(spark, sf_small).invoice.repartition(5).write.parquet(folder)
    results = [run_late_arrivals(spark, table, new_workspace(spark, "late"), files).collect()
               for table, files in ((f"{sf_small}/raw_invoice.parquet", 1), (folder, 2))]
    assert results[0] and sorted(results[0]) == sorted(results[1])


def _document(invoice_id, line_id, quantity):
    return json.dumps({"id": invoice_id, "number": "S-1", "transDate": "05/12/2026",
                       "detailItem": [{"id": line_id, "quantity": quantity}]})


def test_lines_follow_their_appended_header(spark):
    # Made up: a line is stored before its header, the header is appended, and
    # the invoice is then replaced.
    store = TableStore(spark, new_workspace(spark, "orphans"))
    none = spark.createDataFrame([], schemas.INVOICE.struct())
    row = {f.name: None for f in schemas.INVOICE_DETAIL.fields} | {"detail_id": 5, "invoice_id": 1}
    lines = spark.createDataFrame([tuple(row[c] for c in schemas.INVOICE_DETAIL.columns)],
                                  schemas.INVOICE_DETAIL.struct())
    load.import_invoices(store, none, lines)
    head = {f.name: None for f in schemas.INVOICE.fields} | {
        "invoice_id": 1, "trans_date": dt.date(2026, 12, 5)}
    load.append_headers(store, spark.createDataFrame(
        [tuple(head[c] for c in schemas.INVOICE.columns)], schemas.INVOICE.struct()), "append")
    assert store.parts(load.LINES) == {"2026-12"}
    fetches = spark.createDataFrame([(1, dt.datetime(2027, 1, 4), 200, _document(1, 6, 2))],
                                    schemas.INVOICE_DOC_FETCHES)
    args = (store, fetches, RUN.window_start, RUN.window_end, RUN.run_ts, RUN.age_as_of)
    months = load.window_replace(*args)["months"]
    assert [r.detail_id for r in store.read(load.LINES, schemas.INVOICE_DETAIL.struct())
            .collect()] == [6]
    assert load.window_replace(*args)["months"] == months == {"2026-12"}


def test_appending_twice_adds_nothing(spark, sf_small):
    w, store = _store(spark, sf_small, "append-twice")
    rows = w.invoice.limit(5).withColumn("invoice_id", F.col("invoice_id") + 10 ** 9)
    load.append_headers(store, rows, "one")
    once = store.read(load.HEADERS, schemas.INVOICE.struct()).count()
    assert load.append_headers(store, rows, "two").count() == 5
    assert store.read(load.HEADERS, schemas.INVOICE.struct()).count() == once \
        == w.invoice.count() + 5


def test_text_before_a_line_break_is_not_a_number_or_term(spark):
    # Made-up values that end in a line break.
    doc = spark.sql("""SELECT parse_json('{"a": "4\\\\n", "b": "4"}') AS d""")
    assert doc.select(J.integer(F.col("d"), "a"), J.integer(F.col("d"), "b")).first() == (None, 4)
    day = dt.date(2026, 1, 1)
    heads = spark.createDataFrame([(1, day, "Net 30\n", day), (2, day, "Net 30", day)],
                                  "invoice_id int, trans_date date, payment_term_name string, "
                                  "due_date date")
    assert [r.invoice_id for r in billing.due_date_check(heads).collect()] == [2]


def test_base_quantity_is_rounded_once(spark):
    lines = spark.sql("""SELECT 1 AS invoice_id, 1 AS warehouse_id, 0.5BD AS quantity,
                         0.000001BD AS unit_ratio FROM range(2)""")
    heads = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "invoice_id int, trans_date date")
    assert float(sales_reports.warehouse_monthly_volume(lines, heads).first().base_quantity) == 1e-6


def test_invoice_number_of_a_wrong_type_is_reported_for_lines_too(spark):
    body = json.dumps({"id": 1, "number": {"x": 1}, "detailItem": [{"id": 6}]})
    fetches = spark.createDataFrame([(1, dt.datetime(2027, 1, 4), 200, body)],
                                    schemas.INVOICE_DOC_FETCHES)
    units = quality.batch_units(spark.createDataFrame([], schemas.API_LIST_PAGES), fetches,
                                RUN.run_ts, RUN.age_as_of, ["invoice", "invoiceDetail"])
    found = {(r.entity, r.column_name) for r in quality.check_bounds(units).collect()}
    assert {("invoice", "invoice_number"), ("invoiceDetail", "invoice_number")} <= found


def test_all_raw_tables_have_staging_views(spark, sf_small):
    from ledgerstar.operators.marts import Star

    views = Star(spark, Warehouse(spark, sf_small), RUN.run_ts).staging()
    assert len(views) == 8
    assert {n: v.count() for n, v in views.items() if "category" in n} == {
        "stg_customer_category": 11, "stg_item_category": 30}
