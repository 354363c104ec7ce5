"""Load steps: window replace by month equals the direct rule, restarts,
idempotence, landing round trip and the fact month refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.config import DEFAULT_RUN as RUN
from ledgerstar.config import new_workspace
from ledgerstar.operators import flatten, load
from ledgerstar.plans import jobs
from ledgerstar.sources.detail_fetches import chosen_documents
from ledgerstar.sources.store import TableStore
from ledgerstar.sources.tables import Warehouse


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def direct(spark, folder):
    """The window replace computed on whole tables, without month partitions."""
    w = Warehouse(spark, folder)
    inc_h = flatten.flatten_invoice(w.doc_fetches, RUN.run_ts, RUN.age_as_of)
    inc_l = flatten.explode_invoice_lines(w.doc_fetches, RUN.run_ts)
    failed = w.doc_fetches.select("invoice_id").distinct().join(
        chosen_documents(w.doc_fetches).select("invoice_id"), "invoice_id", "left_anti")
    heads = load.replaced_headers(w.invoice, inc_h, failed, RUN.window_start, RUN.window_end)
    window_ids = w.invoice.where(F.col("trans_date").between(RUN.window_start, RUN.window_end)) \
        .select("invoice_id").join(failed, "invoice_id", "left_anti")
    replaced = inc_h.select("invoice_id").unionByName(window_ids).distinct()
    lines = load.replaced_lines(w.invoice_detail, inc_l, replaced)
    return heads.cache(), lines.cache()


def test_window_replace_headers(spark, folder, direct):
    _same(jobs.invoice_window_replace(spark, folder), direct[0])


def test_window_replace_lines(spark, folder, direct):
    _same(jobs.window_replace_lines(spark, folder), direct[1])


def test_restart_and_rerun_give_one_clean_state(spark, folder, direct):
    w = Warehouse(spark, folder)
    store = TableStore(spark, new_workspace(spark, "restart-test"))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    args = (store, w.doc_fetches, RUN.window_start, RUN.window_end, RUN.run_ts, RUN.age_as_of)
    for step in ("change_kept", "staged"):
        with pytest.raises(load.RunStopped):
            load.window_replace(*args, stop_after=step)
        # Stopped before the one commit: headers and lines are both still old.
        _same(store.read(load.HEADERS, schemas.INVOICE.struct()), w.invoice)
        _same(store.read(load.LINES, schemas.INVOICE_DETAIL.struct()), w.invoice_detail)
    load.window_replace(*args)
    before = store.version(load.HEADERS)
    load.window_replace(*args)
    assert store.version(load.HEADERS) == before
    _same(store.read(load.HEADERS, schemas.INVOICE.struct()), direct[0])
    _same(store.read(load.LINES, schemas.INVOICE_DETAIL.struct()), direct[1])


def test_stop_before_publish_leaves_tables(spark, sf_mid):
    w = Warehouse(spark, sf_mid)
    store = TableStore(spark, new_workspace(spark, "stop-test"))
    load.import_invoices(store, w.invoice, w.invoice_detail)
    with pytest.raises(load.RunStopped):
        load.window_replace(store, w.doc_fetches, RUN.window_start, RUN.window_end, RUN.run_ts,
                            RUN.age_as_of, stop_after="staged")
    _same(store.read(load.HEADERS, schemas.INVOICE.struct()), w.invoice)
    _same(store.read(load.LINES, schemas.INVOICE_DETAIL.struct()), w.invoice_detail)


def test_month_refresh_equals_full_rebuild(spark, folder, direct):
    from ledgerstar.operators.marts import FACT_COLUMNS, Star

    refreshed = jobs.fact_sales_month_refresh(spark, folder)

    class Replaced:
        def __init__(self, base):
            self.base = base

        def __getattr__(self, name):
            return getattr(self.base, name)

        invoice = property(lambda self: direct[0])
        invoice_detail = property(lambda self: direct[1])

    star = Star(spark, Replaced(Warehouse(spark, folder)), RUN.run_ts)
    _same(refreshed.select(*FACT_COLUMNS), star.fact_sales())


def test_append_is_idempotent_and_refuses_stored_ids(spark, sf_mid):
    out = jobs.append_load(spark, sf_mid)
    assert out.count() == out.select("invoice_id").distinct().count()
    stored = Warehouse(spark, sf_mid).invoice
    _same(out.join(stored.select("invoice_id"), "invoice_id", "left_semi"), stored)


def test_csv_landing_round_trip(spark, sf_mid):
    _same(jobs.csv_land_and_scan(spark, sf_mid), Warehouse(spark, sf_mid).item)


def test_csv_missing_landing_is_an_error(spark):
    from ledgerstar.sources.csv_landing import scan_csv

    with pytest.raises(Exception):
        scan_csv(spark, new_workspace(spark, "nothing") + "/item_x", schemas.ITEM.struct()).count()


def test_master_refresh_rerun_gives_same_tables(spark, sf_mid):
    w = Warehouse(spark, sf_mid)
    store = TableStore(spark, new_workspace(spark, "refresh-test"))
    first = load.master_full_refresh(store, w.list_pages, w.doc_fetches, RUN.run_ts,
                                     RUN.age_as_of, "r1").collect()
    snap = {s.stored: store.read(s.stored, s.struct()).cache() for s in schemas.MASTER_TABLES}
    second = load.master_full_refresh(store, w.list_pages, w.doc_fetches, RUN.run_ts,
                                      RUN.age_as_of, "r2").collect()
    assert sorted(first) == sorted(second)
    for s in schemas.MASTER_TABLES:
        t = store.read(s.stored, s.struct())
        assert t.count() == t.select("id").distinct().count()
        _same(t, snap[s.stored])


def test_global_line_ids_do_not_depend_on_partitioning(spark, sf_mid):
    from ledgerstar.operators.integrity import global_line_ids

    lines = Warehouse(spark, sf_mid).invoice_detail
    a = global_line_ids(spark, lines.repartition(3))
    b = global_line_ids(spark, lines.repartition(11))
    _same(a, b)
    assert a.agg(F.min("line_no"), F.max("line_no")).first() == (1, lines.count())


def test_stream_equals_batch_choice(spark, sf_mid, tmp_path):
    from ledgerstar.streaming.latest_document import run_latest_documents

    fetches = Warehouse(spark, sf_mid).doc_fetches
    # The same rows split over several files in scrambled order: several micro-batches.
    src = str(tmp_path / "fetches")
    fetches.orderBy(F.rand(7)).repartition(5).write.parquet(src)
    ws = new_workspace(spark, "stream-test")
    got = run_latest_documents(spark, src, ws)
    batch = flatten.flatten_invoice(fetches, RUN.run_ts, RUN.age_as_of)
    want = chosen_documents(fetches).select("invoice_id", "fetched_at").join(
        batch.select("invoice_id", "status", "total_amount", "trans_date"), "invoice_id")
    _same(got, want)
    # A restart with the same checkpoint neither loses nor repeats state.
    _same(run_latest_documents(spark, src, ws), want)


def test_rank_with_ties_and_null_groups(spark):
    from ledgerstar.operators.ranking import rank_desc_within

    # Made-up amounts: ties inside a group, a NULL group, a group of one.
    rows = [(1, 10, 5.0), (1, 11, 7.0), (1, 12, 7.0), (1, 13, 1.0), (None, 20, 3.0),
            (None, 21, 3.0), (2, 30, 0.0)]
    df = spark.createDataFrame(rows, "g bigint, c bigint, v double").repartition(4)
    got = {r.c: r.rank for r in rank_desc_within(spark, df, "g", "v").collect()}
    assert got == {11: 1, 12: 1, 10: 3, 13: 4, 20: 1, 21: 1, 30: 1}


def test_running_total_over_a_hot_group(spark):
    from ledgerstar.operators.ranking import running_total_within

    # Made-up rows: group 1 holds nearly everything, group NULL and 2 a few.
    rows = [(1, i, float(i % 7)) for i in range(500)] + [(2, 1, 1.0), (None, 1, 2.0),
                                                        (None, 2, 3.0)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v double").repartition(7)
    got = {(r.g, r.o): (r.running_total, r.seq_no)
           for r in running_total_within(spark, df, "g", ["o"], "v").collect()}
    acc = 0.0
    for i in range(500):
        acc += float(i % 7)
        assert got[(1, i)] == (acc, i + 1)
    assert got[(2, 1)] == (1.0, 1) and got[(None, 1)] == (2.0, 1) and got[(None, 2)] == (5.0, 2)


def test_csv_edge_values_round_trip(spark):
    from ledgerstar.sources.csv_landing import land_csv, scan_csv

    # Made-up item rows with the awkward values a landing must keep.
    schema = schemas.ITEM.struct()
    base = {f.name: None for f in schemas.ITEM.fields}
    texts = ["NA", "null", "", "  spaced  ", 'say "hi", ok', "line1\r\nline2", "Ñandú çafé",
             "0079200860345", "\\N"]
    rows = []
    for i, t in enumerate(texts):
        r = dict(base, id=i, name=t, item_type="SERVICE", notes=t, item_no=None)
        rows.append(tuple(r[f.name] for f in schemas.ITEM.fields))
    df = spark.createDataFrame(rows, schema)
    root = new_workspace(spark, "csv-edges")
    back = scan_csv(spark, land_csv(df, root, "item_20261201_20261231"), schema)
    _same(back, df)
    empty = scan_csv(spark, land_csv(df.limit(0), root, "item_empty"), schema)
    assert empty.count() == 0 and empty.columns == df.columns


def test_jdbc_publish_reads_back_the_fact(spark, sf_small):
    back = jobs.jdbc_publish(spark, sf_small)
    assert back.rdd.getNumPartitions() > 1  # read over several connections
    _same(back, jobs.fact_sales(spark, sf_small))


def test_stream_state_compaction(spark, sf_mid, tmp_path):
    from ledgerstar.streaming import latest_document
    from ledgerstar.streaming.sink import compact_state, latest_state

    fetches = Warehouse(spark, sf_mid).doc_fetches
    src = str(tmp_path / "fetches")
    fetches.orderBy(F.rand(3)).repartition(4).write.parquet(src)
    ws = new_workspace(spark, "compaction-test")
    before = latest_document.run_latest_documents(spark, src, ws)
    state = f"{ws}/state"
    upto = compact_state(spark, state, ["invoice_id"], latest_document.RESULT)
    assert upto is not None
    assert compact_state(spark, state, ["invoice_id"], latest_document.RESULT) == upto
    _same(latest_state(spark, state, ["invoice_id"], latest_document.RESULT), before)
