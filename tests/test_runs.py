"""End-to-end runs checked against the steps they are made of."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq

from ledgerstar import schemas
from ledgerstar.config import RunParams
from ledgerstar.operators.listing import invoice_listing_window
from ledgerstar.plans import jobs, pipeline
from ledgerstar.sources.store import TableStore
from ledgerstar.sources.tables import Warehouse
from tests import reference_json as ref


def test_paged_scan_matches_python(spark, sf_mid):
    want = Counter()
    for p in pq.read_table(f"{sf_mid}/api_list_pages.parquet").to_pylist():
        if p["entity"] != "customer":
            continue
        d = json.loads(p["body"]).get("d") or []
        for i, rec in enumerate(d, start=1):
            want[(p["entity"], p["page"], i, json.dumps(rec, sort_keys=True))] += 1
    got = Counter((r.entity, r.page, r.position, json.dumps(json.loads(r.record), sort_keys=True))
                  for r in jobs.paged_scan(spark, sf_mid).collect())
    assert got == want


def test_weekly_run_counts_equal_each_step(spark, sf_mid):
    got = {r.table_name: r.row_count for r in jobs.weekly_incremental_run(spark, sf_mid).collect()}
    refreshed = {r.entity: r.rows_loaded for r in jobs.master_full_refresh(spark, sf_mid).collect()}
    for spec in schemas.MASTER_TABLES:
        assert got[spec.stored] == refreshed[spec.entity]
    assert got["invoice"] == jobs.invoice_window_replace(spark, sf_mid).count()
    assert got["invoice_detail"] == jobs.window_replace_lines(spark, sf_mid).count()
    assert got["dim_customer"] == got["customer"] and got["dim_item"] == got["item"]
    assert got["dim_warehouse"] == got["warehouse"] and got["dim_date"] == 36888
    assert got["dim_branch"] == pq.read_metadata(f"{sf_mid}/raw_branch.parquet").num_rows
    assert len(got) == 13


def test_backfill_loads_every_document_once(spark, sf_mid):
    got = {r.entity: (r.status, r.rows_loaded)
           for r in jobs.historical_backfill(spark, sf_mid).collect()}
    for spec in schemas.MASTER_TABLES:
        assert got[spec.entity] == ("loaded", len(ref.refreshed_master(sf_mid, spec)))
    heads = {row["invoice_id"] for row in ref.invoice_headers(sf_mid)}
    lines = {row["detail_id"] for row in ref.invoice_lines(sf_mid)}
    assert got["invoice"] == ("loaded", len(heads))
    assert got["invoiceDetail"] == ("loaded", len(lines))


def test_customer_history_is_consistent(spark, sf_mid):
    hist = jobs.customer_scd2_history(spark, sf_mid).collect()
    changes = {r.id: r.change for r in jobs.master_change_capture(spark, sf_mid).collect()}
    by_id = {}
    for r in hist:
        by_id.setdefault(r.id, []).append(r)
    for i, versions in by_id.items():
        current = [v for v in versions if v.is_current]
        change = changes.get(i)
        assert len(current) == (0 if change == "delete" else 1)
        assert len(versions) == (2 if change == "update" else 1)
        for v in versions:
            assert v.is_current == (v.valid_to is None)
            assert v.valid_to is None or v.valid_from < v.valid_to


def test_sales_by_root_category_month(spark, sf_mid):
    import duckdb

    from ledgerstar.operators.marts import FACT_SALES_SQL, DIM_DATE_SQL

    rows = {}
    for kind, table in (("customer", "raw_customer_category"), ("item", "raw_item_category")):
        rows[kind] = [(r["id"], r["name"], r["parent_name"])
                      for r in pq.read_table(f"{sf_mid}/{table}.parquet").to_pylist()]
    tree = [r for r in ref.hierarchy(rows) if r[0] == "item"]
    root_of = {}
    for _, cid, name, root, *_ in sorted(tree, key=lambda r: r[1]):
        root_of.setdefault(name, root)
    con = duckdb.connect()
    for t in ("raw_invoice", "raw_invoice_detail", "raw_item", "raw_customer", "raw_branch",
              "raw_warehouse"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    con.execute("CREATE TABLE roots(name VARCHAR, root VARCHAR)")
    con.executemany("INSERT INTO roots VALUES (?, ?)", list(root_of.items()))
    want = con.execute(f"""
        WITH f AS ({FACT_SALES_SQL}), d AS ({DIM_DATE_SQL}),
        i AS (SELECT md5(CAST(id AS VARCHAR)) AS id, any_value(item_category_name) AS cat
              FROM raw_item GROUP BY 1)
        SELECT CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), r.root,
               count(*), CAST(sum(f.sales_amount) AS DECIMAL(38,6))
        FROM f LEFT JOIN d ON f.inv_date_id = d.id LEFT JOIN i ON f.item_id = i.id
        LEFT JOIN roots r ON r.name = i.cat GROUP BY 1, 2, 3""").fetchall()
    got = [tuple(r) for r in jobs.sales_by_root_category_month(spark, sf_mid).collect()]
    assert Counter(got) == Counter(want)


def test_history_over_several_refreshes(spark):
    import datetime as dt

    from ledgerstar.operators import history

    spec = schemas.CUSTOMER_CATEGORY  # a small table stands in for any master
    t0, t1, t2 = (dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1))
    cols = "id bigint, name string, default_category boolean, parent_name string, " \
           "extracted_at timestamp_ntz"
    # Made-up snapshots: 2 changes then comes back; 3 is deleted; 4 appears.
    s0 = spark.createDataFrame([(1, "a", None, None, t0), (2, "b", None, None, t0),
                                (3, "c", None, None, t0)], cols)
    s1 = spark.createDataFrame([(1, "a", None, None, t1), (2, "B", None, None, t1),
                                (4, "d", None, None, t1)], cols)
    s2 = spark.createDataFrame([(1, "a", None, None, t2), (2, "b", None, None, t2),
                                (3, "c", None, None, t2), (4, "d", None, None, t2)], cols)
    h = history.scd2_apply(history.scd2_start(s0, spec), s1, spec, t1)
    h = history.scd2_apply(h, s2, spec, t2)
    got = sorted((r.id, r.version, r.name, r.valid_from, r.valid_to, r.is_current)
                 for r in h.collect())
    assert got == [
        (1, 1, "a", t0, None, True),
        (2, 1, "b", t0, t1, False), (2, 2, "B", t1, t2, False), (2, 3, "b", t2, None, True),
        (3, 1, "c", t0, t1, False), (3, 2, "c", t2, None, True),
        (4, 1, "d", t1, None, True),
    ]


def test_command_line_writes_a_result(spark, sf_small, tmp_path):
    from ledgerstar.__main__ import main

    out = str(tmp_path / "status")
    assert main(["invoice_status_summary", sf_small, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.invoice_status_summary(spark, sf_small).count()


def _stored(spark, root, name, spec):
    return TableStore(spark, root).read(name, spec.struct())


def test_two_weekly_runs_build_on_each_other(spark, sf_mid, tmp_path):
    both, one = str(tmp_path / "both"), str(tmp_path / "one")
    rows = jobs.consecutive_weekly_runs(spark, sf_mid, RunParams(warehouse=both)).collect()
    assert len(rows) == 26 and {r.run for r in rows} == {1, 2}
    jobs.weekly_incremental_run(spark, sf_mid, RunParams(warehouse=one))
    for name, spec in (("invoice", schemas.INVOICE), ("invoice_detail", schemas.INVOICE_DETAIL)):
        got, want = (_stored(spark, root, name, spec) for root in (both, one))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert got.count() == next(r.row_count for r in rows if (r.run, r.table_name) == (2, name))


def test_new_warehouse_loads_listed_invoices_only(spark, sf_mid, tmp_path):
    w = Warehouse(spark, sf_mid)
    # Without the first invoice page, some fetched invoices are not listed.
    pages = w.list_pages.where("not (entity = 'salesInvoice' and page = 1)")
    store = pipeline.open_warehouse(spark, str(tmp_path / "new"), sf_mid, history=False)
    got = {r.table_name: r.row_count for r in
           pipeline.new_warehouse(spark, store, pages, w.doc_fetches, RunParams()).collect()}
    listed = {r.invoice_id for r in invoice_listing_window(pages).collect()}
    fetched = {row["invoice_id"] for row in ref.invoice_headers(sf_mid)}
    assert got["invoice"] == len(listed & fetched) < len(fetched)
    assert got["customer"] == len(ref.refreshed_master(sf_mid, schemas.CUSTOMER))
    assert len(got) == 13 and got["fact_sales"] == got["invoice_detail"]
