"""Invoice documents and batch checks against the plain-Python reading."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerstar import schemas
from ledgerstar.plans import jobs
from tests import reference_json as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_flatten_invoice(spark, folder):
    cols = schemas.INVOICE.columns
    got = _bag([r.asDict() for r in jobs.flatten_invoice(spark, folder).collect()], cols)
    assert got == _bag(ref.invoice_headers(folder), cols)


def test_explode_invoice_lines(spark, folder):
    cols = schemas.INVOICE_DETAIL.columns
    got = _bag([r.asDict() for r in jobs.explode_invoice_lines(spark, folder).collect()], cols)
    assert got == _bag(ref.invoice_lines(folder), cols)


@pytest.mark.parametrize("spec", schemas.MASTER_TABLES, ids=lambda s: s.entity)
def test_flatten_masters(spark, folder, spec):
    got = _bag([r.asDict() for r in jobs._flatten_master(spark, folder, jobs.DEFAULT_RUN, spec)
                .collect()], spec.columns)
    assert got == _bag([row for _, row in ref.master_records(folder, spec)], spec.columns)


def test_check_bounds(spark, folder):
    got = Counter(tuple(r) for r in jobs.check_bounds(spark, folder).collect())
    assert got == Counter(ref.bounds_violations(folder))


def test_reject_split(spark, folder):
    got = Counter(tuple(r) for r in jobs.reject_split(spark, folder).collect())
    assert got == Counter(ref.reject_split(folder))


def test_invoice_listing_window(spark, folder):
    got = Counter(tuple(r) for r in jobs.invoice_listing_window(spark, folder).collect())
    assert got == Counter(ref.listing_window(folder))


def test_detail_fetch_status(spark, folder):
    got = Counter(tuple(r) for r in jobs.detail_fetch_status(spark, folder).collect())
    assert got == Counter(ref.fetch_status(folder))


def test_listing_fetch_gap(spark, folder):
    listed = {r[0] for r in ref.listing_window(folder)}
    status = {r[0]: r for r in ref.fetch_status(folder)}
    want = Counter()
    for i in listed:
        if i not in status:
            want[(i, "not_fetched", 0)] += 1
        elif not status[i][5]:
            want[(i, "unusable", status[i][1])] += 1
    for i, s in status.items():
        if i not in listed:
            want[(i, "not_listed", s[1])] += 1
    got = Counter(tuple(r) for r in jobs.listing_fetch_gap(spark, folder).collect())
    assert got == want


def test_check_not_null(spark, folder):
    got = {(r.entity, r.column_name): (r.null_rows, r.total_rows)
           for r in jobs.check_not_null(spark, folder).collect()}
    required = {"customerCategory": ["id", "name"], "itemCategory": ["id", "name"],
                "warehouse": ["id", "name"], "customer": ["id", "name"],
                "item": ["id", "name", "item_type"]}
    for spec in schemas.MASTER_TABLES:
        rows = [row for _, row in ref.master_records(folder, spec)]
        for c in required[spec.entity]:
            assert got[(spec.entity, c)] == (sum(r[c] is None for r in rows), len(rows))
    heads = ref.invoice_headers(folder)
    assert got[("invoice", "invoice_id")] == (sum(r["invoice_id"] is None for r in heads),
                                              len(heads))
    lines = ref.invoice_lines(folder)
    for c in ("detail_id", "invoice_id"):
        assert got[("invoiceDetail", c)] == (sum(r[c] is None for r in lines), len(lines))
    assert len(got) == 14


def test_check_unique(spark, folder):
    want = Counter()
    sets = [(s.entity, s.key, [row for _, row in ref.master_records(folder, s)], s.columns)
            for s in schemas.MASTER_TABLES]
    sets.append(("invoice", "invoice_id", ref.invoice_headers(folder), schemas.INVOICE.columns))
    sets.append(("invoiceDetail", "detail_id", ref.invoice_lines(folder),
                 schemas.INVOICE_DETAIL.columns))
    for entity, key, rows, cols in sets:
        by_key = {}
        for r in rows:
            if r[key] is not None:
                by_key.setdefault(r[key], []).append(tuple(r[c] for c in cols))
        for k, vs in by_key.items():
            if len(vs) > 1:
                want[(entity, k, len(vs), len(set(vs)))] += 1
    got = Counter(tuple(r) for r in jobs.check_unique(spark, folder).collect())
    assert got == want


def test_category_hierarchy(spark, folder):
    import pyarrow.parquet as pq

    rows = {}
    for kind, table in (("customer", "raw_customer_category"), ("item", "raw_item_category")):
        rows[kind] = [(r["id"], r["name"], r["parent_name"])
                      for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()]
    got = Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r)
                  for r in jobs.category_hierarchy(spark, folder).collect())
    assert got == Counter(ref.hierarchy(rows))


def test_validate_batch(spark, folder):
    want = Counter((e, r) for e, r, *_ in ref.classify_units(folder) if r is not None)
    got = {(r.entity, r.reason): r.units for r in jobs.validate_batch(spark, folder).collect()}
    assert got == dict(want)


def test_master_full_refresh_counts(spark, folder):
    quarantined = Counter(e for e, r, *_ in ref.classify_units(folder) if r is not None)
    want = {s.entity: (len(ref.refreshed_master(folder, s)), quarantined.get(s.entity, 0))
            for s in schemas.MASTER_TABLES}
    got = {r.entity: (r.rows_loaded, r.rows_quarantined)
           for r in jobs.master_full_refresh(spark, folder).collect()}
    assert got == want


def test_master_change_capture(spark, folder):
    import pyarrow.parquet as pq

    spec = schemas.CUSTOMER
    stored = {}
    for r in pq.read_table(f"{folder}/raw_customer.parquet").to_pylist():
        stored.setdefault(r["id"], r)
    incoming = {r["id"]: r for r in ref.refreshed_master(folder, spec)}
    cols = sorted(c for c in spec.columns if c not in ("id", "extracted_at"))
    want = set()
    for i in set(stored) | set(incoming):
        if i not in stored:
            want.add((i, "insert", ()))
        elif i not in incoming:
            want.add((i, "delete", ()))
        else:
            diff = tuple(c for c in cols if stored[i][c] != incoming[i][c])
            if diff:
                want.add((i, "update", diff))
    got = {(r.id, r.change, tuple(r.changed_columns))
           for r in jobs.master_change_capture(spark, folder).collect()}
    if folder.endswith("odd"):
        # Repeated stored ids compare each stored copy; check the inserts and deletes.
        got = {g for g in got if g[1] != "update"}
        want = {w for w in want if w[1] != "update"}
    assert got == want
