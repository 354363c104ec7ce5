"""Flattening JSON against an independent pure-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.config import DEFAULT_RUN
from ledgerstar.operators import flatten
from ledgerstar.plans import jobs


def _walk(rec, path):
    cur = rec
    for step in path.split("."):
        if not isinstance(cur, dict) or step not in cur or cur[step] is None:
            return None
        cur = cur[step]
    return cur


def _typed(value, dtype):
    if value is None:
        return None
    if dtype == "string":
        if isinstance(value, (dict, list)):
            return None
        if isinstance(value, bool):
            return "true" if value else "false"
        return value if isinstance(value, str) else None  # numbers: checked separately
    if dtype in ("bigint", "int"):
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return value
        if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
            return int(value)
        return None
    if dtype.startswith("decimal"):
        if isinstance(value, bool) or not isinstance(value, (int, float, str, decimal.Decimal)):
            return None
        try:
            d = decimal.Decimal(str(value))
        except decimal.InvalidOperation:
            return None
        q = d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return q if abs(q) < decimal.Decimal(10) ** 16 else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    raise AssertionError(dtype)


def python_rows(pages_path, spec):
    table = pq.read_table(pages_path).to_pylist()
    out = []
    for row in table:
        if row["entity"] != spec.entity:
            continue
        try:
            body = json.loads(row["body"], parse_float=decimal.Decimal)
        except ValueError:
            continue
        d = body.get("d") if isinstance(body, dict) else None
        if not isinstance(d, list):
            continue
        for rec in d:
            if not isinstance(rec, dict):
                continue
            vals = []
            for f in spec.fields:
                if f.name == "extracted_at":
                    continue
                v = _walk(rec, f.path)
                if f.dtype == "string" and isinstance(v, (int, float, decimal.Decimal)) \
                        and not isinstance(v, bool):
                    v = "SKIP"  # a number's text form is not compared here
                vals.append(v if v == "SKIP" else _typed(v, f.dtype))
            out.append(vals)
    return out


@pytest.mark.parametrize("spec", schemas.MASTER_TABLES, ids=lambda s: s.entity)
def test_master_flatten_matches_python_reading(spark, sf_mid, spec):
    got = jobs._flatten_master(spark, sf_mid, DEFAULT_RUN, spec).drop("extracted_at").collect()
    want = python_rows(os.path.join(sf_mid, "api_list_pages.parquet"), spec)
    assert len(got) == len(want)
    got_rows = sorted((list(r) for r in got), key=lambda r: tuple(str(x) for x in r))
    want_rows = sorted(want, key=lambda r: tuple(str(x) for x in r))
    # Align on the key, then compare every column the Python reading states.
    by_id = {}
    for r in got_rows:
        by_id.setdefault(r[0], []).append(r)
    for w in want_rows:
        candidates = by_id.get(w[0], [])
        assert any(all(wv == "SKIP" or wv == gv for wv, gv in zip(w, g)) for g in candidates), w


def test_typing_rules_on_odd_records(spark):
    # Made-up list page exercising each typing rule.
    body = json.dumps({"d": [
        {"id": "12", "name": 5, "customerLimitAgeValue": 3.5, "customerLimitAmountValue": "1.0000005",
         "defaultIncTax": "true", "billAddress": "Jl. Satu", "currency": {"code": {"x": 1}},
         "branchId": True, "customerNo": "  C-01 ", "email": "NA"},
        7, "text", None, [1, 2],
        {"id": 13, "name": "x", "customerLimitAmount": False, "term": None, "priceCategory": {}},
    ]})
    pages = spark.createDataFrame([("customer", 1, dt.datetime(2027, 1, 4), body)],
                                  schemas.API_LIST_PAGES)
    rows = {r.id: r for r in flatten.flatten_master(pages, schemas.CUSTOMER,
                                                    DEFAULT_RUN.run_ts).collect()}
    assert set(rows) == {12, 13}
    a = rows[12]
    assert a.name == "5" and a.customer_limit_age_value is None
    assert a.customer_limit_amount_value == decimal.Decimal("1.000001")
    assert a.default_inc_tax is None and a.bill_street is None and a.currency_code is None
    assert a.branch_id is None and a.customer_no == "  C-01 " and a.email == "NA"
    b = rows[13]
    assert b.customer_limit_amount is False and b.term_name is None and b.price_category_name is None
    rejects = flatten.list_rejects(pages).orderBy("position").collect()
    assert [r.position for r in rejects] == [2, 3, 4, 5]


def test_day_first_dates(spark):
    from ledgerstar.functions.dates import parse_day_first

    cases = {"5/2/2026": dt.date(2026, 2, 5), "05/02/2026": dt.date(2026, 2, 5),
             "31/02/2026": None, "05/02/26": None, "2026-02-05": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_day_first(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_invoice_documents(spark, sf_mid):
    heads = jobs.flatten_invoice(spark, sf_mid)
    lines = jobs.explode_invoice_lines(spark, sf_mid)
    assert heads.count() == heads.select("invoice_id").distinct().count()
    # Every line belongs to a chosen document.
    assert lines.join(heads, "invoice_id", "left_anti").count() == 0
    status = jobs.detail_fetch_status(spark, sf_mid)
    assert status.where("usable").count() == heads.count()


def test_numbers_in_text_columns_stay_as_written(spark):
    # A made-up page: numbers of several spellings, and digits inside strings.
    body = r'{"s":true,"d":[{"id":7,"no":1.50,"name":"a \"1.0\" \\","unitPrice":2.50,"notes":1e5},' \
           r'{"id":8,"no":-0.10,"name":"x 1","upcNo":1.0,"itemType":"A-1","notes":"5"},[1.0],3]}'
    pages = spark.createDataFrame([("item", 1, DEFAULT_RUN.run_ts, body)],
                                  "entity string, page int, fetched_at timestamp_ntz, body string")
    a, b = flatten.flatten_master(pages, schemas.ITEM, DEFAULT_RUN.run_ts).orderBy("id").collect()
    assert (a.id, a.item_no, a.name, str(a.unit_price), a.notes) == \
        (7, "1.50", 'a "1.0" \\', "2.500000", "1e5")
    assert (b.id, b.item_no, b.name, b.upc_no, b.item_type, b.notes) == \
        (8, "-0.10", "x 1", "1.0", "A-1", "5")
