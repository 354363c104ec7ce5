"""A plain-Python reading of the extract tables, written independently of the
Spark code, used as the expected result for the JSON-derived jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

from ledgerstar import schemas

RUN_TS = dt.datetime(2027, 1, 4, 2, 15)
AGE_AS_OF = dt.date(2027, 1, 4)
_MISSING = object()


class JFloat(str):
    """A JSON number with a fraction or exponent, kept as its text."""


def loads(text):
    try:
        return json.loads(text, parse_float=JFloat)
    except (TypeError, ValueError):
        return _MISSING


def walk(rec, path):
    cur = rec
    for step in path.split("."):
        if not isinstance(cur, dict) or step not in cur:
            return None
        cur = cur[step]
    return cur


def day_first(text, with_time=False):
    if not isinstance(text, str):
        return None
    pat = r"(\d{1,2})/(\d{1,2})/(\d{4})" + (r", (\d{1,2}):(\d{2})" if with_time else "")
    m = re.fullmatch(pat, text)
    if not m:
        return None
    try:
        d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        if with_time:
            return dt.datetime(d.year, d.month, d.day, int(m.group(4)), int(m.group(5)))
        return d
    except ValueError:
        return None


def typed(value, dtype):
    if value is None:
        return None
    if dtype == "string":
        if isinstance(value, (dict, list)):
            return None
        if isinstance(value, bool):
            return "true" if value else "false"
        return str(value)
    if dtype in ("bigint", "int"):
        if isinstance(value, bool) or isinstance(value, JFloat):
            return None
        if isinstance(value, int):
            return value
        if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
            return int(value)
        return None
    if dtype.startswith("decimal"):
        if isinstance(value, (bool, dict, list)):
            return None
        try:
            d = decimal.Decimal(str(value))
        except decimal.InvalidOperation:
            return None
        q = d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return q if abs(q) < decimal.Decimal(10) ** 16 else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    if dtype == "date":
        return day_first(value)
    if dtype == "timestamp_ntz":
        return day_first(value, with_time=True)
    raise AssertionError(dtype)


def row_of(rec, spec, overrides=None):
    out = {}
    for f in spec.fields:
        if overrides and f.name in overrides:
            out[f.name] = overrides[f.name]
        elif f.name == "extracted_at":
            out[f.name] = RUN_TS
        elif f.path:
            out[f.name] = typed(walk(rec, f.path), f.dtype)
        else:
            out[f.name] = None
    return out


def chosen_documents(folder):
    fetches = pq.read_table(f"{folder}/invoice_doc_fetches.parquet").to_pylist()
    best = {}
    for r in fetches:
        if r["http_status"] != 200:
            continue
        doc = loads(r["body"])
        if not isinstance(doc, dict) or typed(doc.get("id"), "bigint") is None:
            continue
        cur = best.get(r["invoice_id"])
        if cur is None or r["fetched_at"] > cur[0]:
            best[r["invoice_id"]] = (r["fetched_at"], doc)
    return best


def invoice_headers(folder):
    out = []
    for _, doc in chosen_documents(folder).values():
        td = typed(doc.get("transDate"), "date")
        age = (AGE_AS_OF - td).days if td else None
        out.append(row_of(doc, schemas.INVOICE, {"invoice_age_days": age}))
    return out


def invoice_lines(folder):
    out = []
    for _, doc in chosen_documents(folder).values():
        items = doc.get("detailItem")
        if not isinstance(items, list):
            continue
        for e in items:
            if isinstance(e, dict):
                out.append(row_of(e, schemas.INVOICE_DETAIL, {
                    "invoice_id": typed(doc.get("id"), "bigint"),
                    "invoice_number": typed(doc.get("number"), "string")}))
    return out


def master_records(folder, spec):
    pages = pq.read_table(f"{folder}/api_list_pages.parquet").to_pylist()
    out = []
    for p in pages:
        if p["entity"] != spec.entity:
            continue
        body = loads(p["body"])
        d = body.get("d") if isinstance(body, dict) else None
        if not isinstance(d, list):
            continue
        for rec in d:
            if isinstance(rec, dict):
                out.append((rec, row_of(rec, spec)))
    return out


def bounds_violations(folder):
    """(entity, row_id, column, reason) like the bounds check."""
    units = [(s.entity, s, master_records(folder, s)) for s in schemas.MASTER_TABLES]
    docs = list(chosen_documents(folder).values())
    inv = []
    for _, doc in docs:
        td = typed(doc.get("transDate"), "date")
        inv.append((doc, row_of(doc, schemas.INVOICE,
                                {"invoice_age_days": (AGE_AS_OF - td).days if td else None})))
    units.append(("invoice", schemas.INVOICE, inv))
    lines = []
    for _, doc in docs:
        items = doc.get("detailItem")
        for e in items if isinstance(items, list) else []:
            if isinstance(e, dict):
                lines.append((e, row_of(e, schemas.INVOICE_DETAIL, {
                    "invoice_id": typed(doc.get("id"), "bigint"),
                    "invoice_number": typed(doc.get("number"), "string")})))
    units.append(("invoiceDetail", schemas.INVOICE_DETAIL, lines))
    out = []
    for entity, spec, recs in units:
        for src, row in recs:
            for f in spec.fields:
                v = row[f.name]
                if f.dtype == "string" and f.max_len is not None and v is not None \
                        and len(v) > f.max_len:
                    out.append((entity, row[spec.key], f.name, "too_long"))
                if f.path and walk(src, f.path) is not None and v is None:
                    out.append((entity, row[spec.key], f.name, "not_typed"))
    return out


def list_rejects(folder):
    out = []
    for p in pq.read_table(f"{folder}/api_list_pages.parquet").to_pylist():
        body = loads(p["body"])
        d = body.get("d") if isinstance(body, dict) else None
        for i, rec in enumerate(d if isinstance(d, list) else [], start=1):
            if not isinstance(rec, dict):
                out.append(("list", p["entity"], p["page"], i, "not_object"))
    return out


def reject_split(folder):
    out = list_rejects(folder)
    for r in pq.read_table(f"{folder}/invoice_doc_fetches.parquet").to_pylist():
        if r["http_status"] != 200:
            out.append(("detail", "invoice", r["invoice_id"], None, "fetch_failed"))
            continue
        doc = loads(r["body"])
        if not isinstance(doc, dict) or typed(doc.get("id"), "bigint") is None:
            out.append(("detail", "invoice", r["invoice_id"], None, "bad_json"))
    for invoice_id, (_, doc) in chosen_documents(folder).items():
        items = doc.get("detailItem")
        for i, e in enumerate(items if isinstance(items, list) else [], start=1):
            if not isinstance(e, dict):
                out.append(("detail", "invoiceDetail", invoice_id, i, "not_object"))
    return out


def listing_window(folder):
    best, counts = {}, {}
    for p in pq.read_table(f"{folder}/api_list_pages.parquet").to_pylist():
        if p["entity"] != "salesInvoice":
            continue
        body = loads(p["body"])
        d = body.get("d") if isinstance(body, dict) else None
        for i, rec in enumerate(d if isinstance(d, list) else [], start=1):
            if not isinstance(rec, dict):
                continue
            invoice_id = typed(rec.get("id"), "bigint")
            if invoice_id is None:
                continue
            counts[invoice_id] = counts.get(invoice_id, 0) + 1
            at = (p["page"], i)
            if invoice_id not in best or at > best[invoice_id][0]:
                best[invoice_id] = (at, typed(rec.get("number"), "string"),
                                    typed(rec.get("transDate"), "date"))
    return [(k, v[1], v[2], counts[k]) for k, v in best.items()]


def fetch_status(folder):
    out = {}
    for r in pq.read_table(f"{folder}/invoice_doc_fetches.parquet").to_pylist():
        doc = loads(r["body"]) if r["http_status"] == 200 else None
        usable = isinstance(doc, dict) and typed(doc.get("id"), "bigint") is not None
        s = out.setdefault(r["invoice_id"], [0, 0, None, None, False])
        s[0] += 1
        s[1] += r["http_status"] != 200
        if s[3] is None or (r["fetched_at"], r["http_status"]) > (s[3], s[2]):
            s[2], s[3] = r["http_status"], r["fetched_at"]
        s[4] = s[4] or usable
    return [(k, *v) for k, v in out.items()]


def hierarchy(rows_by_kind):
    """rows_by_kind: {kind: [(id, name, parent_name)]} -> result tuples."""
    out = []
    for kind, rows in rows_by_kind.items():
        by_name = {}
        for i, n, _ in rows:
            by_name[n] = min(i, by_name.get(n, i))
        parent = {i: by_name.get(p) if p is not None else None for i, _, p in rows}
        name = {}
        for i, n, _ in rows:
            name.setdefault(i, n)
        for i, n, _ in rows:
            seen, chain, cur = {i}, [n], i
            cycle = False
            while parent.get(cur) is not None:
                nxt = parent[cur]
                if nxt in seen:
                    cycle = True
                    break
                seen.add(nxt)
                chain.append(name[nxt])
                cur = nxt
            if cycle:
                out.append((kind, i, n, None, None, None, True))
            else:
                out.append((kind, i, n, chain[-1], len(chain) - 1, tuple(reversed(chain)), False))
    return out


def classify_units(folder):
    """(entity, reason or None, row, page, position) per unit, first reason first."""
    units = []
    for spec in schemas.MASTER_TABLES:
        for p in pq.read_table(f"{folder}/api_list_pages.parquet").to_pylist():
            if p["entity"] != spec.entity:
                continue
            body = loads(p["body"])
            d = body.get("d") if isinstance(body, dict) else None
            for i, rec in enumerate(d if isinstance(d, list) else [], start=1):
                if not isinstance(rec, dict):
                    units.append((spec.entity, "not_object", None, p["page"], i))
                    continue
                row = row_of(rec, spec)
                units.append((spec.entity, _reason(rec, row, spec), row, p["page"], i))
    for _, doc in chosen_documents(folder).values():
        td = typed(doc.get("transDate"), "date")
        row = row_of(doc, schemas.INVOICE,
                     {"invoice_age_days": (AGE_AS_OF - td).days if td else None})
        units.append(("invoice", _reason(doc, row, schemas.INVOICE), row, None, None))
        items = doc.get("detailItem")
        for i, e in enumerate(items if isinstance(items, list) else [], start=1):
            if not isinstance(e, dict):
                units.append(("invoiceDetail", "not_object", None, None, i))
                continue
            row = row_of(e, schemas.INVOICE_DETAIL, {
                "invoice_id": typed(doc.get("id"), "bigint"),
                "invoice_number": typed(doc.get("number"), "string")})
            units.append(("invoiceDetail", _reason(e, row, schemas.INVOICE_DETAIL), row, None, i))
    return units


def _reason(src, row, spec):
    if any(row[c] is None for c in spec.required):
        return "null_required"
    too_long = not_typed = False
    for f in spec.fields:
        v = row[f.name]
        if f.dtype == "string" and f.max_len is not None and v is not None and len(v) > f.max_len:
            too_long = True
        if f.path and walk(src, f.path) is not None and v is None:
            not_typed = True
    return "too_long" if too_long else "not_typed" if not_typed else None


def refreshed_master(folder, spec):
    """The table a full refresh loads: valid rows, one per id, the row from the
    highest page and later position winning."""
    best = {}
    for entity, reason, row, page, pos in classify_units(folder):
        if entity != spec.entity or reason is not None:
            continue
        key = row[spec.key]
        if key not in best or (page, pos) > best[key][0]:
            best[key] = ((page, pos), row)
    return [row for _, row in best.values()]
