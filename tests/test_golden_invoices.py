"""Hand-worked invoices: line pricing, line totals and header sync."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstar.functions.codes import document_code
from ledgerstar.functions.money import line_pricing
from ledgerstar.operators import billing

# Made-up invoices: (id, status, [(item, quantity, price)]); line n gets 10% off
# when n is a multiple of 5, else 5% when a multiple of 3.
INVOICES = [
    (100001, "OPEN", [(49, 3, 66250), (56, 4, 75000), (3, 5, 9575)]),
    (100002, "PARTIAL", [(50, 4, 67775), (57, 5, 76525), (4, 6, 11100), (11, 7, 19850)]),
    (100003, "OPEN", [(51, 5, 69300), (58, 6, 78050), (5, 7, 12625), (12, 8, 21375),
                      (19, 9, 30125)]),
    (100004, "PAID", [(52, 6, 70825), (59, 7, 79575)]),
]
EXPECTED = {
    100001: ("546625", "544231.25", "544231.25"),
    100002: ("859275", "855945", "299580.75"),
    100003: ("1345300", "1313768.75", "1313768.75"),
    100004: ("981975", "981975", "0"),
}


def test_golden_invoice_totals(spark):
    lines = [(v * 10 + n, v, item, q, p, n)
             for v, _, ls in INVOICES for n, (item, q, p) in enumerate(ls, start=1)]
    df = spark.createDataFrame(lines, "detail_id long, invoice_id long, item_id long, "
                                      "q long, p long, n int")
    n = F.col("n")
    discount = F.when(n % 5 == 0, F.lit("0.10")).when(n % 3 == 0, F.lit("0.05")).otherwise("0")
    gross, net = line_pricing(F.col("q"), F.col("p"), discount)
    priced = df.select("detail_id", "invoice_id", gross.alias("gross_amount"),
                       net.alias("sales_amount"))
    headers = spark.createDataFrame(
        [(v, s, None, None, None) for v, s, _ in INVOICES],
        "invoice_id long, status string, sub_total decimal(22,6), total_amount decimal(22,6), "
        "outstanding decimal(22,6)")
    synced = billing.sync_header_totals(headers, billing.invoice_totals(priced))
    got = {r.invoice_id: (r.sub_total, r.total_amount, r.outstanding) for r in synced.collect()}
    assert got == {k: tuple(Decimal(x) for x in v) for k, v in EXPECTED.items()}


def test_header_without_lines_keeps_totals(spark):
    headers = spark.createDataFrame([(1, "PAID", Decimal("5"), Decimal("6"), Decimal("7"))],
                                    "invoice_id long, status string, sub_total decimal(22,6), "
                                    "total_amount decimal(22,6), outstanding decimal(22,6)")
    none = spark.createDataFrame([], "invoice_id long, gross_amount decimal(22,6), "
                                     "sales_amount decimal(22,6)")
    r = billing.sync_header_totals(headers, billing.invoice_totals(none)).first()
    assert (r.sub_total, r.total_amount, r.outstanding) == (Decimal(5), Decimal(6), Decimal(7))


def test_pricing_rounds_once(spark):
    gross, net = line_pricing(F.lit("0.001225"), F.lit("0.001225"), F.lit("0.10"))
    r = spark.range(1).select(gross.alias("g"), net.alias("n")).first()
    assert (r.g, r.n) == (Decimal("0.000002"), Decimal("0.000001"))


def test_document_code(spark):
    r = spark.range(1).select(document_code("INV-", F.lit(42), 6).alias("a"),
                              document_code("C", F.lit(1234567), 3).alias("b")).first()
    assert (r.a, r.b) == ("INV-000042", "C1234567")


def test_lateral_expand_guards_zero(spark):
    from ledgerstar.operators.integrity import serial_unit_expand

    # Made-up lines: quantities 2.7, 0.5 and NULL of a serial-numbered item.
    lines = spark.createDataFrame([(1, 9, 5, Decimal("2.7")), (2, 9, 5, Decimal("0.5")),
                                   (3, 9, 5, None)],
                                  "detail_id long, invoice_id long, item_id long, "
                                  "quantity decimal(22,6)")
    items = spark.createDataFrame([(5, True)], "id long, manage_sn boolean")
    got = sorted((r.detail_id, r.unit_no) for r in serial_unit_expand(lines, items).collect())
    assert got == [(1, 1), (1, 2)]


def test_unit_expand_crosses_chunks(spark):
    from ledgerstar.operators import integrity

    lines = spark.createDataFrame([(1, 9, 5, Decimal("25000.9"))],
                                  "detail_id long, invoice_id long, item_id long, "
                                  "quantity decimal(22,6)")
    items = spark.createDataFrame([(5, True)], "id long, manage_sn boolean")
    units = integrity.serial_unit_expand(lines, items)
    r = units.agg(F.count("*"), F.min("unit_no"), F.max("unit_no"),
                  F.countDistinct("unit_no")).first()
    assert tuple(r) == (25000, 1, 25000, 25000)


def test_apply_defaults_fills_only_absent_columns(spark):
    import datetime as dt

    from ledgerstar import schemas
    from ledgerstar.operators.quality import apply_defaults

    run = dt.datetime(2027, 1, 4, 2, 15)
    # Made-up branch rows: street present but NULL, extraction time present.
    given = spark.createDataFrame([(1, "A", None, dt.datetime(2020, 1, 1))],
                                  "id long, name string, street string, "
                                  "extracted_at timestamp_ntz")
    r = apply_defaults(given, schemas.BRANCH, run).first()
    assert r.asDict() == {"id": 1, "name": "A", "street": None, "city": None, "province": None,
                          "country": None, "zip_code": None,
                          "extracted_at": dt.datetime(2020, 1, 1)}
    bare = apply_defaults(given.select("id", "name"), schemas.BRANCH, run).first()
    assert bare.extracted_at == run
    assert apply_defaults(given, schemas.BRANCH, run).columns == schemas.BRANCH.columns
