"""Billing checks and receivables on the stored invoice tables.

All amounts are decimal(22,6) and are summed exactly as decimal(38,6).  Line
aggregates are computed per invoice before any join, so the one shuffle of the
line table carries a few partial sums per invoice instead of every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.dates import date_lit
from ledgerstar.functions.money import (discount_rate, exact_product, exact_sum,
                                        outstanding_for_status, zero_sum)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Line count and gross/net totals per invoice id, orphans included."""
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("gross_amount").try_cast("decimal(22,6)").alias("gross_total"),
        exact_sum("sales_amount").try_cast("decimal(22,6)").alias("sales_total"),
    )


INVOICE_TOTALS_SQL = """
SELECT invoice_id, count(*)::BIGINT AS lines,
       sum(gross_amount)::DECIMAL(22,6) AS gross_total,
       sum(sales_amount)::DECIMAL(22,6) AS sales_total
FROM raw_invoice_detail GROUP BY invoice_id
"""


def header_line_reconciliation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose subtotal or total differs from the sums of their lines."""
    sums = lines.groupBy("invoice_id").agg(
        exact_sum("gross_amount").alias("line_gross"),
        exact_sum("sales_amount").alias("line_sales"),
    )
    joined = headers.select("invoice_id", "sub_total", "total_amount").join(sums, "invoice_id")
    differs = ~F.col("sub_total").eqNullSafe(F.col("line_gross")) | \
        ~F.col("total_amount").eqNullSafe(F.col("line_sales"))
    return joined.where(differs).select("invoice_id", "sub_total", "line_gross",
                                        "total_amount", "line_sales")


HEADER_LINE_RECONCILIATION_SQL = """
WITH s AS (SELECT invoice_id, sum(gross_amount)::DECIMAL(38,6) AS line_gross,
                  sum(sales_amount)::DECIMAL(38,6) AS line_sales
           FROM raw_invoice_detail GROUP BY invoice_id)
SELECT h.invoice_id, h.sub_total, s.line_gross, h.total_amount, s.line_sales
FROM raw_invoice h JOIN s ON h.invoice_id = s.invoice_id
WHERE h.sub_total IS DISTINCT FROM s.line_gross OR h.total_amount IS DISTINCT FROM s.line_sales
"""


def line_amount_check(lines: DataFrame) -> DataFrame:
    """Recomputed gross per line, whether the stored gross agrees, and the
    effective discount rate."""
    expected = exact_product(F.col("quantity"), F.col("unit_price"))
    return lines.select(
        "detail_id",
        expected.alias("expected_gross"),
        F.coalesce(F.col("gross_amount") == expected, F.lit(False)).alias("gross_ok"),
        discount_rate(F.col("gross_amount"), F.col("sales_amount")).alias("discount_rate"),
    )


LINE_AMOUNT_CHECK_SQL = """
SELECT detail_id,
       round(quantity::DECIMAL(38,12) * unit_price::DECIMAL(38,12), 6)::DECIMAL(38,6)
           AS expected_gross,
       coalesce(gross_amount = round(quantity::DECIMAL(38,12) * unit_price::DECIMAL(38,12), 6),
                FALSE) AS gross_ok,
       CASE WHEN gross_amount <> 0 THEN
            round(1 - sales_amount::DECIMAL(38,18) / gross_amount::DECIMAL(38,18), 6)::DECIMAL(38,6)
       END AS discount_rate
FROM raw_invoice_detail
"""


def sync_header_totals(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Header totals recomputed from the lines; outstanding follows the status.

    A header without lines keeps its stored amounts; a matched NULL sum
    overwrites (this is not a coalesce).
    """
    t = totals.select("invoice_id", F.lit(True).alias("_has_lines"), "gross_total", "sales_total")
    j = headers.select("invoice_id", "status", "sub_total", "total_amount", "outstanding") \
        .join(t, "invoice_id", "left")
    matched = F.col("_has_lines").isNotNull()
    new_total = F.col("sales_total")
    return j.select(
        "invoice_id", "status",
        F.when(matched, F.col("gross_total")).otherwise(F.col("sub_total")).alias("sub_total"),
        F.when(matched, new_total).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(matched, outstanding_for_status(F.col("status"), new_total))
        .otherwise(F.col("outstanding")).alias("outstanding"),
    )


SYNC_HEADER_TOTALS_SQL = f"""
WITH t AS ({INVOICE_TOTALS_SQL})
SELECT h.invoice_id, h.status,
       CASE WHEN t.invoice_id IS NOT NULL THEN t.gross_total ELSE h.sub_total END AS sub_total,
       CASE WHEN t.invoice_id IS NOT NULL THEN t.sales_total ELSE h.total_amount END
           AS total_amount,
       CASE WHEN t.invoice_id IS NULL THEN h.outstanding
            WHEN h.status = 'PAID' THEN 0::DECIMAL(22,6)
            WHEN h.status = 'PARTIAL' THEN round(t.sales_total * 0.35, 6)::DECIMAL(22,6)
            ELSE t.sales_total END AS outstanding
FROM raw_invoice h LEFT JOIN t ON h.invoice_id = t.invoice_id
"""


def due_date_check(headers: DataFrame) -> DataFrame:
    """Headers whose due date is not the transaction date plus the term's days
    ('Net N' gives N days, 'COD' none); other terms are not checked."""
    term = F.col("payment_term_name")
    days = F.regexp_extract(term, r"\ANet ([0-9]+)\z", 1).try_cast("int")
    expected = (F.when(term.rlike(r"\ANet [0-9]+\z"), F.date_add(F.col("trans_date"), days))
                .when(term == "COD", F.col("trans_date")))
    return headers.where(F.col("trans_date").isNotNull()).select(
        "invoice_id", "trans_date", "payment_term_name", "due_date",
        expected.alias("expected_due_date"),
    ).where(F.col("expected_due_date").isNotNull()
            & ~F.col("due_date").eqNullSafe(F.col("expected_due_date")))


DUE_DATE_CHECK_SQL = """
WITH e AS (
  SELECT invoice_id, trans_date, payment_term_name, due_date,
         CASE WHEN regexp_full_match(payment_term_name, 'Net [0-9]+')
                   THEN trans_date + CAST(substr(payment_term_name, 5) AS INTEGER)
              WHEN payment_term_name = 'COD' THEN trans_date END AS expected_due_date
  FROM raw_invoice WHERE trans_date IS NOT NULL)
SELECT invoice_id, trans_date, payment_term_name, due_date,
       CAST(expected_due_date AS DATE) AS expected_due_date
FROM e WHERE expected_due_date IS NOT NULL AND due_date IS DISTINCT FROM expected_due_date
"""


def overdue_receivables(headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices past due at ``as_of`` that still have an amount outstanding."""
    return headers.where((F.col("outstanding") > 0) & (F.col("due_date") < date_lit(as_of))) \
        .select("invoice_id", "customer_id", "invoice_number", "due_date",
                F.datediff(date_lit(as_of), F.col("due_date")).alias("days_overdue"),
                "outstanding", "currency_code")


OVERDUE_RECEIVABLES_SQL = """
SELECT invoice_id, customer_id, invoice_number, due_date,
       CAST(DATE '2026-12-28' - due_date AS INTEGER) AS days_overdue, outstanding, currency_code
FROM raw_invoice WHERE outstanding > 0 AND due_date < DATE '2026-12-28'
"""

AGING_BUCKETS = ("not_due", "d1_30", "d31_60", "d61_90", "over_90", "no_date")


def receivables_aging(headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Outstanding amounts per customer and currency in buckets of days past due."""
    days = F.datediff(date_lit(as_of), F.coalesce(F.col("due_date"), F.col("trans_date")))
    bucket = (F.when(days.isNull(), "no_date").when(days <= 0, "not_due")
              .when(days <= 30, "d1_30").when(days <= 60, "d31_60")
              .when(days <= 90, "d61_90").otherwise("over_90"))
    open_ = headers.where(F.col("outstanding") > 0).select(
        "customer_id", "currency_code", "outstanding", bucket.alias("_bucket"))
    sums = [zero_sum(F.when(F.col("_bucket") == b, F.col("outstanding"))).alias(b)
            for b in AGING_BUCKETS]
    out = open_.groupBy("customer_id", "currency_code").agg(*sums)
    total = sum((F.col(b) for b in AGING_BUCKETS[1:]), F.col(AGING_BUCKETS[0]))
    return out.withColumn("total", total.cast("decimal(38,6)"))


RECEIVABLES_AGING_SQL = """
WITH o AS (
  SELECT customer_id, currency_code, outstanding,
         DATE '2026-12-28' - coalesce(due_date, trans_date) AS days
  FROM raw_invoice WHERE outstanding > 0)
SELECT customer_id, currency_code,
       coalesce(sum(outstanding) FILTER (WHERE days <= 0), 0)::DECIMAL(38,6) AS not_due,
       coalesce(sum(outstanding) FILTER (WHERE days BETWEEN 1 AND 30), 0)::DECIMAL(38,6) AS d1_30,
       coalesce(sum(outstanding) FILTER (WHERE days BETWEEN 31 AND 60), 0)::DECIMAL(38,6) AS d31_60,
       coalesce(sum(outstanding) FILTER (WHERE days BETWEEN 61 AND 90), 0)::DECIMAL(38,6) AS d61_90,
       coalesce(sum(outstanding) FILTER (WHERE days > 90), 0)::DECIMAL(38,6) AS over_90,
       coalesce(sum(outstanding) FILTER (WHERE days IS NULL), 0)::DECIMAL(38,6) AS no_date,
       sum(outstanding)::DECIMAL(38,6) AS total
FROM o GROUP BY customer_id, currency_code
"""


def credit_limit_breach(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Customers with a set credit-limit flag whose open receivables exceed it."""
    open_ = headers.where(F.col("outstanding") > 0).groupBy("customer_id").agg(
        exact_sum("outstanding").alias("open_amount"),
        F.count(F.lit(1)).alias("open_invoices"))
    limited = customers.where(F.col("customer_limit_amount")
                              & F.col("customer_limit_amount_value").isNotNull()) \
        .select(F.col("id").alias("customer_id"),
                F.col("customer_limit_amount_value").alias("limit_amount"))
    j = limited.join(open_, "customer_id")
    return j.where(F.col("open_amount") > F.col("limit_amount")).select(
        "customer_id", "limit_amount", "open_amount", "open_invoices",
        (F.col("open_amount") - F.col("limit_amount")).cast("decimal(38,6)").alias("excess"))


CREDIT_LIMIT_BREACH_SQL = """
WITH o AS (SELECT customer_id, sum(outstanding)::DECIMAL(38,6) AS open_amount,
                  count(*)::BIGINT AS open_invoices
           FROM raw_invoice WHERE outstanding > 0 GROUP BY customer_id)
SELECT c.id AS customer_id, c.customer_limit_amount_value AS limit_amount, o.open_amount,
       o.open_invoices, (o.open_amount - c.customer_limit_amount_value)::DECIMAL(38,6) AS excess
FROM raw_customer c JOIN o ON o.customer_id = c.id
WHERE c.customer_limit_amount AND c.customer_limit_amount_value IS NOT NULL
  AND o.open_amount > c.customer_limit_amount_value
"""


def invoice_status_summary(headers: DataFrame) -> DataFrame:
    """Counts and amounts per payment status and currency (NULLs are groups)."""
    return headers.groupBy("status", "currency_code").agg(
        F.count(F.lit(1)).alias("invoices"),
        exact_sum("total_amount").alias("total_amount"),
        exact_sum("outstanding").alias("outstanding"),
        F.count_if(F.col("outstanding").isNull()).alias("null_outstanding"),
    )


INVOICE_STATUS_SUMMARY_SQL = """
SELECT status, currency_code, count(*)::BIGINT AS invoices,
       sum(total_amount)::DECIMAL(38,6) AS total_amount,
       sum(outstanding)::DECIMAL(38,6) AS outstanding,
       count(*) FILTER (WHERE outstanding IS NULL)::BIGINT AS null_outstanding
FROM raw_invoice GROUP BY status, currency_code
"""
