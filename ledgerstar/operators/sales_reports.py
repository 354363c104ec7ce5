"""Sales analytics straight from the stored invoice tables.

Lines meet their headers in one shuffle join on invoice_id (orphan lines drop
out); every report aggregates with partial (map-side) aggregation, so a hot
customer or item only adds to a partial sum.  Windows are never partitioned by
a key that can hold a large share of the rows: running totals are split by day
and ranked lists are cut to their top rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.dates import date_lit, day_of_week
from ledgerstar.functions.money import base_quantity_parts, exact_sum, rounded_total, zero_sum


def lines_with_dates(lines: DataFrame, headers: DataFrame, line_cols: list[str],
                     header_cols: list[str], header_filter=None) -> DataFrame:
    """Lines joined to their stored header; the header filter runs before the join."""
    h = headers.select("invoice_id", *header_cols)
    if header_filter is not None:
        h = h.where(header_filter)
    return lines.select("invoice_id", *line_cols).join(h, "invoice_id")


def running_customer_balance(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """Per customer, in (trans_date, invoice_id) order: the running total of
    invoiced amounts (NULL counts as 0) and the position of each invoice.

    The running sum is computed over range-partitioned chunks (see
    ``ledgerstar.operators.ranking``), so a customer holding a large share of
    the invoices is spread over many tasks.
    """
    from ledgerstar.operators.ranking import running_total_within

    h = headers.where(F.col("customer_id").isNotNull() & F.col("trans_date").isNotNull()) \
        .select("customer_id", "invoice_id", "trans_date", "total_amount",
                F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(38,6)").alias("_amt"))
    out = running_total_within(spark, h, "customer_id", ["trans_date", "invoice_id"], "_amt")
    return out.select("customer_id", "invoice_id", "trans_date", "total_amount",
                      F.col("running_total").cast("decimal(38,6)").alias("running_total"),
                      "seq_no")


RUNNING_CUSTOMER_BALANCE_SQL = """
SELECT customer_id, invoice_id, trans_date, total_amount,
       sum(coalesce(total_amount, 0)) OVER w::DECIMAL(38,6) AS running_total,
       row_number() OVER w::BIGINT AS seq_no
FROM raw_invoice WHERE customer_id IS NOT NULL AND trans_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY trans_date, invoice_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def year_over_year_item_sales(lines: DataFrame, headers: DataFrame,
                              this_year: int = 2026) -> DataFrame:
    """Net sales per item and month of year, ``this_year`` against the year before."""
    prev = this_year - 1
    j = lines_with_dates(
        lines.where(F.col("item_id").isNotNull()), headers, ["item_id", "sales_amount"],
        ["trans_date"], F.year("trans_date").isin(prev, this_year))
    y = F.year("trans_date")
    out = j.groupBy("item_id", F.month("trans_date").alias("month")).agg(
        zero_sum(F.when(y == prev, F.col("sales_amount"))).alias(f"sales_{prev}"),
        zero_sum(F.when(y == this_year, F.col("sales_amount"))).alias(f"sales_{this_year}"))
    return out.withColumn(
        "growth",
        F.when(F.col(f"sales_{prev}") != 0,
               F.col(f"sales_{this_year}").cast("double") / F.col(f"sales_{prev}").cast("double")
               - 1.0))


YEAR_OVER_YEAR_ITEM_SALES_SQL = """
WITH j AS (SELECT l.item_id, l.sales_amount, h.trans_date FROM raw_invoice_detail l
           JOIN raw_invoice h ON l.invoice_id = h.invoice_id
           WHERE l.item_id IS NOT NULL AND year(h.trans_date) IN (2025, 2026)),
a AS (SELECT item_id, CAST(month(trans_date) AS INTEGER) AS month,
             coalesce(sum(sales_amount) FILTER (WHERE year(trans_date) = 2025), 0)::DECIMAL(38,6)
                 AS sales_2025,
             coalesce(sum(sales_amount) FILTER (WHERE year(trans_date) = 2026), 0)::DECIMAL(38,6)
                 AS sales_2026
      FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN sales_2025 <> 0
               THEN CAST(sales_2026 AS DOUBLE) / CAST(sales_2025 AS DOUBLE) - 1 END AS growth
FROM a
"""


def top_items_by_month(lines: DataFrame, headers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items of each month by net sales (ties: smaller item id first)."""
    j = lines_with_dates(
        lines.where(F.col("item_id").isNotNull() & F.col("sales_amount").isNotNull()),
        headers, ["item_id", "sales_amount"], ["trans_date"], F.col("trans_date").isNotNull())
    per = j.groupBy(F.year("trans_date").alias("year"), F.month("trans_date").alias("month"),
                    "item_id").agg(exact_sum("sales_amount").alias("sales_amount"))
    # A row_number filter lets Spark keep only the top rows of each month in
    # every map task before the shuffle (window group limit).
    w = Window.partitionBy("year", "month").orderBy(F.col("sales_amount").desc(), "item_id")
    return per.withColumn("item_rank", F.row_number().over(w).cast("int")) \
        .where(F.col("item_rank") <= top) \
        .select("year", "month", "item_rank", "item_id", "sales_amount")


TOP_ITEMS_BY_MONTH_SQL = """
WITH p AS (SELECT CAST(year(h.trans_date) AS INTEGER) AS year,
                  CAST(month(h.trans_date) AS INTEGER) AS month, l.item_id,
                  sum(l.sales_amount)::DECIMAL(38,6) AS sales_amount
           FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
           WHERE h.trans_date IS NOT NULL AND l.item_id IS NOT NULL AND l.sales_amount IS NOT NULL
           GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                          ORDER BY sales_amount DESC, item_id) AS INTEGER) AS item_rank
      FROM p)
SELECT year, month, item_rank, item_id, sales_amount FROM r WHERE item_rank <= 10
"""


def customer_rank_in_branch(spark: SparkSession, lines: DataFrame, headers: DataFrame,
                            year: int = 2026) -> DataFrame:
    """Customers of each branch ranked by net sales in ``year`` (1, 1, 3 on ties).

    The ranking is spread over all tasks by range partitioning, so a branch
    holding most customers is not sorted in one task.
    """
    from ledgerstar.operators.ranking import rank_desc_within

    j = lines_with_dates(lines, headers, ["sales_amount"], ["branch_id", "customer_id"],
                         (F.year("trans_date") == year) & F.col("customer_id").isNotNull())
    per = j.groupBy("branch_id", "customer_id").agg(zero_sum("sales_amount").alias("sales_amount"))
    return rank_desc_within(spark, per, "branch_id", "sales_amount", "sales_rank")


CUSTOMER_RANK_IN_BRANCH_SQL = """
WITH p AS (SELECT h.branch_id, h.customer_id,
                  coalesce(sum(l.sales_amount), 0)::DECIMAL(38,6) AS sales_amount
           FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
           WHERE year(h.trans_date) = 2026 AND h.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY branch_id ORDER BY sales_amount DESC) AS INTEGER)
          AS sales_rank
FROM p
"""


def warehouse_monthly_volume(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Quantity shipped per warehouse and month, in sales units and base units."""
    whole, fraction = base_quantity_parts()
    # Lines are first summed per (invoice, warehouse): fewer rows to shuffle.
    per_invoice = lines.groupBy("invoice_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity").alias("quantity"),
        exact_sum(whole).alias("_whole"), F.sum(fraction).alias("_fraction"))
    j = per_invoice.join(headers.select("invoice_id", "trans_date"), "invoice_id")
    return j.groupBy("warehouse_id", F.year("trans_date").alias("year"),
                     F.month("trans_date").alias("month")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("quantity").alias("quantity"),
        exact_sum("_whole").alias("_whole"), F.sum("_fraction").alias("_fraction")) \
        .withColumn("base_quantity", rounded_total("_whole", "_fraction")).drop("_whole", "_fraction")


WAREHOUSE_MONTHLY_VOLUME_SQL = """
SELECT l.warehouse_id, CAST(year(h.trans_date) AS INTEGER) AS year,
       CAST(month(h.trans_date) AS INTEGER) AS month, count(*)::BIGINT AS lines,
       sum(l.quantity)::DECIMAL(38,6) AS quantity,
       sum(l.quantity * coalesce(l.unit_ratio, 1))::DECIMAL(38,6) AS base_quantity
FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
GROUP BY 1, 2, 3
"""


def daily_sales_calendar(spark: SparkSession, headers: DataFrame, start: dt.date,
                         end: dt.date) -> DataFrame:
    """Every day from start to end (both included) with its invoices and total."""
    days = (end - start).days + 1
    spine = spark.range(days).select(
        F.date_add(date_lit(start), F.col("id").cast("int")).alias("date_day"))
    per_day = headers.where(F.col("trans_date").between(date_lit(start), date_lit(end))) \
        .groupBy(F.col("trans_date").alias("date_day")).agg(
            F.count(F.lit(1)).alias("invoices"), exact_sum("total_amount").alias("_total"))
    return spine.join(per_day, "date_day", "left").select(
        "date_day", day_of_week(F.col("date_day")).alias("day_of_week"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(38,6)").alias("total_amount"))


DAILY_SALES_CALENDAR_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS date_day
           FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY)),
a AS (SELECT trans_date, count(*) AS n, sum(total_amount) AS t FROM raw_invoice GROUP BY 1)
SELECT d.date_day, CAST(dayofweek(d.date_day) AS INTEGER) AS day_of_week,
       coalesce(a.n, 0)::BIGINT AS invoices, coalesce(a.t, 0)::DECIMAL(38,6) AS total_amount
FROM d LEFT JOIN a ON a.trans_date = d.date_day
"""


def weekday_sales_profile(headers: DataFrame) -> DataFrame:
    """Invoices and invoiced amount per day of week, with each day's share."""
    d = F.col("trans_date")
    per = headers.where(d.isNotNull()).groupBy(day_of_week(d).alias("day_of_week")).agg(
        F.max(F.date_format(d, "EEEE")).alias("day_name"),
        F.count(F.lit(1)).alias("invoices"),
        exact_sum("total_amount").alias("total_amount"))
    # Seven rows at most: the share's window over all of them is trivially small.
    everything = Window.partitionBy()
    return per.select(
        "day_of_week", "day_name", F.col("day_of_week").isin(0, 6).alias("is_weekend"),
        "invoices", "total_amount",
        F.try_divide(F.col("total_amount").cast("double"),
                     F.sum(F.col("total_amount").cast("double")).over(everything))
        .alias("amount_share"))


WEEKDAY_SALES_PROFILE_SQL = """
WITH p AS (SELECT CAST(dayofweek(trans_date) AS INTEGER) AS day_of_week,
                  dayname(trans_date) AS day_name, count(*)::BIGINT AS invoices,
                  sum(total_amount)::DECIMAL(38,6) AS total_amount
           FROM raw_invoice WHERE trans_date IS NOT NULL GROUP BY 1, 2)
SELECT day_of_week, day_name, day_of_week IN (0, 6) AS is_weekend, invoices, total_amount,
       CAST(total_amount AS DOUBLE) / sum(CAST(total_amount AS DOUBLE)) OVER () AS amount_share
FROM p
"""


def customer_purchase_span(headers: DataFrame) -> DataFrame:
    """First and last invoice date, invoices, active months and total per customer."""
    h = headers.where(F.col("customer_id").isNotNull() & F.col("trans_date").isNotNull())
    per_month = h.groupBy("customer_id", F.trunc("trans_date", "month").alias("_m")).agg(
        F.min("trans_date").alias("_first"), F.max("trans_date").alias("_last"),
        F.count(F.lit(1)).alias("_n"), exact_sum("total_amount").alias("_t"))
    return per_month.groupBy("customer_id").agg(
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        F.sum("_n").cast("bigint").alias("invoices"),
        F.count(F.lit(1)).cast("bigint").alias("active_months"),
        exact_sum("_t").alias("total_amount"))


CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customer_id, min(trans_date) AS first_date, max(trans_date) AS last_date,
       count(*)::BIGINT AS invoices,
       count(DISTINCT date_trunc('month', trans_date))::BIGINT AS active_months,
       sum(total_amount)::DECIMAL(38,6) AS total_amount
FROM raw_invoice WHERE customer_id IS NOT NULL AND trans_date IS NOT NULL GROUP BY customer_id
"""


def monthly_cohort_retention(headers: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: active cohort customers."""
    active = headers.where(F.col("customer_id").isNotNull() & F.col("trans_date").isNotNull()) \
        .select("customer_id", F.trunc("trans_date", "month").alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    j = active.join(first, "customer_id")
    months = F.months_between(F.col("m"), F.col("cohort_month")).cast("int")
    counts = j.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', trans_date) AS DATE) AS m
           FROM raw_invoice WHERE customer_id IS NOT NULL AND trans_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (SELECT f.cohort_month,
             CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_since,
             count(*) AS active
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, s.cohort_size::BIGINT AS cohort_size,
       c.active::BIGINT AS active, c.active / s.cohort_size AS retention
FROM c JOIN s USING (cohort_month)
"""


def approx_distinct_customers_monthly(headers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Invoices and an HLL estimate of distinct customers per branch and month.

    The per-group HLL sketches are mergeable, so a dashboard can union months
    or branches without rescanning; ``lg_k`` = 14 keeps the error near 1%, and
    small groups stay in the sketch's exact list mode.
    """
    h = headers.where(F.col("trans_date").isNotNull() & F.col("customer_id").isNotNull())
    return h.groupBy("branch_id", F.year("trans_date").alias("year"),
                     F.month("trans_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
        .alias("customers_approx"))


def invoice_value_quantiles(headers: DataFrame, currency: str = "IDR",
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice totals per branch."""
    h = headers.where((F.col("currency_code") == currency) & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return h.groupBy("branch_id").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")) \
        .select("branch_id", "invoices", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def bought_together_items(lines: DataFrame, top: int = 10) -> DataFrame:
    """For every item, the ``top`` items most often on the same invoice.

    Each pair is counted once, with the smaller item first, and mirrored after
    counting; ties go to the smaller partner id.
    """
    held = lines.where(F.col("item_id").isNotNull()).select("invoice_id", "item_id").distinct()
    other = held.select("invoice_id", F.col("item_id").alias("partner_item_id"))
    pairs = held.join(other, "invoice_id").where("item_id < partner_item_id") \
        .groupBy("item_id", "partner_item_id").agg(F.count(F.lit(1)).alias("shared_invoices"))
    both = F.array(F.struct("item_id", "partner_item_id"),
                   F.struct(F.col("partner_item_id").alias("item_id"),
                            F.col("item_id").alias("partner_item_id")))
    mirrored = pairs.select(F.explode(both).alias("_pair"), "shared_invoices") \
        .select("_pair.*", "shared_invoices")
    best = Window.partitionBy("item_id").orderBy(F.col("shared_invoices").desc(), "partner_item_id")
    ranked = mirrored.withColumn("partner_rank", F.row_number().over(best).cast("int")) \
        .where(F.col("partner_rank") <= top)
    holding = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("_invoices"))
    return ranked.join(holding, "item_id").select(
        "item_id", "partner_rank", "partner_item_id", "shared_invoices",
        (F.col("shared_invoices") / F.col("_invoices")).alias("share"))


BOUGHT_TOGETHER_ITEMS_SQL = """
WITH h AS (SELECT DISTINCT invoice_id, item_id FROM raw_invoice_detail WHERE item_id IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS partner_item_id, count(*) AS shared_invoices
      FROM h a JOIN h b ON a.invoice_id = b.invoice_id AND a.item_id <> b.item_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id
                     ORDER BY shared_invoices DESC, partner_item_id) AS INTEGER) AS partner_rank
      FROM p)
SELECT r.item_id, partner_rank, partner_item_id, shared_invoices::BIGINT AS shared_invoices,
       shared_invoices / n.invoices AS share
FROM r JOIN (SELECT item_id, count(*) AS invoices FROM h GROUP BY 1) n ON n.item_id = r.item_id
WHERE partner_rank <= 10
"""
