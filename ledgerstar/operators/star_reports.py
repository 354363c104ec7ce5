"""Reports over the star schema, as a BI tool would run them.

Each report first aggregates the fact by the dimension keys it needs, which
shrinks it by orders of magnitude, and only then joins the (deduplicated)
dimensions and rolls up to the reported attributes.  The calendar is bounded by
its two dates, so its join is a broadcast of a known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.money import exact_sum
from ledgerstar.operators.marts import FACT_KEYS, STAR_CTES


def _date_attrs(dim_date: DataFrame) -> DataFrame:
    return dim_date.select(F.col("id").alias("_date_id"), "year", "month")


def sales_summary(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines, quantity, gross and net sales per year, month and customer category."""
    pre = fact.groupBy("inv_date_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity").alias("quantity"),
        exact_sum("gross_amount").alias("gross_amount"),
        exact_sum("sales_amount").alias("sales_amount"),
    )
    customers = dim_customer.select(F.col("id").alias("_cust_id"), "category_name") \
        .dropDuplicates(["_cust_id"])
    joined = (pre.join(F.broadcast(_date_attrs(dim_date)),
                       pre["inv_date_id"] == F.col("_date_id"), "left")
              .join(customers, pre["customer_id"] == F.col("_cust_id"), "left"))
    return joined.groupBy("year", "month", "category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("quantity").alias("quantity"),
        exact_sum("gross_amount").alias("gross_amount"),
        exact_sum("sales_amount").alias("sales_amount"),
    )


SALES_SUMMARY_SQL = STAR_CTES + """
SELECT d.year::INTEGER AS year, d.month::INTEGER AS month, c.category_name,
       COUNT(*)::BIGINT AS lines,
       SUM(f.quantity)::DECIMAL(38,6) AS quantity,
       SUM(f.gross_amount)::DECIMAL(38,6) AS gross_amount,
       SUM(f.sales_amount)::DECIMAL(38,6) AS sales_amount
FROM fact_sales f
LEFT JOIN dim_date d ON f.inv_date_id = d.id
LEFT JOIN dim_customer c ON f.customer_id = c.id
GROUP BY 1, 2, 3
"""


def sales_by_branch_month(fact: DataFrame, dim_date: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Line count and net sales per year, month and branch name."""
    pre = fact.groupBy("inv_date_id", "branch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales_amount").alias("sales_amount"),
    )
    branches = dim_branch.select(F.col("id").alias("_branch_id"), "branch_name") \
        .dropDuplicates(["_branch_id"])
    joined = (pre.join(F.broadcast(_date_attrs(dim_date)),
                       pre["inv_date_id"] == F.col("_date_id"), "left")
              .join(branches, pre["branch_id"] == F.col("_branch_id"), "left"))
    return joined.groupBy("year", "month", "branch_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("sales_amount").alias("sales_amount"),
    )


SALES_BY_BRANCH_MONTH_SQL = STAR_CTES + """
SELECT d.year::INTEGER AS year, d.month::INTEGER AS month, b.branch_name,
       COUNT(*)::BIGINT AS lines, SUM(f.sales_amount)::DECIMAL(38,6) AS sales_amount
FROM fact_sales f
LEFT JOIN dim_date d ON f.inv_date_id = d.id
LEFT JOIN dim_branch b ON f.branch_id = b.id
GROUP BY 1, 2, 3
"""

def fact_unresolved_keys(fact_with_naturals: DataFrame) -> DataFrame:
    """Per fact key column: rows whose key is NULL, and of those the rows whose
    natural key was itself NULL.  One pass over the fact (built with
    ``keep_natural_keys``), one output row per key column."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for k in FACT_KEYS:
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"null_{k}"))
        aggs.append(F.count_if(F.col(k).isNull() & F.col(f"natural_{k}").isNull())
                    .alias(f"nat_{k}"))
    counted = fact_with_naturals.agg(*aggs)
    stack = ", ".join(f"'{k}', null_{k}, nat_{k}" for k in FACT_KEYS)
    return counted.selectExpr(
        f"stack({len(FACT_KEYS)}, {stack}) as (key_column, null_rows, natural_null_rows)",
        "total_rows",
    ).select("key_column", F.col("null_rows").cast("bigint"),
             F.col("natural_null_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


FACT_UNRESOLVED_KEYS_SQL = """
WITH dim_date AS (SELECT CAST(range AS DATE) AS d
                  FROM range(DATE '2010-01-01', DATE '2110-12-31', INTERVAL 1 DAY)),
f AS (
  SELECT h.trans_date, h.due_date, h.ship_date, l.item_id, h.customer_id, h.branch_id,
         l.warehouse_id,
         (SELECT count(*) FROM dim_date WHERE d = h.trans_date) AS ok_inv,
         (SELECT count(*) FROM dim_date WHERE d = h.due_date) AS ok_due,
         (SELECT count(*) FROM dim_date WHERE d = h.ship_date) AS ok_ship,
         l.item_id IN (SELECT id FROM raw_item) AS ok_item,
         h.customer_id IN (SELECT id FROM raw_customer) AS ok_customer,
         h.branch_id IN (SELECT id FROM raw_branch) AS ok_branch,
         l.warehouse_id IN (SELECT id FROM raw_warehouse) AS ok_warehouse
  FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id)
SELECT key_column, CAST(null_rows AS BIGINT), CAST(natural_null_rows AS BIGINT),
       CAST((SELECT count(*) FROM f) AS BIGINT) AS total_rows
FROM (
  SELECT 'inv_date_id' AS key_column, count(*) FILTER (WHERE ok_inv = 0) AS null_rows,
         count(*) FILTER (WHERE trans_date IS NULL) AS natural_null_rows FROM f
  UNION ALL SELECT 'due_date_id', count(*) FILTER (WHERE ok_due = 0),
         count(*) FILTER (WHERE due_date IS NULL) FROM f
  UNION ALL SELECT 'ship_date_id', count(*) FILTER (WHERE ok_ship = 0),
         count(*) FILTER (WHERE ship_date IS NULL) FROM f
  UNION ALL SELECT 'item_id', count(*) FILTER (WHERE ok_item IS NOT TRUE),
         count(*) FILTER (WHERE item_id IS NULL) FROM f
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE ok_customer IS NOT TRUE),
         count(*) FILTER (WHERE customer_id IS NULL) FROM f
  UNION ALL SELECT 'branch_id', count(*) FILTER (WHERE ok_branch IS NOT TRUE),
         count(*) FILTER (WHERE branch_id IS NULL) FROM f
  UNION ALL SELECT 'warehouse_id', count(*) FILTER (WHERE ok_warehouse IS NOT TRUE),
         count(*) FILTER (WHERE warehouse_id IS NULL) FROM f)
"""


def sales_by_root_category_month(fact: DataFrame, dim_date: DataFrame, dim_item: DataFrame,
                                 item_tree: DataFrame) -> DataFrame:
    """Lines and net sales per year, month and root item category.

    Items name their category; the category's tree (``item_tree``: rows of
    the category hierarchy for items) gives its root.  A name shared by
    several categories resolves to the smallest id, an unknown name, a cycle or
    an unresolved item key to a NULL root.
    """
    pre = fact.groupBy("inv_date_id", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales_amount").alias("sales_amount"))
    roots = item_tree.groupBy(F.col("name").alias("_cat")) \
        .agg(F.min_by("root_name", "id").alias("root_category"))
    items = dim_item.select(F.col("id").alias("_item_id"), "item_category_name") \
        .dropDuplicates(["_item_id"]) \
        .join(roots, F.col("item_category_name") == F.col("_cat"), "left")
    joined = (pre.join(F.broadcast(_date_attrs(dim_date)),
                       pre["inv_date_id"] == F.col("_date_id"), "left")
              .join(items, pre["item_id"] == F.col("_item_id"), "left"))
    return joined.groupBy("year", "month", "root_category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("sales_amount").alias("sales_amount"))
