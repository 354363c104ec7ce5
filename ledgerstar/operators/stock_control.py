"""Reports for purchasing and stock control: item classes, doubtful quantities, demand.

One item can have a third of all lines.  Lines are therefore summed or counted per item
and month, or per item and quantity, before anything is ordered, and running totals are
taken over range-partitioned chunks (``ranking.running_total_within``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.money import (base_quantity_parts, exact_product, exact_sum, rounded_total,
                                        zero_sum)
from ledgerstar.operators.ranking import running_total_within
from ledgerstar.operators.sales_reports import lines_with_dates


def item_abc_classes(spark: SparkSession, items: DataFrame, lines: DataFrame, headers: DataFrame,
                     year: int) -> DataFrame:
    """Every item's net sales in ``year`` and its class.

    The best sellers that bring 80 % of all sales are 'A', those up to 95 % 'B', the rest
    and whatever sold for nothing 'C'.  An item belongs to the class in which it begins.
    """
    sold = lines_with_dates(lines.where("item_id IS NOT NULL"), headers, ["item_id", "sales_amount"],
                            [], F.year("trans_date") == year) \
        .groupBy("item_id").agg(zero_sum("sales_amount").alias("sales_amount"))
    amounts = items.select(F.col("id").alias("item_id")).distinct().join(sold, "item_id", "full_outer") \
        .select("item_id", F.coalesce("sales_amount", F.lit(0)).cast("decimal(38,6)").alias("sales_amount"))
    ordered = amounts.select("*", F.lit(True).alias("_sells"), (-F.col("sales_amount")).alias("_order")) \
        .where("sales_amount > 0")
    ordered = running_total_within(spark, ordered, "_sells", ["_order", "item_id"], "sales_amount")
    total = F.lit(ordered.agg(F.max("running_total")).first()[0]).cast("decimal(38,6)")
    before = (F.col("running_total") - F.col("sales_amount")).cast("decimal(38,6)")
    classes = ordered.select("item_id", F.when(before * 5 < total * 4, "A")
                             .when(before * 20 < total * 19, "B").alias("abc_class"))
    return amounts.join(classes, "item_id", "left") \
        .select("item_id", "sales_amount", F.coalesce("abc_class", F.lit("C")).alias("abc_class"))


ITEM_ABC_CLASSES_SQL = """
WITH s AS (SELECT l.item_id, sum(l.sales_amount) AS amount
           FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
           WHERE year(h.trans_date) = 2026 AND l.item_id IS NOT NULL GROUP BY 1),
i AS (SELECT item_id, coalesce(s.amount, 0)::DECIMAL(38,6) AS sales_amount
      FROM (SELECT id AS item_id FROM raw_item UNION SELECT item_id FROM s) LEFT JOIN s USING (item_id)),
r AS (SELECT item_id, sum(sales_amount) OVER (ORDER BY sales_amount DESC, item_id
                                              ROWS UNBOUNDED PRECEDING) - sales_amount AS before,
             sum(sales_amount) OVER () AS total
      FROM i WHERE sales_amount > 0)
SELECT i.item_id, i.sales_amount,
       CASE WHEN before * 5 < total * 4 THEN 'A' WHEN before * 20 < total * 19 THEN 'B' ELSE 'C' END
FROM i LEFT JOIN r USING (item_id)
"""


def quantity_outliers(spark: SparkSession, lines: DataFrame, times: int = 50) -> DataFrame:
    """Lines whose quantity, in base units, is more than ``times`` the item's median.

    The median is exact: equal quantities are counted first, then the counts are
    added up in order until half of the item's lines are reached.
    """
    ratio = F.coalesce(F.col("unit_ratio"), F.lit(1))
    found = lines.where("item_id IS NOT NULL AND quantity IS NOT NULL").select(
        "detail_id", "item_id", exact_product(F.col("quantity"), ratio).alias("base_quantity"),
        "sales_amount")
    counts = found.groupBy("item_id", "base_quantity").agg(F.count(F.lit(1)).alias("_lines"))
    upto = running_total_within(spark, counts, "item_id", ["base_quantity"], "_lines", "_upto")
    # Its last running total is the number of an item's lines.
    size = upto.groupBy("item_id").agg(F.max("_upto").alias("_size"))
    medians = upto.join(size, "item_id").where("2 * _upto >= _size") \
        .groupBy("item_id").agg(F.min("base_quantity").alias("median_quantity")) \
        .where("median_quantity > 0")
    return found.join(medians, "item_id").where(F.col("base_quantity") > F.col("median_quantity") * times) \
        .select("detail_id", "item_id", "base_quantity", "median_quantity", "sales_amount")


QUANTITY_OUTLIERS_SQL = """
WITH q AS (SELECT detail_id, item_id, sales_amount,
                  (quantity * coalesce(unit_ratio, 1))::DECIMAL(38,6) AS base_quantity
           FROM raw_invoice_detail WHERE item_id IS NOT NULL AND quantity IS NOT NULL),
c AS (SELECT *, cume_dist() OVER (PARTITION BY item_id ORDER BY base_quantity) AS share FROM q),
m AS (SELECT item_id, min(base_quantity) AS median_quantity FROM c WHERE share >= 0.5 GROUP BY 1)
SELECT detail_id, item_id, base_quantity, median_quantity, sales_amount
FROM q JOIN m USING (item_id) WHERE median_quantity > 0 AND base_quantity > 50 * median_quantity
"""


def _usual(months: list[Column]) -> Column:
    """The median of some months' demand: of all constant forecasts, it was off by the least."""
    ordered = F.sort_array(F.array(*[m.cast("double") for m in months]))
    return (ordered[(len(months) - 1) // 2] + ordered[len(months) // 2]) / 2


def item_demand_forecast(lines: DataFrame, headers: DataFrame, first: dt.date, tested: int = 3,
                         ahead: int = 3, learned: int = 12) -> DataFrame:
    """Monthly demand of every item sold before ``first``, in base units, and its forecast.

    ``tested`` months from ``first`` on show how good the forecast is: theirs is made from
    the ``learned`` months before ``first`` only.  One more month is known; the ``ahead``
    months after it are forecast from the latest ``learned`` ones and have no demand yet.
    """
    start = first.year * 12 + first.month - 1
    whole, fraction = base_quantity_parts()
    month = (F.year("trans_date") * 12 + F.month("trans_date") - 1).alias("_month")
    demand = lines_with_dates(lines.where("item_id IS NOT NULL"), headers,
                              ["item_id", "quantity", "unit_ratio"], ["trans_date"],
                              F.col("trans_date").isNotNull()) \
        .groupBy("item_id", month).agg(exact_sum(whole).alias("_whole"), F.sum(fraction).alias("_fraction")) \
        .withColumn("_demand", rounded_total("_whole", "_fraction"))
    known = range(start - learned, start + tested + 1)
    wide = demand.groupBy("item_id").agg(F.min("_month").alias("_since"), *[
        F.coalesce(F.sum(F.when(F.col("_month") == m, F.col("_demand"))), F.lit(0))
        .cast("decimal(38,6)").alias(f"_{m}") for m in known]).where(F.col("_since") < start)
    at = {m: F.col(f"_{m}") for m in known}
    before = _usual([at[m] for m in known[:learned]])
    latest = _usual([at[m] for m in known[-learned:]])
    rows = [(m, at[m], before) for m in range(start, start + tested)]
    rows += [(m, F.lit(None), latest) for m in range(known[-1] + 1, known[-1] + 1 + ahead)]
    return wide.select("item_id", F.inline(F.array(*[
        F.struct(F.lit(m // 12).alias("year"), F.lit(m % 12 + 1).alias("month"),
                 actual.cast("decimal(38,6)").alias("actual"), forecast.alias("forecast"))
        for m, actual, forecast in rows])))
