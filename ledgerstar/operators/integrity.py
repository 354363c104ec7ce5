"""Integrity reports and enrichments over the stored tables.

Child rows are aggregated per referenced value before they meet the parent
table, so an anti or inner join shuffles one row per distinct value instead of
one per child row, and a hot value (the walk-in customer, the best seller)
costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.functions.dates import in_window
from ledgerstar.functions.money import exact_sum


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats included; empty tables give 0."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, count(*)::BIGINT AS row_count FROM {t.name}"
    for t in schemas.RAW_TABLES)


def lines_per_invoice(lines: DataFrame) -> DataFrame:
    """Invoices that have lines, and their smallest and largest line count."""
    per = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.count(F.lit(1)).alias("invoices"),
                   F.min("n").alias("min_lines"), F.max("n").alias("max_lines"))


LINES_PER_INVOICE_SQL = """
SELECT count(*)::BIGINT AS invoices, min(n)::BIGINT AS min_lines, max(n)::BIGINT AS max_lines
FROM (SELECT invoice_id, count(*) AS n FROM raw_invoice_detail GROUP BY invoice_id)
"""


def orphan_invoice_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per invoice id that has lines but no stored header: the lines it has."""
    per = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("gross_amount").alias("gross_amount"),
        F.max("extracted_at").alias("last_extracted_at"))
    return per.join(headers.select("invoice_id"), "invoice_id", "left_anti")


ORPHAN_INVOICE_LINES_SQL = """
SELECT invoice_id, count(*)::BIGINT AS lines, sum(gross_amount)::DECIMAL(38,6) AS gross_amount,
       max(extracted_at) AS last_extracted_at
FROM raw_invoice_detail l
WHERE NOT EXISTS (SELECT 1 FROM raw_invoice h WHERE h.invoice_id = l.invoice_id)
GROUP BY invoice_id
"""

# (reference name, child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("raw_invoice.customer_id", "raw_invoice", "customer_id", "raw_customer", "id"),
    ("raw_invoice.branch_id", "raw_invoice", "branch_id", "raw_branch", "id"),
    ("raw_customer.branch_id", "raw_customer", "branch_id", "raw_branch", "id"),
    ("raw_invoice_detail.item_id", "raw_invoice_detail", "item_id", "raw_item", "id"),
    ("raw_invoice_detail.warehouse_id", "raw_invoice_detail", "warehouse_id", "raw_warehouse", "id"),
    ("raw_invoice_detail.item_category_id", "raw_invoice_detail", "item_category_id",
     "raw_item_category", "id"),
    ("raw_invoice_detail.invoice_id", "raw_invoice_detail", "invoice_id", "raw_invoice",
     "invoice_id"),
)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference and unresolved non-null value: the rows referring to it."""
    parts = []
    for ref, child, ccol, parent, pcol in FOREIGN_KEYS:
        values = tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("value")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        keys = tables[parent].select(F.col(pcol).alias("value"))
        parts.append(values.join(keys, "value", "left_anti")
                     .select(F.lit(ref).alias("reference"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{ref}' AS reference, c.{ccol} AS value, count(*)::BIGINT AS rows FROM {child} c "
    f"WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
    f"WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}"
    for ref, child, ccol, parent, pcol in FOREIGN_KEYS)


def duplicate_invoice_numbers(headers: DataFrame) -> DataFrame:
    """Invoice numbers carried by two or more distinct invoice ids."""
    pairs = headers.where(F.col("invoice_number").isNotNull()) \
        .select("invoice_number", "invoice_id").distinct()
    repeated = pairs.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("invoices")) \
        .where(F.col("invoices") >= 2)
    ids = pairs.join(repeated.select("invoice_number"), "invoice_number", "left_semi") \
        .groupBy("invoice_number").agg(F.sort_array(F.collect_list("invoice_id")).alias("invoice_ids"))
    return repeated.join(ids, "invoice_number")


DUPLICATE_INVOICE_NUMBERS_SQL = """
SELECT invoice_number, count(DISTINCT invoice_id)::BIGINT AS invoices,
       list_sort(list(DISTINCT invoice_id)) AS invoice_ids
FROM raw_invoice WHERE invoice_number IS NOT NULL
GROUP BY invoice_number HAVING count(DISTINCT invoice_id) >= 2
"""


def date_window(headers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each header marked inside (both ends included) or outside the window."""
    return headers.select("invoice_id", "trans_date",
                          in_window(F.col("trans_date"), start, end).alias("in_window"))


DATE_WINDOW_SQL = """
SELECT invoice_id, trans_date,
       coalesce(trans_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31', FALSE) AS in_window
FROM raw_invoice
"""


def global_line_ids(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Gapless line numbers 1..N in (invoice_id, seq, detail_id) order.

    A single global window would sort every line in one task; the numbering is
    spread over all tasks instead (see ``ledgerstar.operators.ranking``).
    """
    from ledgerstar.operators.ranking import row_numbers

    order = [F.col("invoice_id").asc(), F.col("seq").asc_nulls_first(), F.col("detail_id").asc()]
    numbered = row_numbers(spark, lines.select("detail_id", "invoice_id", "seq"), order, "line_no")
    return numbered.select("detail_id", "line_no")


GLOBAL_LINE_IDS_SQL = """
SELECT detail_id,
       row_number() OVER (ORDER BY invoice_id, seq NULLS FIRST, detail_id)::BIGINT AS line_no
FROM raw_invoice_detail
"""


UNIT_CHUNK = 10_000


def serial_unit_expand(lines: DataFrame, items: DataFrame) -> DataFrame:
    """One row per whole unit sold of serial-numbered items, numbered 1..n.

    Units are generated in two steps, chunks of at most ``UNIT_CHUNK`` and then
    the units of each chunk, so no row ever builds an array larger than one
    chunk however large its quantity.
    """
    serial = items.where(F.col("manage_sn")).select(F.col("id").alias("item_id")).distinct()
    n = F.floor(F.col("quantity")).cast("bigint")
    sold = lines.select("detail_id", "invoice_id", "item_id", n.alias("_n")) \
        .where(F.col("_n") >= 1).join(serial, "item_id", "left_semi")
    chunks = sold.select("detail_id", "invoice_id", "item_id", "_n", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / UNIT_CHUNK).cast("bigint"))
    ).alias("_chunk"))
    first = F.col("_chunk") * UNIT_CHUNK + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * UNIT_CHUNK)
    return chunks.select("detail_id", "invoice_id", "item_id",
                         F.explode(F.sequence(first.cast("int"), last.cast("int")))
                         .alias("unit_no"))


SERIAL_UNIT_EXPAND_SQL = """
SELECT l.detail_id, l.invoice_id, l.item_id, CAST(u.unit_no AS INTEGER) AS unit_no
FROM raw_invoice_detail l
JOIN (SELECT DISTINCT id FROM raw_item WHERE manage_sn) i ON l.item_id = i.id
CROSS JOIN LATERAL (SELECT unnest(range(1, CAST(floor(l.quantity) AS BIGINT) + 1)) AS unit_no) u
WHERE floor(l.quantity) >= 1
"""


def invoice_customer_enrich(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """The master customer name and branch copied onto headers whose customer exists."""
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("_master_name"),
                         F.col("branch_id").alias("_master_branch_id"),
                         F.col("branch_name").alias("_master_branch_name"))
    j = headers.select("invoice_id", "customer_id", "customer_name") \
        .join(c, F.col("customer_id") == F.col("_cid"))
    return j.select(
        "invoice_id", "customer_id",
        F.col("_master_name").alias("customer_name"),
        F.col("_master_branch_id").alias("branch_id"),
        F.col("_master_branch_name").alias("branch_name"),
        (~F.col("customer_name").eqNullSafe(F.col("_master_name"))).alias("name_changed"),
    )


INVOICE_CUSTOMER_ENRICH_SQL = """
SELECT h.invoice_id, h.customer_id, c.name AS customer_name, c.branch_id, c.branch_name,
       h.customer_name IS DISTINCT FROM c.name AS name_changed
FROM raw_invoice h JOIN raw_customer c ON h.customer_id = c.id
"""


def line_enrich(lines: DataFrame, items: DataFrame, categories: DataFrame,
                warehouses: DataFrame) -> DataFrame:
    """Item, item category (matched by exact name) and warehouse of each line."""
    i = items.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"),
                     F.col("item_category_name").alias("_cat_name"))
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    w = warehouses.select(F.col("id").alias("warehouse_id"),
                          F.col("name").alias("warehouse_name"))
    item_cat = i.join(c, F.col("_cat_name") == F.col("category_name"))
    return lines.select("detail_id", "item_id", "warehouse_id") \
        .join(item_cat, "item_id").join(w, "warehouse_id") \
        .select("detail_id", "item_id", "item_name", "category_id", "category_name",
                "warehouse_id", "warehouse_name")


LINE_ENRICH_SQL = """
SELECT l.detail_id, l.item_id, i.name AS item_name, c.id AS category_id,
       c.name AS category_name, l.warehouse_id, w.name AS warehouse_name
FROM raw_invoice_detail l
JOIN raw_item i ON l.item_id = i.id
JOIN raw_item_category c ON i.item_category_name = c.name
JOIN raw_warehouse w ON l.warehouse_id = w.id
"""


def item_price_drift(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Charged prices against each item's master price.

    Lines are first reduced to (item, charged price) counts, so the join with
    the item master shuffles price points, not lines.
    """
    points = lines.where(F.col("unit_price").isNotNull() & F.col("item_id").isNotNull()) \
        .groupBy("item_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    master = items.where(F.col("unit_price").isNotNull()) \
        .select(F.col("id").alias("item_id"), F.col("unit_price").alias("master_price"))
    j = points.join(master, "item_id")
    p, m = F.col("unit_price"), F.col("master_price")
    return j.groupBy("item_id", "master_price").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(p < m, F.col("n"))), F.lit(0)).cast("bigint").alias("below"),
        F.coalesce(F.sum(F.when(p == m, F.col("n"))), F.lit(0)).cast("bigint").alias("equal"),
        F.coalesce(F.sum(F.when(p > m, F.col("n"))), F.lit(0)).cast("bigint").alias("above"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"))


ITEM_PRICE_DRIFT_SQL = """
SELECT l.item_id, i.unit_price AS master_price, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE l.unit_price < i.unit_price)::BIGINT AS below,
       count(*) FILTER (WHERE l.unit_price = i.unit_price)::BIGINT AS equal,
       count(*) FILTER (WHERE l.unit_price > i.unit_price)::BIGINT AS above,
       min(l.unit_price) AS min_price, max(l.unit_price) AS max_price
FROM raw_invoice_detail l JOIN raw_item i ON l.item_id = i.id
WHERE l.unit_price IS NOT NULL AND i.unit_price IS NOT NULL
GROUP BY l.item_id, i.unit_price
"""


def discount_by_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross and net sales per item category and the share given away."""
    per_id = lines.where(F.col("gross_amount").isNotNull() & F.col("sales_amount").isNotNull()) \
        .groupBy("item_category_id").agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("gross_amount").alias("gross_amount"),
            exact_sum("sales_amount").alias("sales_amount"))
    c = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    j = per_id.join(c, F.col("item_category_id") == F.col("_cid"), "left")
    out = j.groupBy("category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("gross_amount").alias("gross_amount"),
        exact_sum("sales_amount").alias("sales_amount"))
    return out.withColumn(
        "discount_rate",
        F.when(F.col("gross_amount") != 0,
               1.0 - F.col("sales_amount").cast("double") / F.col("gross_amount").cast("double")))


DISCOUNT_BY_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*)::BIGINT AS lines,
       sum(l.gross_amount)::DECIMAL(38,6) AS gross_amount,
       sum(l.sales_amount)::DECIMAL(38,6) AS sales_amount,
       CASE WHEN sum(l.gross_amount) <> 0
            THEN 1 - CAST(sum(l.sales_amount) AS DOUBLE) / CAST(sum(l.gross_amount) AS DOUBLE)
       END AS discount_rate
FROM raw_invoice_detail l LEFT JOIN raw_item_category c ON l.item_category_id = c.id
WHERE l.gross_amount IS NOT NULL AND l.sales_amount IS NOT NULL
GROUP BY c.name
"""
