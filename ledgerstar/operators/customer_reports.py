"""Customer reports: the dashboard's feed, duplicate entries, and sales by customer version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.money import exact_sum
from ledgerstar.operators.components import connected_components
from ledgerstar.operators.marts import STAR_CTES
from ledgerstar.schemas import Table


def customer_deep_dive(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                       dim_item: DataFrame) -> DataFrame:
    """Each customer's lines, sales, last sale date, number of items and best-selling item.

    The fact is summed per customer and item first, so a customer with a large
    share of all lines only adds to partial sums.  Of items with equal sales the
    smaller id is the best-selling one; an item without any amount never is.
    """
    days = F.broadcast(dim_date.select(F.col("id").alias("_day"), "date_day"))
    per_item = fact.where(F.col("customer_id").isNotNull()) \
        .join(days, F.col("inv_date_id") == F.col("_day"), "left") \
        .groupBy("customer_id", "item_id").agg(
            F.count(F.lit(1)).alias("lines"), exact_sum("sales_amount").alias("amount"),
            F.max("date_day").alias("last_sale_date"))
    items = dim_item.select(F.col("id").alias("_item"), "item_nk").dropDuplicates(["_item"])
    candidate = F.when(F.col("item_nk").isNotNull() & F.col("amount").isNotNull(),
                       F.struct("amount", (-F.col("item_nk")).alias("minus_nk")))
    per_customer = per_item.join(items, F.col("item_id") == F.col("_item"), "left") \
        .groupBy("customer_id").agg(
            F.sum("lines").alias("lines"), exact_sum("amount").alias("sales_amount"),
            F.max("last_sale_date").alias("last_sale_date"), F.count("item_id").alias("items"),
            F.max(candidate).alias("top"))
    zero = F.lit(0)
    return dim_customer.select("id", "customer_nk", "customer_name", "category_name") \
        .join(per_customer, F.col("id") == F.col("customer_id"), "left").select(
            "customer_nk", "customer_name", "category_name",
            F.coalesce("lines", zero).cast("bigint").alias("lines"),
            F.coalesce("sales_amount", zero).cast("decimal(38,6)").alias("sales_amount"),
            "last_sale_date", F.coalesce("items", zero).cast("bigint").alias("items"),
            (-F.col("top.minus_nk")).alias("top_item_nk"),
            F.col("top.amount").alias("top_item_amount"))


CUSTOMER_DEEP_DIVE_SQL = STAR_CTES + """,
p AS (SELECT f.customer_id, f.item_id, i.id AS item_nk, count(*) AS lines,
             sum(f.sales_amount) AS amount, max(d.date_day) AS last_sale
      FROM fact_sales f LEFT JOIN dim_date d ON f.inv_date_id = d.id
      LEFT JOIN (SELECT DISTINCT id FROM raw_item) i ON md5(CAST(i.id AS VARCHAR)) = f.item_id
      GROUP BY ALL),
t AS (SELECT customer_id, item_nk, amount FROM p
      WHERE item_nk IS NOT NULL AND amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, item_nk) = 1),
s AS (SELECT customer_id, sum(lines) AS lines, sum(amount) AS amount, max(last_sale) AS last_sale,
             count(item_id) AS items FROM p GROUP BY 1)
SELECT c.customer_nk, c.customer_name, c.category_name, coalesce(s.lines, 0)::BIGINT AS lines,
       coalesce(s.amount, 0)::DECIMAL(38,6) AS sales_amount, s.last_sale AS last_sale_date,
       coalesce(s.items, 0)::BIGINT AS items, t.item_nk AS top_item_nk,
       t.amount::DECIMAL(38,6) AS top_item_amount
FROM dim_customer c LEFT JOIN s ON s.customer_id = c.id LEFT JOIN t ON t.customer_id = c.id
"""


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customers that share an e-mail address, mobile phone or tax number, as groups.

    Values are compared after cleaning: e-mails without outer spaces and in lower
    case, numbers as bare digits, phones with 0 for the country code 62.  Each
    customer is linked to the smallest id with the same value, never to all the
    others, so a value that very many share costs one link for each.
    """
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("mobile_phone", "npwp_no")]
    known = customers.select("id", F.explode(F.create_map(
        F.lit("email"), F.lower(F.trim("email")),
        F.lit("phone"), F.regexp_replace(digits[0], "^62", "0"),
        F.lit("tax number"), digits[1])).alias("kind", "value")).where("value != ''")
    first = known.groupBy("kind", "value").agg(F.min("id").alias("b"))
    links = known.join(first, ["kind", "value"]).select(F.col("id").alias("a"), "b")
    groups = connected_components(links, lambda df: df.checkpoint())
    grouped = customers.select("id").distinct() \
        .join(groups, F.col("id") == F.col("node"), "left") \
        .select("id", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")


CUSTOMER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE k AS (
  SELECT id, 'e' AS kind, lower(trim(email)) AS v FROM raw_customer
  UNION SELECT id, 'p', regexp_replace(regexp_replace(mobile_phone, '[^0-9]', '', 'g'), '^62', '0')
  FROM raw_customer
  UNION SELECT id, 't', regexp_replace(npwp_no, '[^0-9]', '', 'g') FROM raw_customer),
l AS (SELECT DISTINCT x.id AS a, y.id AS b FROM k x JOIN k y ON x.kind = y.kind AND x.v = y.v
      WHERE x.v <> ''),
r AS (SELECT DISTINCT id AS a, id AS b FROM raw_customer
      UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS id, min(b) AS group_id, count(*)::BIGINT AS group_size FROM r GROUP BY a
"""


def customer_versions(refreshes: DataFrame, spec: Table) -> DataFrame:
    """Customer versions from the kept full refreshes of the master.

    A version lasts over consecutive refreshes that hold the customer with equal
    values.  It ends at the first refresh that changes or lacks the customer.
    """
    values = [c for c in spec.columns if c not in (spec.key, "extracted_at")]
    # One row for each refresh, so this window is small however long the master is.
    times = refreshes.select("refreshed_at").distinct()
    in_time = Window.orderBy("refreshed_at")
    times = times.select("refreshed_at", F.row_number().over(in_time).alias("_n"),
                         F.lead("refreshed_at").over(in_time).alias("_next"))
    rows = refreshes.dropDuplicates([spec.key, "refreshed_at"]).join(times, "refreshed_at") \
        .withColumn("_values", F.struct(*values))
    own = Window.partitionBy(spec.key).orderBy("refreshed_at")
    same = (F.lag("_n").over(own) == F.col("_n") - 1) \
        & F.lag("_values").over(own).eqNullSafe(F.col("_values"))
    rows = rows.withColumn("_new", F.when(same, 0).otherwise(1)) \
        .withColumn("version", F.sum("_new").over(own).cast("int"))
    return rows.groupBy(spec.key, "version").agg(
        F.min("refreshed_at").alias("valid_from"),
        F.max_by("_next", "refreshed_at").alias("valid_to"),
        F.first("_values").alias("_values")).select(spec.key, "version", "valid_from", "valid_to",
                                                    "_values.*")


def customer_scd2_fact_join(headers: DataFrame, lines: DataFrame,
                            versions: DataFrame) -> DataFrame:
    """Every sales line with the customer version valid on its transaction date.

    Versions meet the invoice headers, which are fewer than the lines; at most one
    version is valid on a day.  Lines without a fitting version keep NULLs.
    """
    v = versions.select(F.col("id").alias("_id"), "version", "valid_from", "valid_to",
                        "category_name", "branch_id")
    day = F.col("trans_date")
    valid = (F.col("customer_nk") == F.col("_id")) & (F.to_date("valid_from") <= day) \
        & (F.col("valid_to").isNull() | (day < F.to_date("valid_to")))
    dated = headers.select("invoice_id", "trans_date", F.col("customer_id").alias("customer_nk")) \
        .join(v, valid, "left")
    return lines.select("invoice_id", F.col("detail_id").alias("detail_nk"), "sales_amount") \
        .join(dated, "invoice_id").select(
            "detail_nk", "trans_date", "customer_nk", "version", "valid_from", "valid_to",
            "category_name", "branch_id", "sales_amount")


CUSTOMER_SCD2_FACT_JOIN_SQL = """
WITH t AS (SELECT refreshed_at, row_number() OVER (ORDER BY refreshed_at) AS n,
                  lead(refreshed_at) OVER (ORDER BY refreshed_at) AS next_at
           FROM (SELECT DISTINCT refreshed_at FROM customer_refreshes)),
r AS (SELECT c.id, t.n, t.next_at, c.refreshed_at, c.category_name, c.branch_id,
             CAST(to_json(struct_pack(c := c)) AS VARCHAR) AS everything
      FROM (SELECT DISTINCT * FROM customer_refreshes) c JOIN t USING (refreshed_at)),
w AS (SELECT *, regexp_replace(everything, '"refreshed_at":"[^"]*"', '') AS vals FROM r),
s AS (SELECT *, CASE WHEN lag(n) OVER o = n - 1 AND lag(vals) OVER o = vals THEN 0 ELSE 1 END AS new
      FROM w WINDOW o AS (PARTITION BY id ORDER BY n)),
g AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY n) AS version FROM s),
v AS (SELECT id, CAST(version AS INTEGER) AS version, min(refreshed_at) AS valid_from,
             arg_max(struct_pack(x := next_at), n).x AS valid_to,
             arg_max(struct_pack(x := category_name), n).x AS category_name,
             arg_max(struct_pack(x := branch_id), n).x AS branch_id
      FROM g GROUP BY 1, 2)
SELECT l.detail_id AS detail_nk, h.trans_date, h.customer_id AS customer_nk, v.version,
       v.valid_from, v.valid_to, v.category_name, v.branch_id, l.sales_amount
FROM raw_invoice_detail l JOIN raw_invoice h ON l.invoice_id = h.invoice_id
LEFT JOIN v ON v.id = h.customer_id AND CAST(v.valid_from AS DATE) <= h.trans_date
           AND (v.valid_to IS NULL OR h.trans_date < CAST(v.valid_to AS DATE))
"""
