"""The star schema: five dimensions and the line-level sales fact.

Every dimension key is the MD5 surrogate key of its natural key.  The fact
takes its foreign keys from lookups, so a NULL, unknown or off-calendar natural
key gives a NULL key instead of a hash of a member that does not exist.

Scale notes.  The calendar is generated on the executors and its size is fixed
by its two bounds; branch and warehouse are small reference tables.  Customer
and item grow with the business, so they are plain joins that adaptive query
execution may turn into broadcasts once their real size is known; hot keys
(the walk-in customer, the best-selling item) are split by AQE's skew-join
handling.  Customer and branch are resolved on the headers, before the one big
join of lines to headers, so that join carries only the columns the fact needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.config import CALENDAR_END, CALENDAR_START
from ledgerstar.functions.dates import date_lit, day_of_week, iso_year_week, utc_ts_lit
from ledgerstar.functions.keys import surrogate_key


def _version_columns(effective: str = "extracted_at") -> list:
    # One version per natural key: the key ignores history, so the rows are
    # all current and open-ended.
    return [
        F.col(effective).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    ]


def dim_branch(stg_branch: DataFrame) -> DataFrame:
    return stg_branch.select(
        surrogate_key("branch_id").alias("id"),
        F.col("branch_id").alias("branch_nk"),
        F.col("name").alias("branch_name"),
        "street", "city", "province", "country", "zip_code",
    )


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    return stg_customer.select(
        surrogate_key("customer_id").alias("id"),
        F.col("customer_id").alias("customer_nk"),
        "customer_name", "customer_no", "category_name", "npwp_no", "pkp_no", "email",
        "mobile_phone",
        F.col("bill_city").alias("city"),
        F.col("bill_province").alias("province"),
        F.col("bill_country").alias("country"),
        F.col("bill_zip_code").alias("zip_code"),
        "customer_limit_amount", "customer_limit_age", "default_inc_tax", "term_name",
        "currency_code",
        *_version_columns(),
    )


def dim_item(stg_item: DataFrame) -> DataFrame:
    return stg_item.select(
        surrogate_key("item_id").alias("id"),
        F.col("item_id").alias("item_nk"),
        "item_number", "item_name", "item_type", "item_category_name", "unit_name",
        "unit_price", "vendor_price",
        F.when(F.col("use_ppn"), "PPN Applied").otherwise("No PPN").alias("ppn_status"),
        "sales_gl_account_no", "cogs_gl_account_no",
        *_version_columns(),
    )


def dim_warehouse(stg_warehouse: DataFrame) -> DataFrame:
    return stg_warehouse.select(
        surrogate_key("warehouse_id").alias("id"),
        F.col("warehouse_id").alias("warehouse_nk"),
        "warehouse_name", "city", "province", "country", "zip_code", "pic",
        F.when(F.col("scrap_warehouse"), "Scrap Warehouse").otherwise("Regular Warehouse")
        .alias("warehouse_type"),
        F.when(F.col("suspended"), "Suspended").otherwise("Active").alias("warehouse_status"),
    )


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start up to, not including, end."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(date_lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    d = F.col("date_day")
    dow = day_of_week(d)
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    return date_spine(spark, start, end).select(
        surrogate_key("date_day").alias("id"),
        d,
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        iso_year_week(d).alias("iso_week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == quarter_start).alias("is_quarter_start"),
        (d == F.date_sub(F.add_months(quarter_start, 3), 1)).alias("is_quarter_end"),
        (d == year_start).alias("is_year_start"),
        (d == F.date_sub(F.add_months(year_start, 12), 1)).alias("is_year_end"),
    )


def calendar_key(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """The dim_date key of a date, NULL when the date is NULL or off-calendar.

    The calendar holds every day of [start, end), so a range test is the exact
    equivalent of looking the date up, without joining three date roles.
    """
    col = F.col(d) if isinstance(d, str) else d
    return F.when((col >= date_lit(start)) & (col < date_lit(end)), surrogate_key(col))


def _lookup(df: DataFrame, natural: str, dim: DataFrame, dim_nk: str, out: str,
            current_only: bool = False) -> DataFrame:
    """Left lookup of a dimension member: its natural key, or NULL for a miss.

    Every dimension's key is the surrogate key of its natural key, so the
    lookup only has to establish that the member exists (``member_key`` hashes
    the key once all joins are done): the dimension side is
    reduced to its distinct natural keys (a hash aggregate on one bigint), which
    also means a repeated key in the dimension can never multiply fact rows.
    """
    if current_only:
        dim = dim.where(F.col("is_current"))
    found = f"_{out}_found"
    keys = dim.select(F.col(dim_nk).alias(found)).where(F.col(found).isNotNull()).distinct()
    joined = df.join(keys, df[natural] == keys[found], "left")
    return joined.withColumnRenamed(found, out)


def member_key(natural: str) -> Column:
    """The dimension key of a member that was found; NULL for a miss."""
    return F.when(F.col(natural).isNotNull(), surrogate_key(natural)).alias(natural)


FACT_KEYS = ["inv_date_id", "due_date_id", "ship_date_id", "item_id", "customer_id", "branch_id",
             "warehouse_id"]

FACT_COLUMNS = [
    "id", "detail_nk", "inv_date_id", "due_date_id", "ship_date_id", "item_id", "customer_id",
    "branch_id", "warehouse_id", "quantity", "unit_ratio", "unit_price", "gross_amount",
    "sales_amount", "created_at", "updated_at",
]


def fact_lines(stg_invoice_detail: DataFrame, stg_invoice: DataFrame,
               dim_item_df: DataFrame, dim_customer_df: DataFrame,
               dim_branch_df: DataFrame, dim_warehouse_df: DataFrame) -> DataFrame:
    """Every stored line whose invoice header is stored, with the natural keys of the fact.

    The row is half as wide as with hashed keys, so what moves or sorts the fact does
    it before ``fact_rows``.
    """
    headers = stg_invoice.select(
        "invoice_id",
        F.col("trans_date").alias("natural_inv_date_id"),
        F.col("due_date").alias("natural_due_date_id"),
        F.col("ship_date").alias("natural_ship_date_id"),
        F.col("customer_id").alias("natural_customer_id"),
        F.col("branch_id").alias("natural_branch_id"),
        F.col("customer_id").alias("_customer_nk"),
        F.col("branch_id").alias("_branch_nk"),
    )
    headers = _lookup(headers, "_customer_nk", dim_customer_df, "customer_nk", "customer_id",
                      current_only=True)
    headers = _lookup(headers, "_branch_nk", dim_branch_df, "branch_nk", "branch_id")
    headers = headers.drop("_customer_nk", "_branch_nk")

    lines = stg_invoice_detail.select(
        F.col("detail_id"), F.col("invoice_id"),
        F.col("item_id").alias("natural_item_id"),
        F.col("warehouse_id").alias("natural_warehouse_id"),
        F.col("item_id").alias("_item_nk"), F.col("warehouse_id").alias("_warehouse_nk"),
        "quantity", "unit_ratio", "unit_price", "gross_amount", "sales_amount",
    )
    lines = _lookup(lines, "_item_nk", dim_item_df, "item_nk", "item_id", current_only=True)
    lines = _lookup(lines, "_warehouse_nk", dim_warehouse_df, "warehouse_nk", "warehouse_id")

    return lines.join(headers, "invoice_id", "inner")


def fact_rows(lines: DataFrame, build_ts: dt.datetime, calendar_start: dt.date = CALENDAR_START,
              calendar_end: dt.date = CALENDAR_END, keep: tuple = ()) -> DataFrame:
    """The fact's columns from ``fact_lines``, and the columns ``keep`` as they are."""
    built = utc_ts_lit(build_ts)
    return lines.select(
        surrogate_key("detail_id").alias("id"),
        F.col("detail_id").alias("detail_nk"),
        *[calendar_key(f"natural_{d}", calendar_start, calendar_end).alias(d)
          for d in ("inv_date_id", "due_date_id", "ship_date_id")],
        *[member_key(k) for k in ("item_id", "customer_id", "branch_id", "warehouse_id")],
        "quantity", "unit_ratio", "unit_price", "gross_amount", "sales_amount",
        built.alias("created_at"), built.alias("updated_at"),
        *keep,
    )


class Star:
    """The staged tables and the marts built from them, all lazy."""

    def __init__(self, spark: SparkSession, raw, build_ts: dt.datetime,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END):
        from ledgerstar.operators import staging

        self.spark = spark
        self.build_ts = build_ts
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.stg_branch = staging.stg_branch(raw.branch)
        self.stg_customer = staging.stg_customer(raw.customer)
        self.stg_item = staging.stg_item(raw.item)
        self.stg_customer_category = staging.stg_customer_category(raw.customer_category)
        self.stg_item_category = staging.stg_item_category(raw.item_category)
        self.stg_warehouse = staging.stg_warehouse(raw.warehouse)
        self.stg_invoice = staging.stg_invoice(raw.invoice)
        self.stg_invoice_detail = staging.stg_invoice_detail(raw.invoice_detail)

    def staging(self) -> dict:
        """The staged tables by view name (lazy projections of the raw tables)."""
        return {"stg_branch": self.stg_branch, "stg_customer": self.stg_customer,
                "stg_customer_category": self.stg_customer_category,
                "stg_item": self.stg_item, "stg_item_category": self.stg_item_category,
                "stg_warehouse": self.stg_warehouse,
                "stg_invoice": self.stg_invoice, "stg_invoice_detail": self.stg_invoice_detail}

    def dim_branch(self):
        return dim_branch(self.stg_branch)

    def dim_customer(self):
        return dim_customer(self.stg_customer)

    def dim_item(self):
        return dim_item(self.stg_item)

    def dim_warehouse(self):
        return dim_warehouse(self.stg_warehouse)

    def dim_date(self):
        return dim_date(self.spark, self.calendar_start, self.calendar_end)

    def fact_lines(self):
        return fact_lines(self.stg_invoice_detail, self.stg_invoice, self.dim_item(),
                          self.dim_customer(), self.dim_branch(), self.dim_warehouse())

    def fact_rows(self, lines: DataFrame, keep: tuple = ()):
        return fact_rows(lines, self.build_ts, self.calendar_start, self.calendar_end, keep)

    def fact_sales(self, keep_natural_keys: bool = False):
        """One row per stored line whose invoice header is stored.

        With ``keep_natural_keys`` the natural key behind each foreign key is kept
        as ``natural_<key column>``, for reports on unresolved keys.
        """
        return self.fact_rows(self.fact_lines(),
                              tuple(f"natural_{k}" for k in FACT_KEYS) if keep_natural_keys else ())


# Reference SQL (DuckDB dialect) stating what each mart holds, over the raw
# tables registered as views under their names.
DIM_BRANCH_SQL = """
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS id,
       id AS branch_nk, name AS branch_name, street, city, province, country, zip_code
FROM raw_branch
"""

DIM_CUSTOMER_SQL = """
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS id,
       id AS customer_nk, name AS customer_name, customer_no, category_name, npwp_no, pkp_no,
       email, mobile_phone, bill_city AS city, bill_province AS province,
       bill_country AS country, bill_zip_code AS zip_code, customer_limit_amount,
       customer_limit_age, default_inc_tax, term_name, currency_code,
       extracted_at AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM raw_customer
"""

DIM_ITEM_SQL = """
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS id,
       id AS item_nk, item_no AS item_number, name AS item_name, item_type, item_category_name,
       unit1_name AS unit_name, unit_price, vendor_price,
       CASE WHEN use_ppn THEN 'PPN Applied' ELSE 'No PPN' END AS ppn_status,
       sales_gl_account_no, cogs_gl_account_no,
       extracted_at AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM raw_item
"""

DIM_WAREHOUSE_SQL = """
SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS id,
       id AS warehouse_nk, name AS warehouse_name, city, province, country, zip_code, pic,
       CASE WHEN scrap_warehouse THEN 'Scrap Warehouse' ELSE 'Regular Warehouse' END
           AS warehouse_type,
       CASE WHEN suspended THEN 'Suspended' ELSE 'Active' END AS warehouse_status
FROM raw_warehouse
"""

DIM_DATE_SQL = """
SELECT md5(CAST(d AS VARCHAR)) AS id, d AS date_day,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_of_week_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_week_of_year,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_short,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday,
       d = date_trunc('month', d) AS is_month_start,
       d = CAST(date_trunc('month', d) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS is_month_end,
       d = date_trunc('quarter', d) AS is_quarter_start,
       d = CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
           AS is_quarter_end,
       d = date_trunc('year', d) AS is_year_start,
       d = CAST(date_trunc('year', d) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS is_year_end
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2010-01-01', DATE '2110-12-31', INTERVAL 1 DAY))
"""

FACT_SALES_SQL = f"""
WITH dim_date AS ({DIM_DATE_SQL}),
dim_item AS ({DIM_ITEM_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_branch AS ({DIM_BRANCH_SQL}),
dim_warehouse AS ({DIM_WAREHOUSE_SQL})
SELECT md5(CAST(l.detail_id AS VARCHAR)) AS id, l.detail_id AS detail_nk,
       d1.id AS inv_date_id, d2.id AS due_date_id, d3.id AS ship_date_id,
       i.id AS item_id, c.id AS customer_id, b.id AS branch_id, w.id AS warehouse_id,
       l.quantity, l.unit_ratio, l.unit_price, l.gross_amount, l.sales_amount,
       TIMESTAMPTZ '2027-01-04 02:15:00+00' AS created_at,
       TIMESTAMPTZ '2027-01-04 02:15:00+00' AS updated_at
FROM raw_invoice_detail l
JOIN raw_invoice h ON l.invoice_id = h.invoice_id
LEFT JOIN dim_date d1 ON d1.date_day = h.trans_date
LEFT JOIN dim_date d2 ON d2.date_day = h.due_date
LEFT JOIN dim_date d3 ON d3.date_day = h.ship_date
LEFT JOIN (SELECT DISTINCT id, item_nk FROM dim_item WHERE is_current) i ON i.item_nk = l.item_id
LEFT JOIN (SELECT DISTINCT id, customer_nk FROM dim_customer WHERE is_current) c
       ON c.customer_nk = h.customer_id
LEFT JOIN (SELECT DISTINCT id, branch_nk FROM dim_branch) b ON b.branch_nk = h.branch_id
LEFT JOIN (SELECT DISTINCT id, warehouse_nk FROM dim_warehouse) w
       ON w.warehouse_nk = l.warehouse_id
"""

# The star schema as common table expressions, for reports written against it.
STAR_CTES = f"""
WITH dim_date AS ({DIM_DATE_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_branch AS ({DIM_BRANCH_SQL}),
fact_sales AS ({FACT_SALES_SQL})
"""
