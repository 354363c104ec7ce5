"""Staging: every raw row and column, under the staging names.

Raw columns are already snake_case; staging only renames the few key and name
columns that the marts expect (``id`` becomes ``customer_id`` and so on).  It is
a lazy projection, so Catalyst inlines it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.schemas import Table


def stage(raw: DataFrame, spec: Table) -> DataFrame:
    return raw.select([F.col(f.name).alias(f.stg_name or f.name) for f in spec.fields])


def stg_branch(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.BRANCH)


def stg_customer(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.CUSTOMER)


def stg_customer_category(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.CUSTOMER_CATEGORY)


def stg_item(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.ITEM)


def stg_item_category(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.ITEM_CATEGORY)


def stg_warehouse(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.WAREHOUSE)


def stg_invoice(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.INVOICE)


def stg_invoice_detail(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.INVOICE_DETAIL)


STAGING = {
    "stg_branch": (schemas.BRANCH, stg_branch),
    "stg_customer": (schemas.CUSTOMER, stg_customer),
    "stg_customer_category": (schemas.CUSTOMER_CATEGORY, stg_customer_category),
    "stg_item": (schemas.ITEM, stg_item),
    "stg_item_category": (schemas.ITEM_CATEGORY, stg_item_category),
    "stg_warehouse": (schemas.WAREHOUSE, stg_warehouse),
    "stg_invoice": (schemas.INVOICE, stg_invoice),
    "stg_invoice_detail": (schemas.INVOICE_DETAIL, stg_invoice_detail),
}


def staging_profile(views: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the given views.

    Values are counted per column and value first, so frequent ones are summed
    before the shuffle; the second step only adds up those counts.
    """
    spark = next(iter(views.values())).sparkSession
    cells = None
    for name, view in views.items():
        # Every type's text tells its values apart, and texts stay as they are.
        cell = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.col(c).cast("string").alias("value")) for c in view.columns])
        part = view.select(F.lit(name).alias("view_name"), F.explode(cell).alias("_c")) \
            .select("view_name", "_c.*")
        cells = part if cells is None else cells.unionByName(part)
    counted = cells.groupBy("view_name", "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy("view_name", "column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"))
    columns = spark.createDataFrame([(n, c) for n, v in views.items() for c in v.columns],
                                    "view_name string, column_name string")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
               for c in ("row_count", "null_count", "distinct_count")]
    return columns.join(counted, ["view_name", "column_name"], "left") \
        .select("view_name", "column_name", *numbers)
