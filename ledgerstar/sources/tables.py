"""Scans of stored tables with their declared schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a Parquet file or
folder).  The schema is declared, so no footer inference runs and a column of
the wrong type fails the scan instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerstar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(table: str) -> str:
    """A table's path for a file stream, as a pattern that matches just this table.

    A stream takes a plain path for a folder; a pattern may match a single file too.
    """
    return f"{table[:-1]}[{table[-1]}]"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the eight raw tables (``raw_invoice``, ...) under ``root``."""
    spec = schemas.BY_NAME[name]
    return spark.read.schema(spec.struct()).parquet(table_path(root, name))


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the two extract tables (``api_list_pages``, ``invoice_doc_fetches``)."""
    return spark.read.schema(schemas.EXTRACT_SCHEMAS[name]).parquet(table_path(root, name))


class Warehouse:
    """Lazy accessors for the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def extract(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)

    @property
    def branch(self):
        return self.raw("raw_branch")

    @property
    def warehouse(self):
        return self.raw("raw_warehouse")

    @property
    def customer_category(self):
        return self.raw("raw_customer_category")

    @property
    def item_category(self):
        return self.raw("raw_item_category")

    @property
    def customer(self):
        return self.raw("raw_customer")

    @property
    def item(self):
        return self.raw("raw_item")

    @property
    def invoice(self):
        return self.raw("raw_invoice")

    @property
    def invoice_detail(self):
        return self.raw("raw_invoice_detail")

    @property
    def list_pages(self):
        return self.extract("api_list_pages")

    @property
    def doc_fetches(self):
        return self.extract("invoice_doc_fetches")

    @property
    def customer_refreshes(self):
        """The customer master as each kept full refresh loaded it."""
        kept = [f for f in schemas.CUSTOMER.struct() if f.name != "extracted_at"]
        schema = T.StructType([*kept, T.StructField("refreshed_at", T.TimestampNTZType())])
        return self.spark.read.schema(schema).parquet(table_path(self.root, "customer_refreshes"))
