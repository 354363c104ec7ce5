"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.config import configure, new_workspace

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``<root>/<name>.parquet`` (a Parquet file or folder)."""
    return configure(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later plans see the table's true size.  The shuffle files behind the table
    are of no more use, so Spark may delete them as soon as it is written.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 length of a text column."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
