"""The newest usable detail document per invoice, kept as streaming state.

Fetch rows may arrive in any order and in many micro-batches.  A streaming
aggregation keeps, per invoice id, the usable row with the latest fetch time
(``max`` of a struct ordered by fetched_at first), so a late row never
replaces a newer one and failed or unusable rows never enter the state.  The
state lives in the checkpoint, so a restarted query resumes without loss or
duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schemas
from ledgerstar.functions import json as J
from ledgerstar.sources.tables import stream_path
from ledgerstar.streaming.sink import epoch_writer, latest_state

RESULT = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", schemas.DEC),
    T.StructField("trans_date", T.DateType()),
])


def latest_documents(fetch_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per invoice id, the newest usable document's fields."""
    doc = F.try_parse_json("body")
    rows = fetch_stream.select("invoice_id", "fetched_at", "http_status", doc.alias("doc"))
    usable = rows.where((F.col("http_status") == 200) & J.is_object(F.col("doc"))
                        & J.integer(F.col("doc"), "id").isNotNull())
    fields = F.struct(
        F.col("fetched_at"),
        J.text(F.col("doc"), "status").alias("status"),
        J.decimal(F.col("doc"), "totalAmount").alias("total_amount"),
        J.day_first_date(F.col("doc"), "transDate").alias("trans_date"))
    return usable.groupBy("invoice_id").agg(F.max(fields).alias("_latest")) \
        .select("invoice_id", "_latest.fetched_at", "_latest.status", "_latest.total_amount",
                "_latest.trans_date")


def run_latest_documents(spark: SparkSession, table: str, workspace: str,
                         max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the stream over a table of fetches (a Parquet file or folder)
    and return the resulting state.  Rerunning with the same workspace resumes from its
    checkpoint."""
    stream = spark.readStream.schema(schemas.INVOICE_DOC_FETCHES) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(table))
    query = latest_documents(stream).writeStream.outputMode("update") \
        .option("checkpointLocation", f"{workspace}/checkpoint") \
        .foreachBatch(epoch_writer(f"{workspace}/state")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return latest_state(spark, f"{workspace}/state", ["invoice_id"], RESULT)
