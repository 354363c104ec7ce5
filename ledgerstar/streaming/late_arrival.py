"""How late invoices reach the warehouse, computed over a stream of headers.

Per transaction month the state holds three running aggregates (invoices,
late invoices, largest delay), so it stays one row per month however many
headers arrive, in whatever order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schemas
from ledgerstar.sources.tables import stream_path
from ledgerstar.streaming.sink import epoch_writer, latest_state

RESULT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("late_invoices", T.LongType()),
    T.StructField("max_delay_days", T.IntegerType()),
])


def late_arrivals(headers: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per year and month of trans_date: invoices, those extracted after the
    month's last day plus ``grace_days`` full days, and the largest delay."""
    d = F.col("trans_date")
    cutoff = F.date_add(F.last_day(d), grace_days + 1).cast("timestamp_ntz")
    delay = F.datediff(F.to_date(F.col("extracted_at")), d)
    return headers.where(d.isNotNull()).groupBy(
        F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("extracted_at") >= cutoff).alias("late_invoices"),
        F.max(delay).cast("int").alias("max_delay_days"))


def run_late_arrivals(spark: SparkSession, table: str, workspace: str,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the stream over a header table (a Parquet file or folder); return the report."""
    stream = spark.readStream.schema(schemas.INVOICE.struct()) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(table))
    query = late_arrivals(stream).writeStream.outputMode("update") \
        .option("checkpointLocation", f"{workspace}/checkpoint") \
        .foreachBatch(epoch_writer(f"{workspace}/state")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return latest_state(spark, f"{workspace}/state", ["year", "month"], RESULT)


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(year(trans_date) AS INTEGER) AS year, CAST(month(trans_date) AS INTEGER) AS month,
       count(*)::BIGINT AS invoices,
       count(*) FILTER (WHERE extracted_at >= CAST(last_day(trans_date) + 8 AS TIMESTAMP))::BIGINT
           AS late_invoices,
       max(CAST(extracted_at AS DATE) - trans_date)::INTEGER AS max_delay_days
FROM raw_invoice WHERE trans_date IS NOT NULL GROUP BY 1, 2
"""
