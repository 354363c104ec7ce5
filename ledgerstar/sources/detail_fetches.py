"""Invoice detail fetches: outcomes per request and the chosen document per id.

A fetch is usable when its status is 200 and its body is a JSON object whose
``id`` is an integer.  The chosen document of an invoice is its latest usable
fetch; rows with equal fetch times are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions import json as J


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Every fetch row with its parsed document and usability."""
    doc = F.try_parse_json("body")
    return fetches.select("invoice_id", "fetched_at", "http_status", doc.alias("doc")) \
        .withColumn("usable", (F.col("http_status") == 200) & J.is_object(F.col("doc"))
                    & J.integer(F.col("doc"), "id").isNotNull())


def chosen_documents(fetches: DataFrame) -> DataFrame:
    """(invoice_id, fetched_at, doc): the latest usable fetch per requested id.

    The ``row_number() = 1`` filter lets Spark keep only each id's latest row
    inside every map task before the shuffle.
    """
    usable = fetch_outcomes(fetches).where("usable")
    latest = Window.partitionBy("invoice_id").orderBy(F.col("fetched_at").desc())
    return usable.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1) \
        .select("invoice_id", "fetched_at", "doc")


def first_answers(fetches: DataFrame) -> DataFrame:
    """The fetch rows as they were once each id had its first usable answer.

    Ids that never had one keep all their rows.
    """
    usable = fetch_outcomes(fetches).where("usable").groupBy("invoice_id") \
        .agg(F.min("fetched_at").alias("_first"))
    return fetches.join(usable, "invoice_id", "left") \
        .where(F.col("_first").isNull() | (F.col("fetched_at") <= F.col("_first"))) \
        .select(fetches.columns)


def detail_fetch_status(fetches: DataFrame) -> DataFrame:
    """Attempts, failures, last status and usability per requested invoice id."""
    o = fetch_outcomes(fetches)
    return o.groupBy("invoice_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("http_status") != 200).cast("int").alias("failures"),
        F.max(F.struct("fetched_at", "http_status"))["http_status"].alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.bool_or("usable").alias("usable"))
