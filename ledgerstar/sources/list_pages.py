"""List-page extracts: one row per record of a page's ``d`` array.

Pages are parsed once into Spark VARIANT values; records keep their JSON so
that nothing is lost before typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.json import exact_numbers, is_object


def list_records(pages: DataFrame, entity: str | None = None, exact: bool = False) -> DataFrame:
    """(entity, page, position, rec) per element of ``d``, in page order.

    ``position`` is 1-based; a body whose ``d`` is missing, NULL, empty or not
    an array gives no rows.  A body that is not JSON (cut off, or an error page)
    fails the job: its records would otherwise be taken for deleted ones.
    ``rec`` is the element as a VARIANT; with ``exact`` the column ``exact`` is added, the
    same with its numbers as text, so that they stay as they were written.
    """
    if entity is not None:
        pages = pages.where(F.col("entity") == entity)
    bodies = {"rec": F.col("body")} | ({"exact": exact_numbers(F.col("body"))} if exact else {})
    parsed = pages.select("entity", "page", *[
        F.try_variant_get(F.parse_json(body), "$.d", "array<variant>").alias(name)
        for name, body in bodies.items()])
    return parsed.select("entity", "page", F.posexplode(F.arrays_zip(*bodies)).alias("_pos", "_each")) \
        .select("entity", "page", (F.col("_pos") + 1).cast("int").alias("position"), "_each.*")


def paged_scan(pages: DataFrame, entity: str = "customer") -> DataFrame:
    """The records of one entity as raw JSON text, one row per element."""
    return list_records(pages, entity).select(
        "entity", "page", "position", F.to_json("rec").alias("record"))


def object_records(pages: DataFrame, entity: str) -> DataFrame:
    """Only the elements that are JSON objects (the others are rejected), numbers kept exactly."""
    return list_records(pages, entity, exact=True).where(is_object(F.col("rec")))
