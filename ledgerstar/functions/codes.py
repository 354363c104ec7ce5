"""Document codes: a prefix and a zero-padded number, e.g. INV-000042."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_code(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` + ``number`` padded with zeros to ``width`` digits; a longer
    number is kept whole rather than cut (lpad alone would truncate it)."""
    text = number.cast("string")
    return F.concat(F.lit(prefix),
                    F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0")))
