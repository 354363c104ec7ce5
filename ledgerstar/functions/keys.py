"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part (the marker the BI layer expects).
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 (32 lower-case hex characters) of the parts as text joined by '-'.

    Integers hash their plain decimal text and dates their yyyy-MM-dd text; a
    NULL part hashes the marker text.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_MARKER)) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
