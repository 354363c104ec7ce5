"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """text and label (0 or 1) of up to ``rows`` labelled documents for which ``use`` holds.

    The sample is the same in every run.  Rows without an id or a label are left
    out; of several labels for one document the largest counts.
    """
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & use) \
        .groupBy("doc_id").agg(F.max(label).alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "text", F.col("label").cast("int").alias("label"))


def in_fixed_order(batches: list[pa.RecordBatch]) -> pa.Table:
    """A sample's rows in an order that does not depend on how they arrived."""
    table = pa.Table.from_batches(batches)
    shuffled = np.random.default_rng(7).permutation(len(table))
    return table.sort_by([("doc_id", "ascending"), ("label", "ascending"),
                          ("text", "ascending")]).take(pa.array(shuffled))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
