"""Toxicity scores from a sparse linear model over hashed word features.

A text's features are its words, its word stems (first bytes), its pairs of
neighbouring words and its skip-grams (pairs with one word between), hashed into
``2 ** BITS`` places and counted once each.  Logistic regression is fitted by
FTRL-proximal: each coordinate has its own learning rate, and the L1 penalty
leaves few weights different from zero, which are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.labelled import SAMPLE_ROWS, fold, in_fixed_order, labelled_sample, sigmoid
from ledgerstar.llm.tables import corpus_table

BITS = 20
STEM_BYTES = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.0
EPOCHS = 5
FOLDS, HELD_OUT = 5, 0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all features of a string column, and the text that each belongs to."""
    flat, at = arrays.texts(column, lower=True)
    w = arrays.find_words(flat, at, arrays.ALPHANUMERIC)
    text, sizes = w.text_of(), w.ends - w.starts
    stems = np.zeros(len(text), np.uint64)
    for k in range(STEM_BYTES):
        longer = sizes > k
        stems[longer] |= flat[w.starts[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    hashes, texts = [w.hashes, arrays.mix(stems + np.uint64(1 << 63))], [text, text]
    for gap in (1, 2):
        together = text[:-gap] == text[gap:]
        hashes.append(arrays.mix(w.hashes[:-gap] * np.uint64(2 * gap + 1)
                                 + w.hashes[gap:])[together])
        texts.append(text[:-gap][together])
    return (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts)


def once(places: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text a single time, sorted by text."""
    keys = np.sort(texts << BITS | places)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & ((1 << BITS) - 1), keys >> BITS


def fit(table: pa.Table) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights other than zero, and the intercept."""
    labels = table["label"].to_numpy().astype(float)
    column = table["text"].combine_chunks()
    rows = []
    for a, b in arrays.slices(column):
        places, texts = once(*features(column.slice(a, b - a)))
        rows += np.split(places.astype(np.int32), np.searchsorted(texts, np.arange(1, b - a)))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(share / (1 - share)))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z, n):
        return np.where(np.abs(z) > L1,
                        (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            f = rows[i]
            zf, nf = z[f], n[f]
            w = weights(zf, nf)
            g = float(sigmoid(intercept + w.sum())) - labels[i]
            z[f] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / ALPHA * w
            n[f] = nf + g * g
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return kept, final[kept], intercept


def train(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Dense weights and the intercept, fitted in one task on a bounded sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if given := list(batches):
            places, values, intercept = fit(in_fixed_order(given))
            yield pa.RecordBatch.from_pydict({"place": np.append(places, -1),
                                              "weight": np.append(values, intercept)})

    found = sample.repartition(1).mapInArrow(run, "place bigint, weight double").toPandas()
    weights = np.zeros(1 << BITS)
    real = found[found.place >= 0]
    weights[real.place] = real.weight
    return weights, float(found.weight[found.place < 0].sum())


def score_texts(column: pa.Array, weights: np.ndarray, intercept: float) -> np.ndarray:
    """The probability that each text is toxic."""
    out = np.full(len(column), intercept)
    for a, b in arrays.slices(column):
        places, texts = features(column.slice(a, b - a))
        used = weights[places] != 0
        places, texts = once(places[used], texts[used])
        out[a:b] += np.bincount(texts, weights[places], minlength=b - a)
    return sigmoid(out)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of at least 0.5) of every document.

    The model is fitted on up to ``sample_rows`` labelled documents outside the
    held-out fold.  Null and empty texts get the score of a text without
    features; without any usable label every score is 0.5.  Documents without an
    id count as not held out.  Repeated rows are scored alike; other columns are
    ignored.
    """
    spark = docs.sparkSession
    weights, intercept = train(labelled_sample(
        docs, labels, "toxic", fold(F.col("doc_id"), FOLDS) != HELD_OUT, sample_rows))
    model = spark.sparkContext.broadcast((np.flatnonzero(weights), weights[weights != 0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS)
        dense[model.value[0]] = model.value[1]
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(batch.column(1), dense, intercept))],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
        .alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(corpus_table(spark, tables_dir, "documents"),
                          corpus_table(spark, tables_dir, "labels"))
