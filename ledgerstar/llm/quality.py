"""Text quality from random-indexing word vectors and a small neural network.

Every term (a word, or a word's form: capitals, final punctuation, repetition)
has a fixed sparse random index vector.  A term's vector is that plus the
direction of the summed index vectors of its neighbours over the whole corpus.
A document is the mean of its terms' vectors; a two-layer network, calibrated
by temperature on rows it was not fitted on, turns it into a probability.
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

TERMS = 1 << 14         # hashed words; as many places again hold word forms
DIMENSIONS = 32
NONZERO = 4
HIDDEN = 32
EPOCHS = 60
THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2
_SLICE = 1 << 20
_PARTS = 32             # row groups in which the summed vectors travel


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every term's index vector."""
    draw = np.random.default_rng(5)
    places = draw.permuted(np.tile(np.arange(DIMENSIONS), (2 * TERMS, 1)), axis=1)[:, :NONZERO]
    return places, draw.choice([-1.0, 1.0], (2 * TERMS, NONZERO)).astype(np.float32)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word terms and form terms of a string column, and each text's first word."""
    flat, at = arrays.texts(column)
    w = arrays.find_words(flat, at, arrays.NOT_SPACE)
    if not len(w.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), w.first
    text, last = w.text_of(), flat[w.ends - 1].astype(np.uint64)
    letter = arrays.ALPHANUMERIC[last.astype(np.int64)] | ((last >= 65) & (last <= 90))
    second = flat[np.minimum(w.starts + 1, w.ends - 1)]
    again = np.zeros(len(text), np.uint64)
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (text[1:] == text[:-1])
    form = np.where(letter, np.uint64(0), last) | again << np.uint64(8) \
        | ((second >= 65) & (second <= 90)).astype(np.uint64) << np.uint64(9)
    top = np.uint64(64 - TERMS.bit_length() + 1)
    return (w.hashes >> top).astype(np.int64), \
        (arrays.mix(form + np.uint64(1)) >> top).astype(np.int64) + TERMS, w.first


def neighbour_sums(column: pa.Array, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Summed index vectors of the words next to each term."""
    places, signs = index
    total = np.zeros(2 * TERMS * DIMENSIONS)
    for a, b in arrays.slices(column, 4 * _SLICE):
        *streams, first = terms(column.slice(a, b - a))
        together = np.ones(max(0, len(streams[0]) - 1), bool)
        edges = first[1:-1]
        together[edges[(edges > 0) & (edges <= len(together))] - 1] = False
        for t in streams:
            left, right = t[:-1][together], t[1:][together]
            for here, there in ((left, right), (right, left)):
                for k in range(NONZERO):
                    total += np.bincount(here * DIMENSIONS + places[there, k], signs[there, k],
                                         minlength=len(total))
    return total.reshape(2 * TERMS, DIMENSIONS)


def term_vectors(docs: DataFrame) -> np.ndarray:
    """One vector for each term, from its neighbours in all documents."""
    index = index_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = neighbour_sums(batch.column(0), index)
            total = found if total is None else total + found
        if total is not None:
            parts = [x.astype(np.float32).tobytes() for x in np.split(total, _PARTS)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(_PARTS), pa.int32()),
                                              "sums": pa.array(parts, pa.binary())})

    def add(key: tuple[pa.Scalar, ...],
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * TERMS * DIMENSIONS // _PARTS)
        for batch in batches:
            for x in batch.column("sums"):
                total += np.frombuffer(x.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()),
                                          "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    rows = docs.select("text").mapInArrow(sums, schema).groupBy("part") \
        .applyInArrow(add, schema).collect()  # _PARTS rows of a fixed size
    total = np.zeros((_PARTS, 2 * TERMS * DIMENSIONS // _PARTS))
    for row in rows:
        total[row.part] = np.frombuffer(row.sums)
    context = total.reshape(2 * TERMS, DIMENSIONS)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    own = np.zeros_like(context)
    np.put_along_axis(own, index[0], index[1].astype(float) / np.sqrt(NONZERO), axis=1)
    return (context + own).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean form vector and log length of each text."""
    out = np.zeros((len(column), 2 * DIMENSIONS + 1), np.float32)
    for a, b in arrays.slices(column, _SLICE):
        words, forms, first = terms(column.slice(a, b - a))
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        if len(full):
            at = first[:-1][full]
            for k, t in enumerate((words, forms)):
                out[a + full, k * DIMENSIONS:(k + 1) * DIMENSIONS] = \
                    np.add.reduceat(vectors[t], at, axis=0) / counts[full, None]
        out[a:b, -1] = np.log1p(counts)
    return out


class Network:
    """A two-layer network on standardised inputs, with calibrated probabilities."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray):
        """Fit on nine tenths of the rows and choose the temperature on the rest."""
        self.centre, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        x, y = (inputs - self.centre) / self.scale, labels.astype(float)
        held = np.arange(len(y)) % 10 == 9
        draw = np.random.default_rng(3)
        self.layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        self._fit(x[~held], y[~held], draw)
        if len(set(y[held])) == 2:
            logits = self._logits(x[held])
            choices = np.geomspace(0.5, 8, 41)
            loss = [np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean()
                    for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def _fit(self, x: np.ndarray, y: np.ndarray, draw: np.random.Generator) -> None:
        """Adam on mini-batches with weight decay."""
        mean, square = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w)
                                                                 for w in self.layers]
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(y))
            for rows in np.split(order, range(128, len(y), 128)):
                w1, b1, w2, b2 = self.layers
                hidden = np.tanh(x[rows] @ w1 + b1)
                error = (sigmoid(hidden @ w2 + b2[0]) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (1 - hidden ** 2)
                slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(0),
                          hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
                step += 1
                for w, g, m, s in zip(self.layers, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits((inputs - self.centre) / self.scale) / self.temperature)


def train(sample: DataFrame, vectors) -> Network | None:
    """The network fitted on a bounded sample (one small row for each document)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [x.tobytes() for x in pooled(batch.column("text"), vectors.value)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text": pa.array(inputs, pa.binary()),
                "label": batch.column("label")})

    rows = sample.mapInArrow(run, "doc_id bigint, text binary, label int").toArrow()
    if not len(rows):
        return None
    rows = in_fixed_order(rows.to_batches())
    return Network(np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in rows["text"]]),
                   rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``columns`` of ``docs`` (all by default) and each document's quality score (0 to 1).

    Term vectors come from all documents; the network is fitted on up to
    ``sample_rows`` labelled ones outside the held-out fold.  Null and empty
    texts get the score of a document without words; without any usable label
    every score is 0.5.  Repeated rows are scored alike.  A column of ``docs``
    named score is replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in columns or docs.columns if c != "score"]
    vectors = spark.sparkContext.broadcast(term_vectors(docs))  # a fixed size
    network = train(labelled_sample(docs, labels, "quality",
                                    fold(F.col("doc_id"), FOLDS) != HELD_OUT, sample_rows), vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(pooled(batch.column(-1), vectors.value)) if network \
                else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             names=[*kept, "score"])

    named = [F.col(f"`{c}`") for c in kept]
    return docs.select(*named, F.col("text").alias("_scored")).mapInArrow(
        run, docs.select(*named).schema.add("score", "double"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    scored = score_quality(corpus_table(spark, tables_dir, "documents"),
                           corpus_table(spark, tables_dir, "labels"), columns=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
        .alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
