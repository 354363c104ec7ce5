"""How probable a text is: a lattice over its words' segmentations.

The model draws a text word by word.  A word known from the learning texts may come
as a whole, by its frequency; any word may be spelled with the pieces of an existing
subword vocabulary.  A piece weighs as much as the share it has in the vocabulary's
own segmentations of the known words.  All segmentations of a word count: the forward
recursion runs through its lattice of pieces in log space.  No segmentation crosses
white space, so a text's probability is the product of its words', and each distinct
word of the corpus is worked out once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.bags import Found, asked_keys, collect_bags, summed
from ledgerstar.llm.labelled import fold
from ledgerstar.llm.tables import corpus_table, saved

VOCABULARY = "piece_bpe_32k.model"      # below the folder that TOKENIZER_DIR names
FOLDS, HELD_OUT = 7, 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS = 1 << 14                        # spelled at once
_ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    """The text that piece ``i`` stands for; empty for control pieces."""
    if model.is_control(i) or model.is_unknown(i):
        return b""
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


@dataclass
class Pieces:
    """Hashes of all beginnings of pieces by length, and the log weights of whole pieces."""

    hashes: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes], counts: np.ndarray) -> Pieces:
        """Weights add up to one; a piece that never occurred counts as half an occurrence."""
        weight: dict[bytes, float] = {}
        for text, count in zip(texts, (counts + 0.5) / (counts + 0.5).sum()):
            weight[text] = weight.get(text, 0) + count
        weight.pop(b"", None)
        found: list[dict[int, float]] = [{} for _ in range(max(map(len, weight)))]
        for text, w in weight.items():
            h = 0
            for n, byte in enumerate(text):
                h = (h * int(_FACTOR) + byte + 1) & 0xFFFFFFFFFFFFFFFF
                found[n].setdefault(h, -math.inf)
            found[-1 + len(text)][h] = math.log(w)
        tables = [sorted(x.items()) for x in found]
        return cls([np.array([h for h, _ in x], np.uint64) for x in tables],
                   [np.array([w for _, w in x]) for x in tables])

    def arcs(self, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and log weight of each piece that occurs; ``ends`` bounds it at each place."""
        at, h = np.arange(len(flat)), np.zeros(len(flat), np.uint64)
        out = []
        for n, (hashes, weights) in enumerate(zip(self.hashes, self.weights), start=1):
            inside = at + n <= ends[at]
            at, h = at[inside], h[inside] * _FACTOR + flat[at[inside] + n - 1] + np.uint64(1)
            found = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            known = hashes[found] == h
            at, h, found = at[known], h[known], found[known]
            whole = weights[found] > -math.inf
            out.append((at[whole], np.full(int(whole.sum()), n), weights[found[whole]]))
        return tuple(np.concatenate(x) for x in zip(*out))


def spelled(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Natural logarithm of each word's weight, summed over all its segmentations.

    A word begins with a space, which its first piece carries.
    """
    flat, at = arrays.texts(pa.compute.binary_join_element_wise(
        pa.scalar(b"", pa.large_binary()), words.cast(pa.large_binary()),
        pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()))
    word = np.repeat(np.arange(len(words)), np.diff(at))
    start, size, weight = pieces.arcs(flat, at[1:][word])
    # A word of n bytes has n + 1 nodes; arcs are taken by the distance of their end.
    left = start + word[start]
    right = left + size
    depth = start + size - at[word[start]]
    order = np.lexsort((right, depth))
    left, right, weight, depth = left[order], right[order], weight[order], depth[order]
    reach = np.full(len(flat) + len(words), -math.inf)
    reach[at[:-1] + np.arange(len(words))] = 0
    steps = np.append(np.flatnonzero(np.diff(depth, prepend=0)), len(depth))
    for a, b in zip(steps[:-1], steps[1:]):
        value = reach[left[a:b]] + weight[a:b]
        first = np.flatnonzero(np.diff(right[a:b], prepend=-1))
        most = np.maximum.reduceat(value, first)
        share = np.exp(value - np.repeat(most, np.diff(first, append=b - a)))
        reach[right[a + first]] = most + np.log(np.add.reduceat(share, first))
    return reach[at[1:] + np.arange(len(words))]


def _words(rows: pa.RecordBatch) -> Found:
    flat, at = arrays.texts(rows.column("text"), lower=True)
    w = arrays.find_words(flat, at, arrays.NOT_SPACE)
    keys, first, place = np.unique(w.hashes, return_index=True, return_inverse=True)
    row, which = w.text_of(), place
    both, times = np.unique(row * max(1, len(keys)) + which, return_counts=True)
    row, which = np.divmod(both, max(1, len(keys)))
    learn = rows.column("learn_only").to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, which, times * learn[row])
    sizes = (w.ends - w.starts)[first]
    names = pa.Array.from_buffers(pa.binary(), len(keys), [
        None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)),
        pa.py_buffer(arrays.gather(flat, w.starts[first], sizes))])
    return Found(keys, counts, row, which, times, names, {"n_tokens": pa.array(w.counts() + 1)})


def piece_counts(words: DataFrame, path: str) -> np.ndarray:
    """How often each piece occurs in the vocabulary's own segmentations of ``words``."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    proto, size = model.serialized_model_proto(), model.get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=proto)
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids = own.encode([x.as_py().decode(errors="replace") for x in batch.column(0)],
                             num_threads=1)
            total += np.bincount(np.fromiter((i for x in ids for i in x), np.int64), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(some), "n": pa.array(total[some])})

    out = np.zeros(size)
    for row in words.select("name").mapInArrow(count, "piece bigint, n bigint") \
            .groupBy("piece").agg(F.sum("n").alias("n")).collect():  # as many as the vocabulary has
        out[row.piece] = row.n
    return out


def score_texts(docs: DataFrame, learn: Column, vocabulary: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all but text by default) and how probable each text is.

    The model learns word counts from the rows for which ``learn`` holds (null: it
    does not).  ``vocabulary`` is the path of a sentencepiece model.  Words stand
    between ASCII white space, A-Z in lower case; the text's end is one more token.

    Adds n_tokens, n_known (tokens that the learning rows hold), train_tokens (how
    many those have), score (log10 of the text's probability) and base_score, the
    same from single words' counts alone, each raised by one.

    A null text is empty: it has its end only.  Without learning rows every word is
    spelled.  Repeated rows and ids are scored one by one.  Columns of ``docs`` with
    a name given above are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    kept = [c for c in columns or docs.columns if c not in (*_ADDED, "text")]
    given = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], "text",
                        F.coalesce(learn, F.lit(False)).alias("learn_only"))
    bags = collect_bags(given, _words, "n_tokens bigint", "word-bags")
    words = saved(asked_keys(bags, named=True).groupBy("key", "name")
                  .agg(F.sum("count").alias("count")), "corpus-words")
    seen = F.col("count") > 0
    n, types, once, twice = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(seen),
        F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    ends = given.filter("learn_only").count()
    total, distinct = n + ends, types + (ends > 0)

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = Pieces.of([piece_bytes(model, i) for i in range(model.get_piece_size())],
                       piece_counts(words.filter(seen), path))
    end = (ends + 1) / (total + 2)
    # What is taken off each known word's count goes to spelled words.
    less = (once + 1) / (once + 2 * twice + 2)
    spell = less * types / n if n else 1.0

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), _WORDS):
                rows = batch.slice(a, _WORDS)
                count = rows.column("count").to_numpy()
                whole = np.maximum(count - less, 0) / max(n, 1)
                with np.errstate(divide="ignore"):
                    log = np.logaddexp(np.log(whole), math.log(spell)
                                       + spelled(rows.column("name"), pieces))
                yield pa.RecordBatch.from_pydict({
                    "key": rows.column("key"), "known": pa.array((count > 0).astype(np.int64)),
                    "base": pa.array(np.log10(count + 1)),
                    "log": pa.array((log + math.log1p(-end)) / math.log(10))})

    worth = words.mapInArrow(weigh, "key bigint, known bigint, base double, log double")
    return summed(bags, worth).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], "n_tokens",
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(ends + 1)
         - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("log") + math.log10(end)).alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model learned from six sevenths of the documents."""
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select("doc_id", "held_out", *_ADDED)
