"""Removing repeated text: every byte that a repeated 50-byte string covers.

Suffixes are sorted blockwise.  The sample that decides long ties is a cover
chosen by content: each 50-byte string meets it at its anchor, and equal strings
meet it at the same distance.  In one bucket at a time, the suffixes and the
reversed prefixes at the cover places are sorted once.  A string that starts k
bytes before its anchor is then known by two ranks: that of the k bytes before
the anchor and that of the 50 - k bytes from it.  No string is compared byte by
byte again, and memory is bounded by the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.pieces import Pieces, repeated_spans, span_arrays, with_spans, with_version
from ledgerstar.llm.tables import corpus_table

LENGTH = 50
GRAM = 12
_BEFORE = LENGTH - GRAM


def _hashed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of grams, given their first eight and last four bytes as numbers."""
    return arrays.mix(low * np.uint64(0x9E3779B97F4A7C15)
                      ^ high * np.uint64(0xD6E8FEB86659FD93))


def _grams(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``GRAM`` bytes from every place on, as two numbers."""
    n = max(0, len(flat) - GRAM + 1)
    flat = np.ascontiguousarray(flat) if n else np.zeros(GRAM, np.uint8)
    return np.ndarray((n,), "<u8", flat, strides=(1,)), np.ndarray((n,), "<u4", flat, 8, (1,))


def _bytes_as_symbols(flat: np.ndarray, at: np.ndarray) -> tuple:
    """Each byte is a symbol; the hash of the ``GRAM`` bytes from it on is its gram."""
    return at, None, None, _hashed(*_grams(flat))


def _anchor_grams(p: Pieces) -> np.ndarray:
    low, high = _grams(p.text)
    at = np.cumsum(p.size) - p.size + p.lead
    return _hashed(low[at], high[at])


def _sorted_contexts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings (one a row), and how many bytes each shares with the one before."""
    keys = rows.view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    ordered = rows[order]
    differ = ordered[1:] != ordered[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return order, np.append(0, shared)


def _repeats_in_bucket(p: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the pieces whose strings also start in a document of a smaller id."""
    start = np.cumsum(p.size) - p.size
    text = np.concatenate([np.zeros(_BEFORE + 2, np.uint8), p.text, np.zeros(LENGTH + 6, np.uint8)])
    centre = start + p.lead + _BEFORE + 2
    after = text[centre[:, None] + np.arange(LENGTH + 6)]
    before = text[centre[:, None] - 1 - np.arange(_BEFORE + 2)]
    # Bytes outside a string's own piece lie beyond every depth asked for below.
    ranks = []
    for context in (after, before):
        order, shared = _sorted_contexts(np.ascontiguousarray(context))
        ranks.append((order, shared))
    repeated = np.zeros((len(p.doc), _BEFORE + 3), bool)
    for k in range(_BEFORE + 1):
        rows = np.flatnonzero((p.lead >= k) & (p.lead - k < p.count))
        if len(rows) < 2:
            continue
        classes = []
        for (order, shared), depth in zip(ranks, (LENGTH - k, k)):
            group = np.empty(len(order), np.int64)
            group[order] = np.cumsum(shared < depth)
            classes.append(group[rows])
        strings = classes[0] << 32 | classes[1]
        by = np.argsort(strings, kind="stable")
        at = np.flatnonzero(np.diff(strings[by], prepend=-1))
        least = np.minimum.reduceat(p.doc[rows[by]], at)
        found = p.doc[rows[by]] > np.repeat(least, np.diff(at, append=len(by)))
        repeated[rows[by[found]], _BEFORE - k + 1] = True
    edges = np.diff(repeated.astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1]
    base = p.anchor[rows] - _BEFORE
    return rows, base + first, base + last - 1 + LENGTH


def remove_repeated_text(docs: DataFrame, columns: list[str] | None = None,
                         whole_characters: bool = False) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with each text's repeated bytes taken out.

    A byte goes if a string of ``LENGTH`` bytes around it, within its text, also
    starts in a document with a smaller doc_id; repeats are judged on the texts
    as given.  Adds kept (binary: the remaining bytes), n_bytes, n_removed and
    n_spans (maximal removed runs).  With ``whole_characters``, a character of
    which a part is removed goes as a whole, so that kept is valid UTF-8.

    A null text is empty.  A null doc_id counts as larger than all others, and
    rows with the same doc_id do not remove each other's text.  Columns of
    ``docs`` with a name given above are replaced.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    kept = [c for c in columns or docs.columns if c not in added]
    named = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)]
    given = with_version(docs.select("doc_id", "text", *named))
    spans = repeated_spans(given, LENGTH, GRAM, _bytes_as_symbols,
                           _repeats_in_bucket, _anchor_grams)
    joined = with_spans(given, spans, "suffixes") \
        .select(*[f"_{i}" for i in range(len(kept))], "text", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch.column(-2)):
                part = batch.slice(a, b - a)
                flat, at = arrays.texts(part.column(-2))
                rows, start, stop = span_arrays(part.column(-1))
                gone = arrays.covered(len(flat), at[rows] + start, at[rows] + stop)
                if whole_characters and len(flat):
                    begin = np.flatnonzero(flat & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, begin),
                                     np.diff(begin, append=len(flat)))
                # a run ends where its text does
                first = gone & ~np.append(False, gone[:-1])
                border = at[:-1][at[:-1] < len(flat)]
                first[border] = gone[border]
                upto = np.append(0, np.cumsum(gone))
                runs = np.append(0, np.cumsum(first))
                rest = flat[~gone].tobytes()
                left = at - upto[at]
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-2],
                    pa.array([rest[i:j] for i, j in zip(left[:-1], left[1:])], pa.binary()),
                    *(pa.array(np.diff(x), pa.int64()) for x in (at, upto[at], runs[at]))],
                    names=[*kept, *added])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("kept", "binary") \
        .add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once text of earlier documents is taken out."""
    found = remove_repeated_text(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
