"""Removing repeated passages by relative Lempel-Ziv parsing.

Each bucket indexes the runs of ``LENGTH`` words of its texts by where they first
occur, in the document of the smallest id.  Every text is parsed from left to right:
where the index knows the words ahead from an earlier document, the longest stretch
that goes on as there is one factor, and its words are repeated; otherwise the next
word stands for itself.  Parsing goes on with the first run of words that crosses the
factor's end, so a repeat that starts inside one factor and outlasts it is found too.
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
GRAM = 4


def _words_as_symbols(flat: np.ndarray, at: np.ndarray) -> tuple:
    """Each word is a symbol; the hash of ``GRAM`` words from it on is its gram."""
    w = arrays.find_words(flat, at, arrays.NOT_SPACE)
    return w.first, w.starts, w.ends, arrays.rolling(w.hashes, GRAM)


def _factor_sizes(w: arrays.Words, here: np.ndarray, end: np.ndarray, there: np.ndarray,
                  there_end: np.ndarray) -> np.ndarray:
    """Number of words from ``here`` on that equal those from ``there`` on; the first
    ``LENGTH`` are known to."""
    room = np.minimum(end - here, there_end - there) - LENGTH
    ahead = LENGTH + np.arange(max(room.max(initial=0), 0))
    top = len(w.hashes) - 1
    same = w.hashes[np.minimum(here[:, None] + ahead, top)] \
        == w.hashes[np.minimum(there[:, None] + ahead, top)]
    same &= ahead - LENGTH < room[:, None]
    return LENGTH + np.logical_and.accumulate(same, axis=1).sum(axis=1)


def _factors_in_bucket(p: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of at least ``LENGTH`` words that occur in a document of a smaller id."""
    w = arrays.find_words(p.text, np.append(0, np.cumsum(p.size)), arrays.NOT_SPACE)
    runs = arrays.rolling(w.hashes, LENGTH)
    begin, end = w.first[:-1], w.first[1:]
    # The index: the hash of each run of words, and where the smallest document has it.
    place = arrays.ranges(begin, p.count)
    piece = np.repeat(np.arange(len(p.doc)), p.count)
    order = np.lexsort((p.doc[piece], runs[place]))
    known = runs[place[order]]
    new = np.flatnonzero(np.diff(known, prepend=~known[:1]))
    known, origin, source = known[new], place[order[new]], piece[order[new]]
    # All pieces are parsed side by side; each is at its own word.
    at, stop = begin.copy(), begin + p.count
    live, factors = np.arange(len(p.doc)), []
    while len(live):
        entry = np.searchsorted(known, runs[at[live]])
        earlier = p.doc[source[entry]] < p.doc[live]
        rows, entry = live[earlier], entry[earlier]
        size = _factor_sizes(w, at[rows], end[rows], origin[entry], end[source[entry]])
        factors.append((rows, at[rows], size))
        at[live] += 1
        at[rows] += size - LENGTH
        live = live[at[live] < stop[live]]
    rows, start, size = (np.concatenate(x) for x in zip(*factors))
    start = start - begin[rows] + (p.anchor - p.lead)[rows]      # as a place in the document
    return rows, start, start + size


def remove_repeated_passages(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with each text's repeated passages taken out.

    Words stand between ASCII white space.  A word goes if a run of ``LENGTH``
    words around it, within its text, also starts in a document with a smaller
    doc_id; repeats are judged on the texts as given.  Adds kept (the remaining
    words, joined by one space), n_words and n_removed.

    A null text has no words.  A null doc_id counts as larger than all others,
    and rows with the same doc_id do not remove each other's words.  Columns of
    ``docs`` with a name given above are replaced.
    """
    added = ("kept", "n_words", "n_removed")
    kept = [c for c in columns or docs.columns if c not in added]
    named = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)]
    given = with_version(docs.select("doc_id", "text", *named))
    spans = repeated_spans(given, LENGTH, GRAM, _words_as_symbols, _factors_in_bucket)
    joined = with_spans(given, spans, "phrases") \
        .select(*[f"_{i}" for i in range(len(kept))], "text", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch.column(-2)):
                part = batch.slice(a, b - a)
                flat, at = arrays.texts(part.column(-2))
                w = arrays.find_words(flat, at, arrays.NOT_SPACE)
                rows, start, stop = span_arrays(part.column(-1))
                gone = arrays.covered(len(w.hashes), w.first[rows] + start, w.first[rows] + stop)
                upto = np.append(0, np.cumsum(gone))
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-2],
                    arrays.kept_words(flat, w, gone),
                    *(pa.array(np.diff(x), pa.int64()) for x in (w.first, upto[w.first]))],
                    names=[*kept, *added])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("kept", "string") \
        .add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cut, schema)


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are taken out."""
    found = remove_repeated_passages(corpus_table(spark, tables_dir, "documents"),
                                     columns=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
