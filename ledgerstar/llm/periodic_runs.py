"""Finding stretches of text that repeat themselves, by recompression.

The words of many texts are compressed into one grammar: equal neighbours become a
block, then pairs of neighbours become one symbol, in turns until one is left.  What
a symbol is depends on what it stands for alone, so equal stretches of text end up
under equal symbols.  How far the texts at two places agree is then found by climbing
from both places while the symbols are equal, and down again where they differ.

A stretch that holds a period of q words four times or more covers four multiples of
q in a row.  Only places where the words at four such grid points agree are looked
into, and the grammar says how far the repetition reaches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.llm import arrays

TIMES = 4               # a run holds its period so often at least
SHORTEST = 6            # words of a run, at least
_SLICE = 1 << 20
_ASKED = 1 << 18        # grid points looked into at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ADDED = ("runs", "collapsed")
_FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


@dataclass
class Level:
    """Symbols, and how the next level joins them: as blocks of equals, or in pairs."""

    symbols: np.ndarray
    blocks: bool
    second: np.ndarray      # whether a symbol may only be the second of a pair
    parent: np.ndarray      # the symbol of the next level that holds each one
    first: np.ndarray       # the first symbol of each parent, plus the end

    def rest(self, at: np.ndarray, step: int) -> np.ndarray:
        """Symbols from ``at`` to the end of its block (its start, for a negative step)."""
        parent = self.parent[at]
        return self.first[parent + 1] - at if step > 0 else at - self.first[parent] + 1


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``symbols``, whose first and last occur nowhere else."""
    levels, blocks = [], True
    while len(symbols) > 1:
        salt = arrays.mix(np.array([len(levels) + 1], np.uint64) * _BASE)
        second = (arrays.mix(symbols ^ salt) & np.uint64(1)).astype(bool)
        starts = np.ones(len(symbols), bool)
        starts[1:] = symbols[1:] != symbols[:-1] if blocks else ~(second[1:] & ~second[:-1])
        first = np.append(np.flatnonzero(starts), len(symbols))
        size = np.diff(first)
        levels.append(Level(symbols, blocks, second, np.cumsum(starts) - 1, first))
        symbols, joined = symbols[first[:-1]], size > 1
        other = size[joined].astype(np.uint64) if blocks else levels[-1].symbols[first[:-1][joined] + 1]
        symbols[joined] = arrays.mix(arrays.mix(symbols[joined] + salt) * _BASE + other)
        blocks = not blocks
    return levels


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from the places x and y on (x != y), to the right or, for step -1, left."""
    begun, row, stopped = x, np.arange(len(x)), []
    for level in levels:
        same = level.symbols[x] == level.symbols[y]
        if level.blocks:
            here, there = level.rest(x, step), level.rest(y, step)
            ahead, same_end = np.minimum(here, there) * same, same & (here == there)
        else:  # past a symbol that would hide from the next level where its pair begins
            ahead, same_end = same & (level.second[x] == (step > 0)), same
        x, y = x + step * ahead, y + step * ahead
        stopped.append((row[~same_end], x[~same_end], y[~same_end]))
        row, x, y = row[same_end], level.parent[x[same_end]], level.parent[y[same_end]]
    for level, (rows, left, right) in zip(reversed(levels), reversed(stopped)):
        x, y = (level.first[p] if step > 0 else level.first[p + 1] - 1 for p in (x, y))
        ahead = (level.symbols[x] == level.symbols[y]).astype(np.int64)
        if level.blocks:
            ahead *= np.minimum(level.rest(x, step), level.rest(y, step))
        row = np.append(row, rows)
        x, y = np.append(x + step * ahead, left), np.append(y + step * ahead, right)
    out = np.empty(len(begun), np.int64)
    out[row] = x
    return (out - begun) * step


def _grid_points(symbols: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where ``TIMES`` grid points agree, some at a time.

    ``reach`` has for each period how many of the symbols lie in texts long enough.
    """
    places, periods, held = [], [], 0
    for q in range(1, len(reach)):
        grid = symbols[:reach[q]:q]
        same = grid[1:] == grid[:-1]
        n = len(same) - TIMES + 2
        if n <= 0:
            continue
        found = same[:n].copy()
        for k in range(1, TIMES - 1):
            found &= same[k:n + k]
        at = np.flatnonzero(found) * q
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
            held += len(at)
        if held >= _ASKED:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """text, start, length and period of every run, in this order; ``first`` has each text's first word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")      # long periods need the long texts only
    counts = counts[order]
    # A symbol of its own stands before each text and after the last one.
    begin = np.cumsum(counts + 1) - counts
    symbols = np.empty(int(counts.sum()) + len(counts) + 1, np.uint64)
    fences = np.append(begin - 1, len(symbols) - 1)
    symbols[fences] = arrays.mix(np.arange(len(fences), dtype=np.uint64) ^ _BASE)
    symbols[arrays.ranges(begin, counts)] = words[arrays.ranges(first[:-1][order], counts)]
    longest = int(counts.max(initial=0)) // TIMES
    need = np.maximum(SHORTEST, TIMES * np.arange(longest + 1))
    texts = np.searchsorted(-counts, -need, side="right")   # as many are long enough
    reach = np.append(begin - 1, len(symbols))[texts]
    levels, runs = None, np.zeros((0, 3), np.int64)
    for at, period in _grid_points(symbols, reach):
        levels = levels or compress(symbols)
        right = agreement(levels, at, at + period, 1)
        left = agreement(levels, at - 1, at + period - 1, -1)
        found = np.stack([at - left, left + right + period, period], axis=1)
        found = found[found[:, 1] >= np.maximum(SHORTEST, TIMES * period)]
        runs = np.concatenate([runs, found])
        # The same stretch is found at several points, and with multiples of its period.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]
    text = np.searchsorted(begin, runs[:, 0], side="right") - 1
    runs[:, 0] -= begin[text]
    runs = np.column_stack([order[text], runs])
    return runs[np.lexsort(runs.T[::-1])]


def collapse_runs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all but text by default), the runs of each text and what it is without them.

    Words stand between ASCII white space.  A run is a stretch of at least
    ``SHORTEST`` words that holds its smallest period ``TIMES`` times or more and goes
    on as far as it can.  Adds runs (start, length and period in words, by start and
    period) and collapsed: the words joined by one space, without those that a run
    holds after its first period.

    A text that is null or has no words has no runs and collapses to an empty one.
    Repeated rows are treated alike.  Columns of ``docs`` with a name given above are
    replaced.
    """
    kept = [c for c in columns or docs.columns if c not in (*_ADDED, "text")]
    given = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch.column(-1), _SLICE):
                part = batch.slice(a, b - a)
                flat, at = arrays.texts(part.column(-1))
                w = arrays.find_words(flat, at, arrays.NOT_SPACE)
                text, start, length, period = find_runs(w.hashes, w.first).T
                gone = arrays.covered(len(w.hashes), w.first[text] + start + period,
                                      w.first[text] + start + length)
                ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-1],
                    pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                        [pa.array(x) for x in (start, length, period)], ["start", "length", "period"])),
                    arrays.kept_words(flat, w, gone)], names=schema.names)

    schema = T.StructType(given.drop("text").schema.fields + T.StructType.fromDDL(_FOUND).fields)
    return given.mapInArrow(run, schema).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], *_ADDED)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the rest.

    ``docs`` has doc_id and text.  Of several longest runs the first counts, then that
    of the smallest period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = collapse_runs(docs, ["doc_id"]).withColumn("_most", most)
    return longest.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_most.start")).alias("start"),
        F.col("_most.length").alias("length"), (-F.col("_most.period")).alias("period"),
        F.expr("_most.length * 1000 div -_most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
