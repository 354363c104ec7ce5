"""Finding benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of the hashes of every ``GRAM`` words in
a row, the smallest in each sliding window.  A shared run of ``WINDOW`` words
always has a fingerprint in common.  Where a document's fingerprint meets one of
the benchmark, the match is extended word by word to its full length.

The benchmark is taken in blocks of bounded size.  Each block is sent to all
tasks and compared with every document in one pass, so documents are not
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerstar.llm import arrays
from ledgerstar.llm.tables import corpus_table, text_bytes

WINDOW = 13
GRAM = 8
BLOCK_BYTES = 8 << 20
#: A document is contaminated when at least one word in so many is hit.
ONE_IN = 20

PAIRS_AT_ONCE = 1 << 20

_UNNAMED = -1 << 63     # stands for the id of an item that has none


@dataclass
class _Prints:
    """Places of one benchmark block, sorted by the hash of the words that start there."""

    hashes: np.ndarray
    places: np.ndarray


@dataclass
class Block:
    """Benchmark items ready for matching: word hashes end to end, and fingerprints."""

    items: np.ndarray       # item ids
    words: np.ndarray       # word hashes of all items
    first: np.ndarray       # each item's first word, and the end
    grams: _Prints          # selected fingerprints of items with at least one full window
    short: dict[int, _Prints]  # whole items of fewer words, by length


def _select(words: np.ndarray, allowed: np.ndarray, gram: int, span: int) -> np.ndarray:
    """Places whose gram is the smallest in some window of ``span`` grams; equal hashes all count."""
    grams = arrays.rolling(words, gram)
    if len(grams) < span:
        return np.zeros(0, np.int64)
    least = arrays.sliding_min(grams, span)
    least[~allowed[:len(least)]] = 0  # such windows would cross into the next text
    chosen = np.zeros(len(grams), bool)
    for k in range(span):
        chosen[k:k + len(least)] |= grams[k:k + len(least)] == least
    return np.flatnonzero(chosen)


def _sorted(hashes: np.ndarray, places: np.ndarray) -> _Prints:
    order = np.argsort(hashes, kind="stable")
    return _Prints(hashes[order], places[order])


def make_block(rows: list, window: int = WINDOW, gram: int = GRAM) -> Block:
    """Prepare benchmark rows (item_id, text) for matching; items without words match nothing."""
    flat, at = arrays.texts(pa.array([r[1] for r in rows], pa.string()), lower=True)
    w = arrays.find_words(flat, at, arrays.ALPHANUMERIC)
    counts = w.counts()
    chosen = _select(w.hashes, arrays.window_starts(w.first, window), gram, window - gram + 1)
    short = {}
    for size in {int(c) for c in counts if 0 < c < window}:
        places = w.first[:-1][counts == size]
        short[size] = _sorted(arrays.rolling(w.hashes, size)[places], places)
    return Block(np.array([_UNNAMED if r[0] is None else r[0] for r in rows], np.int64), w.hashes, w.first,
                 _sorted(arrays.rolling(w.hashes, gram)[chosen], chosen), short)


def _meet(prints: _Prints, hashes: np.ndarray, places: np.ndarray) \
        -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a document place and a benchmark place with equal hashes, some at a time."""
    low = np.searchsorted(prints.hashes, hashes, side="left")
    found = low < len(prints.hashes)
    found[found] = prints.hashes[low[found]] == hashes[found]
    low, places = low[found], places[found]
    sizes = np.searchsorted(prints.hashes, hashes[found], side="right") - low
    group = np.cumsum(sizes) // PAIRS_AT_ONCE
    for part in np.split(np.arange(len(low)), np.flatnonzero(np.diff(group)) + 1):
        if len(part):
            yield (np.repeat(places[part], sizes[part]),
                   prints.places[arrays.ranges(low[part], sizes[part])])


def match(words: np.ndarray, first: np.ndarray, block: Block, window: int = WINDOW,
          gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal shared runs: start and end among the documents' words, and the item's index.

    A run has at least ``window`` words, or is a whole shorter item.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    if len(block.grams.hashes) and len(words) >= window:
        chosen = _select(words, arrays.window_starts(first, window), gram, window - gram + 1)
        for here, there in _meet(block.grams, arrays.rolling(words, gram)[chosen], chosen):
            found.append(_extend(words, first, here, there, block, window))
    for size, prints in block.short.items():
        grams = arrays.rolling(words, size)
        places = np.flatnonzero(arrays.window_starts(first, size)[:len(grams)])
        for here, there in _meet(prints, grams[places], places):
            found.append((here, here + size, np.searchsorted(block.first, there, "right") - 1))
    starts, ends, items = map(np.concatenate, zip(*found))
    return starts, ends, items


def _extend(words: np.ndarray, first: np.ndarray, here: np.ndarray, there: np.ndarray,
            block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow single-word matches in both directions; keep runs of at least ``window`` words."""
    text = np.searchsorted(first, here, side="right") - 1
    item = np.searchsorted(block.first, there, side="right") - 1

    def reach(step: int, room: np.ndarray) -> np.ndarray:
        size = np.zeros(len(here), np.int64)
        active = np.flatnonzero(room > 0)
        offset = 0
        while len(active):
            offset += 1
            same = words[here[active] + step * offset] == block.words[there[active] + step * offset]
            active = active[same]
            size[active] = offset
            active = active[room[active] > offset]
        return size

    left = reach(-1, np.minimum(here - first[text], there - block.first[item]))
    right = reach(1, np.minimum(first[text + 1] - here, block.first[item + 1] - there) - 1)
    keep = (words[here] == block.words[there]) & (left + right + 1 >= window)
    return (here - left)[keep], (here + right + 1)[keep], item[keep]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """The benchmark's rows in groups of about ``block_bytes`` of text."""
    items = benchmark.select("item_id", "text").distinct()
    n = 1 + text_bytes(items) // block_bytes
    for k in range(n):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) \
            .orderBy("item_id", "text").collect()


def find_contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = ONE_IN,
                       columns: list[str] | None = None,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the benchmark passages they hold: ``columns`` of ``docs`` (all by default) and

    n_words, n_hit (words inside a passage of ``WINDOW`` words in a row that an
    item has too, or inside a whole shorter item), items (sorted array of
    item_id) and contaminated (n_hit is positive and at least one word in
    ``one_in`` is hit).  Words are runs of letters and digits, A-Z in lower case.

    Null and empty texts have no words and are clean; items without words match
    nothing, and those without an id count in n_hit but are not listed.  Repeated documents are judged each for
    themselves.  Columns of ``docs`` with a name given above are replaced.
    """
    spark = docs.sparkSession
    names = ["n_words", "n_hit", "items", "contaminated"]
    kept = [c for c in columns or docs.columns if c not in names]
    given = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_scanned"))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    schema = schema.add("n_words", "long").add("n_hit", "long").add("items", ArrayType(LongType()))
    blocks = []
    for rows in _blocks(benchmark, block_bytes):
        if rows:
            blocks.append(spark.sparkContext.broadcast(make_block(rows)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in arrays.slices(batch.column(-1)):
                part = batch.slice(a, b - a)
                w = arrays.find_words(*arrays.texts(part.column(-1), lower=True),
                                      arrays.ALPHANUMERIC)
                found = [(match(w.hashes, w.first, x.value), x.value) for x in blocks]
                hit = np.zeros(len(w.hashes), bool)
                pairs = set()
                for (starts, ends, items), block in found:
                    hit |= arrays.covered(len(hit), starts, ends)
                    texts = np.searchsorted(w.first, starts, side="right") - 1
                    pairs.update(zip(texts.tolist(), block.items[items].tolist()))
                lists = [[] for _ in range(len(part))]
                for text, item in sorted(pairs):
                    if item != _UNNAMED:
                        lists[text].append(item)
                upto = np.concatenate([[0], np.cumsum(hit)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(w.counts(), pa.int64()),
                     pa.array(np.diff(upto[w.first]), pa.int64()),
                     pa.array(lists, pa.list_(pa.int64()))],
                    names=[*kept, "n_words", "n_hit", "items"])

    return given.mapInArrow(scan, schema).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that is too much."""
    found = find_contamination(corpus_table(spark, tables_dir, "documents"),
                               corpus_table(spark, tables_dir, "benchmark"), columns=["doc_id"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint")
                        .alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated")
