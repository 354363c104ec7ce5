"""Near-duplicate documents: a Jaccard join on word shingles with signature trees.

1. Every document's distinct shingles give MinHash keys.  Documents that share a
   key, and whose sketches do not rule it out, are put into one family.  A link
   of exactly the least similarity is missed with a chance below ``MISSED``.
2. In each family, documents are compared exactly.  A signature tree holds the
   OR-combined shingle bitmaps and the size ranges of ever larger groups of
   documents; a traversal of the tree against itself drops all pairs of groups
   whose largest possible overlap is too small.

Documents with equal shingle sets are compared once.  Only links that connect
something new are looked for, so a large family of copies needs few comparisons.
A family above ``TILE`` documents is split; some of its documents are given to
all parts, and what stays apart is compared in a second pass with the documents
that share a key with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.components import connected_components, spanning_links
from ledgerstar.llm.pieces import doc_key
from ledgerstar.llm.tables import corpus_table, saved

SHINGLE = 5
PERCENT = 75            # least similarity of a link
MISSED = 1e-6
ROWS = 3                # MinHash values in a key
KEYS = math.ceil(math.log(MISSED) / math.log(1 - (PERCENT / 100) ** ROWS))
SKETCH = 64             # MinHash values in a sketch, four bits each
MIN_SHARED = 0.42       # of a sketch's values, for a pair that may be linked
TILE = 4096
SHARED_BY_TILES = 32
LEAF = 16
BITS = 2048
_SLICE = 2 << 20
_HASH_BITS = np.uint64(48)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin (and the end).

    A text of fewer than ``SHINGLE`` words, but not none, has itself as its shingle.
    """
    w = arrays.find_words(*arrays.texts(column, lower=True), arrays.NOT_SPACE)
    grams, counts = arrays.rolling(w.hashes, SHINGLE), w.counts()
    whole = np.flatnonzero(arrays.window_starts(w.first, SHINGLE)[:len(grams)])
    text = w.text_of()
    hashes, owners = [grams[whole]], [text[whole]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        hashes.append(arrays.mix(arrays.rolling(w.hashes, size)[w.first[short]] + np.uint64(size)))
        owners.append(short)
    keys = np.concatenate(owners).astype(np.uint64) << _HASH_BITS \
        | np.concatenate(hashes) >> (np.uint64(64) - _HASH_BITS)
    keys = np.sort(keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << _HASH_BITS)
    return keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), first


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    for a, b in arrays.slices(column, _SLICE):
        yield from ((x, min(b, x + (1 << 15))) for x in range(a, b, 1 << 15))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc, version, n (shingles), a hash of the set, MinHash keys and a sketch of each text."""
    draw = np.random.default_rng(17).integers(1 << 63, size=(2, KEYS * ROWS), dtype=np.uint64)
    factors, offsets = draw[0] * np.uint64(2) + np.uint64(1), draw[1]
    for batch in batches:
        for a, b in _slices(batch.column(2)):
            part = batch.slice(a, b - a)
            shingles, first = shingle_sets(part.column(2))
            full = np.flatnonzero(np.diff(first))
            part, at = part.take(pa.array(full)), first[:-1][full]
            sums = [np.add.reduceat(arrays.mix(shingles + np.uint64(k)), at) if len(at) else at
                    for k in (1, 1 << 50)]
            least = np.empty((len(at), KEYS * ROWS), np.uint64)
            spread = arrays.mix(shingles)
            for k in range(KEYS * ROWS if len(at) else 0):
                least[:, k] = np.minimum.reduceat((spread ^ offsets[k]) * factors[k], at)
            keys = least[:, ::ROWS].copy()
            for k in range(1, ROWS):
                keys = arrays.mix(keys) ^ least[:, k::ROWS]
            four = (arrays.mix(least[:, :SKETCH]) >> np.uint64(60)).astype(np.uint8)
            sketch = four[:, ::2] << 4 | four[:, 1::2]
            yield pa.RecordBatch.from_pydict({
                "doc": part.column(0), "version": part.column(1),
                "n": pa.array(np.diff(first)[full], pa.int64()),
                "same": pa.array([x.tobytes() for x in np.stack(sums, 1).reshape(-1, 2)],
                                 pa.binary()),
                "keys": pa.array(list(arrays.mix(keys).view(np.int64)), pa.list_(pa.int64())),
                "sketch": pa.array([x.tobytes() for x in sketch], pa.binary())})


def _families(keyed: pa.Table) -> np.ndarray:
    """Pairs of documents that may be similar, connecting all such in one group of keys."""
    key, node = keyed["key"].to_numpy(), keyed["node"].to_numpy()
    order = np.lexsort((node, key))
    at = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    size = np.diff(at, append=len(order))
    many = np.repeat(size > 1, size)
    order = order[many]
    size = size[size > 1]
    packed = np.frombuffer(b"".join(keyed["sketch"].take(pa.array(order)).to_pylist()), np.uint8) \
        .reshape(len(order), SKETCH // 2)
    sketch = np.concatenate([packed >> 4, packed & 15], 1)
    node, at = node[order], np.cumsum(size) - size
    two = at[size == 2]
    alike = (sketch[two] == sketch[two + 1]).mean(1) >= MIN_SHARED
    pairs = [np.stack([node[two], node[two + 1]], 1)[alike]]
    for a, n in zip(at[size > 2], size[size > 2]):
        group = sketch[a:a + n]
        found = spanning_links(n, lambda i, rest: (group[rest] == group[i]).mean(1) >= MIN_SHARED)
        pairs.append(node[a + found])
    return np.concatenate(pairs)


class SignatureTree:
    """Bitmaps and size ranges of sets, for leaves of ``LEAF`` sets and pairs of nodes above."""

    def __init__(self, sets: np.ndarray, first: np.ndarray):
        self.size = np.diff(first)
        n = len(self.size)
        # Sets with equal least elements are likely alike and share a leaf.
        self.order = np.lexsort((self.size, np.minimum.reduceat(sets, first[:-1])))
        bits = np.zeros((n, BITS), bool)
        bits[np.repeat(np.arange(n), self.size), (sets % np.uint64(BITS)).astype(np.int64)] = True
        words = np.packbits(bits, axis=1).view(np.uint64)[self.order]
        ordered = self.size[self.order]
        # A set's elements beyond its bits share a bit with another of its elements.
        hidden = ordered - np.bitwise_count(words).sum(1)
        at = np.arange(0, n, LEAF)
        self.levels = [(np.bitwise_or.reduceat(words, at), np.minimum.reduceat(ordered, at),
                        np.maximum.reduceat(ordered, at), np.maximum.reduceat(hidden, at))]
        while len(self.levels[-1][0]) > 1:
            joined, low, high, extra = self.levels[-1]
            at = np.arange(0, len(joined), 2)
            self.levels.append((np.bitwise_or.reduceat(joined, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def near_leaves(self) -> np.ndarray:
        """For each pair of leaves, whether sets in them can be similar."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            joined, low, high, extra = self.levels[level]
            if level < len(self.levels) - 1:
                a, b = (np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]),
                        np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1]))
                real = (a <= b) & (b < len(joined))
                a, b = a[real], b[real]
            shared = np.concatenate([
                np.bitwise_count(joined[a[k:k + 4096]] & joined[b[k:k + 4096]]).sum(1)
                for k in range(0, len(a), 4096)]) + np.minimum(extra[a], extra[b])
            least = np.minimum(np.minimum(high[a], high[b]), shared)
            keep = enough(least, low[a], low[b])
            a, b = a[keep], b[keep]
        out = np.zeros((len(self.levels[0][0]),) * 2, bool)
        out[a, b] = out[b, a] = True
        return out


def enough(shared, size_a, size_b):
    """Whether sets of these sizes with so many shared elements are similar enough."""
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


def similar_pairs(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Links that connect all sets of a family that are connected by similar pairs."""
    size, n = np.diff(first), len(first) - 1
    if n == 2:
        shared = len(np.intersect1d(sets[:first[1]], sets[first[1]:], assume_unique=True))
        return np.array([[0, 1]])[:int(enough(shared, *size))]
    tree = SignatureTree(sets, first)
    near = tree.near_leaves()
    leaf = np.empty(n, np.int64)
    leaf[tree.order] = np.arange(n) // LEAF
    values, ids = np.unique(sets, return_inverse=True)
    held = np.zeros(len(values), bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rest), bool)
        may = np.flatnonzero(near[leaf[i], leaf[rest]] & enough(
            np.minimum(size[i], size[rest]), size[i], size[rest]))
        if len(may):
            own = ids[first[i]:first[i + 1]]
            held[own] = True
            others = rest[may]
            upto = np.append(0, np.cumsum(held[ids[arrays.ranges(first[others], size[others])]]))
            ends = np.cumsum(size[others])
            out[may] = enough(upto[ends] - upto[ends - size[others]], size[i], size[others])
            held[own] = False
        return out

    return spanning_links(n, linked)


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links within each tile of a task's rows (tile, node, text)."""
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")]).combine_chunks()
    tile, node = rows["tile"].to_numpy(), rows["node"].to_numpy()
    at = np.append(np.flatnonzero(np.diff(tile, prepend=~tile[:1])), len(tile))
    text = rows["text"].combine_chunks()
    sets, first = [], [np.zeros(1, np.int64)]
    for a, b in _slices(text):
        found, begin = shingle_sets(text.slice(a, b - a))
        sets.append(found)
        first.append(begin[1:] + first[-1][-1])
    sets, first = np.concatenate(sets), np.concatenate(first)
    links = [np.zeros((0, 2), np.int64)]
    for a, b in zip(at[:-1], at[1:]):
        if b - a > 1:
            pairs = similar_pairs(sets[first[a]:first[b]], first[a:b + 1] - first[a])
            links.append(node[a + pairs])
    links = np.concatenate(links)
    yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})


def _exact_links(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Similar pairs among the documents of each tile; members has node, doc, version, tile."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(4 * parts, -(-members.count() // 512))

    def compare(key: tuple[pa.Scalar, ...],
                batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare(pa.Table.from_batches(list(batches)))

    # Members grow with the corpus, so they are never broadcast.
    return docs.join(members.hint("merge"), ["doc", "version"]).dropDuplicates(["doc", "version", "tile"]) \
        .select("tile", "node", "text", F.pmod("tile", F.lit(groups)).alias("task")) \
        .groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _tile(*columns: Column | str) -> Column:
    return F.xxhash64(*columns)


def group_similar(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A-Z count as lower case and words stand between ASCII white space.  Two
    documents are linked if their sets of distinct shingles overlap by at least
    ``PERCENT``; component_id is the smallest doc_id reachable by links.

    Documents without words have no shingles and link with nothing.  A null
    doc_id counts as larger than all others.  Different texts are different
    documents, also if they share a doc_id or have none.  Other columns are
    ignored.
    """
    given = docs.select(*_name(), "text")
    return given.drop("text").join(_groups(given, tile), ["doc", "version"], "left").select(
        F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias("doc_id"),
        F.coalesce("n", F.lit(0)).alias("n_shingles"),
        F.coalesce("first_doc", "doc").alias("_c")) \
        .select("doc_id", "n_shingles",
                F.when(F.col("_c") < (1 << 63) - 1, F.col("_c")).alias("component_id"))


def first_of_similar(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest doc_id.

    Groups are those of ``group_similar``.  Documents without words are all kept,
    but rows with the same doc_id and text count as one.
    """
    doc, version = _name()
    named = docs.withColumns({"_doc": doc, "_version": version})
    later = _groups(named.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"),
                                 "text"), tile) \
        .filter("doc != first_doc or version != first_version") \
        .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
    return named.join(later, ["_doc", "_version"], "left_anti") \
        .dropDuplicates(["_doc", "_version"]).select(docs.columns)


def _name() -> tuple[Column, Column]:
    """doc and version, which name a text: texts that share an id are told apart by their hash."""
    return doc_key(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("version")


def _groups(given: DataFrame, tile: int) -> DataFrame:
    """Each text with words (doc, version), its shingles (n) and the first text of its group."""
    sketches = saved(given.mapInArrow(
        _sketches, "doc bigint, version bigint, n bigint, same binary, keys array<bigint>, "
                   "sketch binary"), "shingles")
    groups = sketches.groupBy("same", "n").agg(
        F.min(F.struct("doc", "version")).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = saved(groups.select("same", "n", F.xxhash64("same", "n").alias("node"), "first.*"),
                  "shingle-sets")
    distinct = sketches.join(first, ["same", "n", "doc", "version"]) \
        .dropDuplicates(["doc", "version"])
    parts = int(given.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pair(key: tuple[pa.Scalar, ...],
             batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _families(pa.Table.from_batches(list(batches)))
        yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})

    tasks = max(4 * parts, -(-first.count() // 4096))
    may = distinct.select("node", "sketch", F.explode("keys").alias("key")) \
        .withColumn("task", F.pmod("key", F.lit(tasks))) \
        .groupBy("task").applyInArrow(pair, "a bigint, b bigint")
    families = saved(connected_components(may.distinct()), "families")
    members = first.join(families, "node") \
        .select("node", "doc", "version", F.col("component").alias("family"))
    links = _links_in_families(saved(members, "family-members"),
                               distinct.select("node", "keys"), given, tile)
    parts_of = first.join(saved(connected_components(links), "similar"), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = parts_of.groupBy("component").agg(F.min(F.struct("doc", "version")).alias("least"))
    of_set = parts_of.join(least, "component").select(
        "same", "n", F.col("least.doc").alias("first_doc"),
        F.col("least.version").alias("first_version"))
    return saved(sketches.select("doc", "version", "same", "n").join(of_set, ["same", "n"])
                 .dropDuplicates(["doc", "version"])
                 .select("doc", "version", "n", "first_doc", "first_version"), "similar-docs")


def _links_in_families(members: DataFrame, keys: DataFrame, given: DataFrame,
                       tile: int) -> DataFrame:
    """Similar pairs that connect all similar documents of each family.

    ``keys`` has the MinHash keys of each node.
    """
    large = saved(members.groupBy("family").count().filter(F.col("count") > tile)
                  .select("family", F.ceil(F.col("count") / tile).cast("int").alias("tiles")),
                  "large-families")
    small = members.join(large, "family", "left_anti") \
        .select("node", "doc", "version", _tile("family").alias("tile"))
    if large.isEmpty():
        return _exact_links(small, given)
    own = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    split = members.join(large, "family").withColumn("own", own)
    place = Window.partitionBy("family").orderBy(F.xxhash64("doc", "version"), "node")
    shared = split.withColumn("place", F.row_number().over(place)) \
        .filter(F.col("place") <= SHARED_BY_TILES) \
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("place")
    one = split.union(shared).select("node", "doc", "version", _tile("family", "own").alias("tile"))
    links = saved(_exact_links(small.union(one), given), "similar-links")
    # What is still apart from the largest group of its family meets, in blocks, the
    # members that share a key with the block but are not yet in one group with it.
    apart = saved(split.join(connected_components(links), "node", "left").join(keys, "node")
                  .withColumn("group", F.coalesce("component", "node"))
                  .select("node", "doc", "version", "family", "group", "keys"), "family-groups")
    main = apart.groupBy("family", "group").count().groupBy("family") \
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    outside = apart.join(main, "family").filter("group != main")
    blocks = outside.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / tile).alias("blocks"))
    rest = saved(outside.join(blocks, "family")
                 .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks"))
                 .select("node", "doc", "version", "family", "group", "keys", "block"), "family-rest")
    asked = rest.withColumn("key", F.explode("keys")).groupBy("family", "key", "block") \
        .agg(F.min("group").alias("low"), F.max("group").alias("high"))
    near = saved(apart.withColumn("key", F.explode("keys")).join(asked, ["family", "key"])
                 .filter("low != group or high != group")
                 .select("node", "doc", "version", "family", "block").distinct(), "family-near")
    tiles = near.groupBy("family", "block") \
        .agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    meets = near.join(tiles, ["family", "block"]).withColumn("own", own)
    every = rest.join(tiles, ["family", "block"]) \
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    both = [x.select("node", "doc", "version", _tile("family", "own", "block").alias("tile"))
            for x in (meets, every)]
    return links.union(_exact_links(both[0].union(both[1]), given))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_similar(corpus_table(spark, tables_dir, "documents"))
