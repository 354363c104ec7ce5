"""Dealing the windows of all texts to buckets, so that equal windows meet.

A window is ``window`` symbols (bytes or words) in a row.  Its anchor is the gram
of the smallest hash in it, so equal windows have equal anchors at the same
distance.  Neighbouring windows mostly share their anchor; they travel together
as one piece of text, to the bucket that the anchor's hash names.

An anchor may be so common that its pieces would overfill a bucket.  The pieces'
bytes are therefore summed first: roughly, many anchors to a slot, then anchor by
anchor in the slots that are heavy.  Where an anchor has more than a bucket usually
gets, its windows do not travel as text: each is known by its own hash, and an
aggregation finds the smallest document that has it.  A bucket so holds a bounded
amount of text, whatever the corpus's size.

Of equal pieces met in one slice of text, only those of the smallest document
travel: the others are repeats already.  A passage that fills much of the corpus
therefore costs its bucket one piece per slice, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.tables import saved, text_bytes

BUCKET_BYTES = 3 << 20      # text of the corpus for each bucket
FLUSH_BYTES = 16 << 20
OVERLAP = 4                 # bytes of pieces for each byte of text, about
SLOTS = 1 << 16             # rough sums of anchors' bytes, at every size
_SLICE = 1 << 20
_PLACE = np.uint64((1 << 32) - 1)
_BASE = 0x9E3779B97F4A7C15
_NUMBERS = ("doc", "version", "anchor", "lead", "count", "gram", "size")
SPANS = "doc bigint, version bigint, start bigint, stop bigint"


@dataclass
class Pieces:
    """Pieces of text with one anchor each; places count symbols in the document."""

    doc: np.ndarray       # document id; null counts as the largest
    version: np.ndarray   # tells rows with one id but different texts apart
    anchor: np.ndarray    # place of the anchor
    lead: np.ndarray      # symbols from the piece's start to the anchor
    count: np.ndarray     # windows in the piece
    gram: np.ndarray      # hash of the anchor
    size: np.ndarray      # bytes of text
    text: np.ndarray      # all pieces' bytes, end to end

    def take(self, rows: np.ndarray) -> Pieces:
        start = np.cumsum(self.size) - self.size
        return Pieces(*(getattr(self, n)[rows] for n in _NUMBERS),
                      arrays.gather(self.text, start[rows], self.size[rows]))

    def meeting(self) -> Pieces:
        """The pieces whose anchor occurs in more than one document."""
        order = np.argsort(self.gram, kind="stable")
        gram, doc = self.gram[order], self.doc[order]
        at = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
        if not len(at):
            return self
        many = np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at)
        return self.take(order[np.repeat(many, np.diff(at, append=len(gram)))])


def doc_key(doc_id: Column) -> Column:
    """A document's id for comparing; null counts as the largest."""
    return F.coalesce(doc_id, F.lit((1 << 63) - 1))


def with_version(docs: DataFrame) -> DataFrame:
    """``docs`` with the column _version, which tells rows with one doc_id but different texts apart.

    It is the text's hash where an id is repeated and zero elsewhere, so that it
    takes next to no room in the pieces.
    """
    again = saved(docs.groupBy(doc_key(F.col("doc_id")).alias("_again")).count()
                  .filter("count > 1").select("_again"), "repeated-ids")
    return docs.join(again, doc_key(F.col("doc_id")) == F.col("_again"), "left").withColumn(
        "_version", F.when(F.col("_again").isNotNull(), F.xxhash64("text")).otherwise(0)) \
        .drop("_again")


def find_pieces(grams: np.ndarray, first: np.ndarray, window: int, gram: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each piece, as places in the slice."""
    span = window - gram + 1
    if len(grams) < span:
        return (np.zeros(0, np.int64),) * 3
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchors = (arrays.sliding_min(keys, span) & _PLACE).astype(np.int64)
    anchors[~arrays.window_starts(first, window)[:len(anchors)]] = -1
    at = np.flatnonzero(np.diff(anchors, prepend=-2))
    count = np.diff(at, append=len(anchors))
    real = anchors[at] >= 0
    return at[real], count[real], anchors[at[real]]


def _window_hashes(grams: np.ndarray, starts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Hash of the window at each start, from grams that cover all of its symbols."""
    out = np.zeros(len(starts), np.uint64)
    for k in (*range(0, window - gram, gram), window - gram):
        out = arrays.mix(out + grams[starts + k]) + np.uint64(_BASE)
    return out


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    up = np.full(n, np.uint64(_BASE))
    down = np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _repeats(flat: np.ndarray, begin: np.ndarray, size: np.ndarray, salt: np.ndarray,
             doc: np.ndarray) -> np.ndarray:
    """Which pieces of a slice also occur in it in a document of a smaller id."""
    up, down = _powers(len(flat) + 1)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum((flat + np.uint64(1)) * up[:-1], out=sums[1:])
    content = arrays.mix((sums[begin + size] - sums[begin]) * down[begin]) ^ arrays.mix(
        size.astype(np.uint64) << np.uint64(8) | salt.astype(np.uint64))
    order = np.argsort(content, kind="stable")
    at = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]))
    least = np.minimum.reduceat(doc[order], at)
    out = np.zeros(len(doc), bool)
    out[order] = doc[order] > np.repeat(least, np.diff(at, append=len(doc)))
    return out


_KINDS = {"doc": np.int64, "version": np.int64, "anchor": np.int64, "lead": np.int32,
          "count": np.int32, "gram": np.uint64, "size": np.int32}
_DEALT = "bucket int, settled boolean, " + ", ".join(f"{n} binary" for n in (*_NUMBERS, "text"))


def _dealt_rows(parts: list[tuple[np.ndarray, Pieces]], settled: bool) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its pieces packed."""
    if not parts:
        return
    buckets = np.concatenate([b for b, _ in parts])
    order = np.argsort(buckets, kind="stable")
    all_of = Pieces(*(np.concatenate([getattr(p, n) for _, p in parts])
                      for n in (*_NUMBERS, "text"))).take(order)
    buckets = buckets[order]
    at = np.append(np.flatnonzero(np.diff(buckets, prepend=-2)), len(buckets))
    ends = np.append(0, np.cumsum(all_of.size))
    for a, b in zip(at[:-1], at[1:]):
        row = {"bucket": pa.array([buckets[a]], pa.int32()), "settled": pa.array([settled])}
        row |= {n: pa.array([arrays.pack(getattr(all_of, n)[a:b].astype(_KINDS[n]))], pa.binary())
                for n in _NUMBERS}
        row["text"] = pa.array([arrays.pack(all_of.text[ends[a]:ends[b]])], pa.binary())
        yield pa.RecordBatch.from_pydict(row)


def repeated_spans(docs: DataFrame, window: int, gram: int,
                   symbols: Callable[[np.ndarray, np.ndarray], tuple],
                   compare: Callable[[Pieces], tuple],
                   gram_again: Callable[[Pieces], np.ndarray] | None = None) -> DataFrame:
    """Spans of symbols covered by windows that also start in a document of a smaller id.

    ``docs`` comes from ``with_version``.  ``symbols`` gives, for texts end to
    end, each text's first symbol, the start and end byte of each symbol (None
    where symbols are bytes) and the grams' hashes.  ``compare`` finds the repeats
    among the pieces of one bucket, as (row, start, stop) in places of the
    document.  ``gram_again`` may find the anchors' hashes in the pieces' text, so
    that they need not travel.  Returns doc, version, start, stop; spans may
    overlap.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parts, -(-text_bytes(docs) // BUCKET_BYTES))
    given = docs.select(doc_key(F.col("doc_id")).alias("doc"), "_version", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For each slice of text: doc and version of its texts, its symbols and its pieces."""
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b in arrays.slices(batch.column(2), _SLICE):
                flat, at = arrays.texts(batch.column(2).slice(a, b - a))
                first, starts, ends, grams = symbols(flat, at)
                start, count, anchor = find_pieces(grams, first, window, gram)
                if len(start):
                    last = start + count + window - 2
                    begin = start if starts is None else starts[start]
                    size = (last + 1 if ends is None else ends[last]) - begin
                    yield ids[a:b], versions[a:b], flat, first, grams, start, count, anchor, begin, size

    def slot_of(grams: np.ndarray) -> np.ndarray:
        return (arrays.mix(grams ^ np.uint64(_BASE)) % np.uint64(SLOTS)).astype(np.int64)

    def weigh_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each slot and task, however much text the task reads."""
        total = np.zeros(SLOTS, np.int64)
        for *_, grams, _, _, anchor, _, size in cut(batches):
            total += np.bincount(slot_of(grams[anchor]), size, SLOTS).astype(np.int64)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"key": pa.array(slot), "size": pa.array(total[slot])})

    def overfull(weigh: Callable) -> np.ndarray:
        """The keys whose pieces have more bytes than a bucket usually gets."""
        found = given.mapInArrow(weigh, "key bigint, size bigint").groupBy("key") \
            .agg(F.sum("size").alias("size")).filter(F.col("size") > OVERLAP * BUCKET_BYTES)
        return np.sort(np.array([r.key for r in found.collect()], np.int64))

    heavy = np.zeros(SLOTS, bool)
    heavy[overfull(weigh_slots)] = True

    def weigh_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors of heavy slots, summed one by one."""
        for *_, grams, _, _, anchor, _, size in cut(batches):
            gram = grams[anchor]
            rows = heavy[slot_of(gram)]
            key, which = np.unique(gram[rows], return_inverse=True)
            total = np.bincount(which, size[rows]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"key": pa.array(key.view(np.int64)),
                                              "size": pa.array(total)})

    # Few at any size: each stands for more text than a bucket usually gets.
    common = np.sort(overfull(weigh_anchors).view(np.uint64)) if heavy.any() \
        else np.zeros(0, np.uint64)

    def is_common(grams: np.ndarray) -> np.ndarray:
        if not len(common):
            return np.zeros(len(grams), bool)
        return common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of common anchors."""
        for ids, versions, _, first, grams, start, count, anchor, *_ in cut(batches):
            rows = np.flatnonzero(is_common(grams[anchor]))
            if len(rows):
                at = arrays.ranges(start[rows], count[rows])
                text = np.searchsorted(first, at, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.array(ids[text]), "version": pa.array(versions[text]),
                    "start": pa.array(at - first[text]),
                    "gram": pa.array(np.repeat(grams[anchor[rows]], count[rows]).view(np.int64)),
                    "hash": pa.array(_window_hashes(grams, at, window, gram).view(np.int64))})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done, held = [], [], 0
        for ids, versions, flat, first, grams, start, count, anchor, begin, size in cut(batches):
            rare = ~is_common(grams[anchor])
            start, count, anchor, begin, size = (x[rare] for x in (start, count, anchor, begin, size))
            if not len(start):
                continue
            last = start + count + window - 2
            text = np.searchsorted(first, start, side="right") - 1
            lead, doc = anchor - start, ids[text]
            settled = _repeats(flat, begin, size, lead, doc)
            here = Pieces(doc, versions[text], anchor - first[text], lead, count,
                          grams[anchor], size, flat)
            new = np.flatnonzero(~settled)
            sent = Pieces(*(getattr(here, n)[new] for n in _NUMBERS),
                          arrays.gather(flat, begin[new], size[new]))
            bucket = (arrays.mix(sent.gram) % np.uint64(buckets)).astype(np.int64)
            if gram_again:
                sent.gram = np.zeros_like(sent.gram)
            waiting.append((bucket, sent))
            if settled.any():
                # joined over all pieces of the slice, so that a repeated text is one span
                text = text[settled]  # added, so that runs of two texts never touch
                at_start, at_end = arrays.merged(start[settled] + text, last[settled] + 1 + text)
                text = np.searchsorted(first + np.arange(len(first)), at_start, "right") - 1
                at_start, at_end = at_start - text, at_end - text
                none = np.zeros(len(text), np.int64)
                spans = Pieces(ids[text], versions[text], at_start - first[text],
                               none, at_end - at_start, none.astype(np.uint64), none, flat[:0])
                owner = arrays.mix((spans.doc ^ spans.version).astype(np.uint64))
                done.append(((owner % np.uint64(buckets)).astype(np.int64), spans))
            held += len(sent.text)
            if held >= FLUSH_BYTES:
                yield from _dealt_rows(waiting, False)
                yield from _dealt_rows(done, True)
                waiting, done, held = [], [], 0
        yield from _dealt_rows(waiting, False)
        yield from _dealt_rows(done, True)

    def unpacked(rows: pa.Table) -> Pieces:
        columns = {n: np.concatenate([arrays.unpack(x, _KINDS.get(n, np.uint8)) for x in rows[n]])
                   for n in (*_NUMBERS, "text")}
        return Pieces(**columns)

    def out(p: Pieces, rows, start, stop) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc": pa.array(p.doc[rows], pa.int64()), "version": pa.array(p.version[rows], pa.int64()),
            "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64())})

    def find(key: tuple[pa.Scalar, ...],
             batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        done, new = rows.filter(rows["settled"]), rows.filter(pc.invert(rows["settled"]))
        if len(done):
            p = unpacked(done)
            yield out(p, slice(None), p.anchor, p.anchor + p.count)
        if len(new):
            p = unpacked(new)
            if gram_again:
                p.gram = gram_again(p)
            p = p.meeting()
            if len(p.doc):
                yield out(p, *compare(p))

    spans = given.mapInArrow(deal, _DEALT).groupBy("bucket").applyInArrow(find, SPANS)
    if not len(common):
        return spans
    windows = saved(given.mapInArrow(
        single, "doc bigint, version bigint, start bigint, gram bigint, hash bigint"), "windows")
    # Saved, so that the join can split a window that very many documents have.
    least = saved(windows.groupBy("gram", "hash").agg(
        F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most"),
        "repeated-windows")
    again = windows.join(least, ["gram", "hash"]).filter("doc > least")
    # Windows in a row become one span: their places grow as their numbers do.
    run = F.col("start") - F.row_number().over(Window.partitionBy("doc", "version").orderBy("start"))
    return spans.union(again.select("doc", "version", "start").distinct().withColumn("run", run)
                       .groupBy("doc", "version", "run")
                       .agg(F.min("start").alias("start"), (F.max("start") + window).alias("stop"))
                       .select("doc", "version", "start", "stop"))


def with_spans(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """``docs`` (from ``with_version``) and the column _spans: each row's spans, null for none."""
    listed = saved(spans, name + "-spans").groupBy("doc", "version") \
        .agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    return docs.join(listed, (doc_key(F.col("doc_id")) == F.col("doc"))
                     & (F.col("_version") == F.col("version")), "left").drop("doc", "version")


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and stop of every span of a _spans column."""
    rows = np.repeat(np.arange(len(column)), np.nan_to_num(
        column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = column.flatten()
    return rows, flat.field("start").to_numpy(), flat.field("stop").to_numpy()
