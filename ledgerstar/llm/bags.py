"""Sums of corpus-wide figures over each document's keys.

A document is a bag of keys, its words for instance.  What a key is worth depends on
the whole corpus, and there are too many keys to send to every task.  So the texts
are taken in slices of some megabytes: a slice asks once for each key that it holds,
however common the key is, and the answers meet the slice's documents again, where
each document's figures are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.llm import arrays
from ledgerstar.llm.tables import saved

SLICE_BYTES = 16 << 20      # text that asks together
_PART = 1 << 20             # text that is read at once

_OWN = T.StructType([
    T.StructField("_slice", T.LongType()),
    T.StructField("_bag", T.BinaryType()),                     # of a document
    T.StructField("_keys", T.ArrayType(T.LongType())),         # of a slice
    T.StructField("_counts", T.ArrayType(T.LongType())),
    T.StructField("_names", T.ArrayType(T.BinaryType())),
])


@dataclass
class Found:
    """The keys of some texts."""

    keys: np.ndarray        # distinct, ascending
    counts: np.ndarray      # how often each counts in the corpus's figures
    row: np.ndarray         # the text that holds a key
    which: np.ndarray       # the key's place in ``keys``
    times: np.ndarray       # how often it does
    names: pa.Array | None = None                               # what the keys stand for
    columns: dict[str, pa.Array] = field(default_factory=dict)  # further results of each text


def _packed(found: Found, place: np.ndarray, n: int) -> list[bytes]:
    """Each text's keys, as steps from one place to the next, and their times."""
    which = place[found.which]
    order = np.lexsort((which, found.row))
    row, which, times = found.row[order], which[order], found.times[order]
    at = np.searchsorted(row, np.arange(n + 1))
    step = np.diff(which, prepend=0)
    full = at[:-1][np.diff(at) > 0]
    step[full] = which[full]
    return [arrays.pack(np.concatenate([step[a:b], times[a:b]]).astype(np.int32))
            for a, b in zip(at[:-1], at[1:])]


def _merged(parts: list[Found], sizes: list[int]) -> tuple[dict, pa.Array, list]:
    """Further columns and bag of each text, and the keys, counts and names of the slice."""
    keys, first, place = np.unique(np.concatenate([p.keys for p in parts]), return_index=True,
                                   return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, place, np.concatenate([p.counts for p in parts]))
    places = np.split(place, np.cumsum([len(p.keys) for p in parts])[:-1])
    bags = [x for p, at, n in zip(parts, places, sizes) for x in _packed(p, at, n)]
    names = pa.concat_arrays([p.names for p in parts]).take(pa.array(first)) \
        if parts[0].names is not None else None
    columns = {n: pa.concat_arrays([p.columns[n] for p in parts]) for n in parts[0].columns}
    return columns, pa.array(bags, pa.binary()), [pa.array(keys.view(np.int64)), pa.array(counts), names]


def collect_bags(given: DataFrame, find: Callable[[pa.RecordBatch], Found], added: str,
                 name: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The keys that ``find`` sees in the column ``text``, as a stored table for ``asked_keys``
    and ``summed``.

    ``added`` declares the further columns that ``find`` returns.  The columns of
    ``given`` are kept, but for ``text`` and those whose names end in ``_only``.
    """
    kept = [f for f in given.schema if f.name != "text" and not f.name.endswith("_only")]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in kept]
                          + T.StructType.fromDDL(added).fields + _OWN.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in arrays.slices(batch.column("text"), slice_bytes):
                rows = batch.slice(a, b - a)
                cuts = list(arrays.slices(rows.column("text"), _PART))
                columns, bags, lists = _merged([find(rows.slice(c, d - c)) for c, d in cuts],
                                               [d - c for c, d in cuts])
                columns = {f.name: rows.column(f.name) for f in kept} | columns
                yield _rows(columns, number, bags, [None] * 3)
                yield _rows({n: pa.nulls(1, x.type) for n, x in columns.items()}, number,
                            pa.nulls(1, pa.binary()), lists)
                number += 1

    return saved(given.mapInArrow(run, schema), name)


def _rows(columns: dict[str, pa.Array], number: int, bags: pa.Array, lists: list) -> pa.RecordBatch:
    n = len(bags)
    for i, (values, kind) in enumerate(zip(lists, (pa.int64(), pa.int64(), pa.binary()))):
        lists[i] = pa.nulls(n, pa.list_(kind)) if values is None else \
            pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_pydict(columns | {
        "_slice": pa.array(np.full(n, number)), "_bag": bags,
        **dict(zip(("_keys", "_counts", "_names"), lists))})


def asked_keys(bags: DataFrame, named: bool = False) -> DataFrame:
    """key and count (and name) of every key of every slice."""
    lists = ["_keys", "_counts", "_names"][:2 + named]
    return bags.filter("_bag is null").select(F.inline(F.arrays_zip(*lists))) \
        .toDF(*["key", "count", "name"][:2 + named])


def summed(bags: DataFrame, figures: DataFrame) -> DataFrame:
    """The documents of ``bags`` with the sum of each figure over their keys, repeats counted.

    ``figures`` has the column ``key``, every key once, and numbers.
    """
    names = [c for c in figures.columns if c != "key"]
    docs = bags.filter("_bag is not null").drop("_keys", "_counts", "_names")
    answers = bags.filter("_bag is null") \
        .select(F.col("_slice").alias("_asks"), F.posexplode("_keys").alias("_place", "key")) \
        .join(figures, "key").select("_asks", "_place", *names)
    kept = [f for f in docs.schema if f.name not in ("_slice", "_bag")]
    schema = T.StructType(kept + [figures.schema[n] for n in names])

    def add(rows: pa.Table, told: pa.Table) -> pa.Table:
        order = np.argsort(told["_place"].to_numpy())
        worth = [told[n].to_numpy()[order] for n in names]
        sums = [np.zeros(len(rows), x.dtype) for x in worth]
        for i, packed in enumerate(rows["_bag"]):
            steps, times = arrays.unpack(packed, np.int32).reshape(2, -1)
            which = np.cumsum(steps)
            for total, x in zip(sums, worth):
                total[i] = (x[which] * times).sum()
        return pa.table([*(rows[f.name] for f in kept), *map(pa.array, sums)],
                        names=[f.name for f in schema])

    return docs.groupBy("_slice").cogroup(answers.groupBy("_asks")).applyInArrow(add, schema)
