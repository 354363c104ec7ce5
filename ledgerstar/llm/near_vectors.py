"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random planes give one key per table;
vectors that share a key in some table are compared exactly.  The number of
planes follows the number of vectors, so that buckets stay about as large, and
the number of tables follows from the planes and the share of links that may be
missed.  Buckets above ``TILE`` vectors are compared tile against tile.

A comparison returns counts and a spanning forest of the links found, never all
pairs; a pair that meets in several tables counts in the first only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.components import connected_components, spanning_links
from ledgerstar.llm.tables import corpus_table, saved

COSINE = 0.9
MISSED = 1e-3       # chance to miss a link of exactly the least cosine
BUCKET = 256
TILE = 2048
_FOUND = "id bigint, links bigint, other bigint"


def plan_tables(vectors: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Planes for each table, and tables."""
    planes = min(24, max(1, round(math.log2(max(2, vectors / BUCKET)))))
    same = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - same))


def _matrix(column: pa.Array, size: int, kind=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)


def link_vectors(vectors: DataFrame, cosine: float = COSINE, missed: float = MISSED,
                 tile: int = TILE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine in double precision is at least
    ``cosine``.  component_id is the smallest vec_id reachable by links; kept
    marks the row that has it.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing; vectors of different lengths do not link.  Equal vectors
    are compared once, and repeated rows count as linked with each other.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0), F.lit(False))
    classes = saved(rows.filter(usable).groupBy("v").agg(F.min("vec_id").alias("id"),
                                                         F.count(F.lit(1)).alias("n")), "vectors")
    planes, tables = plan_tables(classes.count(), cosine, missed)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {}
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                if size not in drawn:
                    drawn[size] = np.random.default_rng(int(size)).normal(
                        size=(int(size), planes * tables))
                signs = _matrix(part.column("v"), size) @ drawn[size] > 0
                keys = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes))
                flat = pa.array(keys.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(
                        pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables), flat)],
                    names=["v", "id", "n", "keys"])

    signed = saved(classes.mapInArrow(sign, "v array<double>, id bigint, n bigint, keys array<int>"),
                   "vector-keys")
    spread = signed.select("*", F.posexplode("keys").alias("t", "key")) \
        .withColumn("size", F.size("v"))
    crowded = saved(signed.select(F.size("v").alias("size"), F.posexplode("keys").alias("t", "key"))
                    .groupBy("size", "t", "key").count().filter(F.col("count") > tile)
                    .select("size", "t", "key", F.ceil(F.col("count") / tile).cast("int")
                            .alias("tiles")), "vector-crowds")
    tiles = F.coalesce("tiles", F.lit(1))
    tiled = spread.join(crowded, ["size", "t", "key"], "left") \
        .withColumn("own", F.pmod(F.xxhash64("id"), tiles).cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1))) \
        .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))

    def compare(key: tuple[pa.Scalar, ...],
                batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks()
        size, table, _, low, high = (k.as_py() for k in key)
        if len(rows) < 2:
            return
        x = _matrix(rows["v"].combine_chunks(), size)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, counts = rows["id"].to_numpy(), rows["n"].to_numpy()
        earlier = _matrix(rows["keys"].combine_chunks(), tables, np.int32)[:, :table]
        own = rows["own"].to_numpy()
        near = np.zeros((len(x), len(x)), bool)
        for a in range(0, len(x), 256):
            near[a:a + 256] = x[a:a + 256] @ x.T >= cosine
        np.fill_diagonal(near, False)
        if low != high:
            near &= own[:, None] != own[None, :]
        links = np.zeros(len(x), np.int64)
        for a in range(len(x)):
            others = np.flatnonzero(near[a])
            new = others[~(earlier[others] == earlier[a]).any(1)]
            links[a] = counts[new].sum()
        joined = spanning_links(len(x), lambda i, rest: near[i, rest])
        told = np.flatnonzero(links)
        yield pa.RecordBatch.from_pydict({
            "id": np.concatenate([ids[told], ids[joined[:, 0]]]),
            "links": np.concatenate([links[told], np.zeros(len(joined), np.int64)]),
            "other": pa.array(np.concatenate([ids[told], ids[joined[:, 1]]]))})

    found = saved(tiled.select("size", "t", "key", "low", "high", "v", "id", "n", "keys", "own")
                  .groupBy("size", "t", "key", "low", "high").applyInArrow(compare, _FOUND),
                  "vector-links")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.filter("id != other").select(F.col("id").alias("a"),
                                                                    F.col("other").alias("b")))
    result = saved(classes.join(counted, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
                   .select(F.col("v").alias("_v"), "n", F.coalesce("links", F.lit(0)).alias("links"),
                           F.coalesce("component", "id").alias("component")), "vector-classes")
    return rows.withColumn("v", F.when(usable, F.col("v"))).join(result, F.col("v") == F.col("_v"), "left") \
        .select("vec_id", F.coalesce(F.col("links") + F.col("n") - 1, F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(corpus_table(spark, tables_dir, "embeddings"))
