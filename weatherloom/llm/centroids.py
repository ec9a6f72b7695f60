"""Centroid clustering of embedding vectors with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and cut into blocks of neighbours.  A block keeps the lowest
and highest value of each dimension.  The distance from a centroid to that box is a lower bound for
every vector inside, so most centroids are ruled out for a whole block at once, and the vectors are
compared exactly with the few that remain.  The order decides only how many remain, never a result.

The blocks are written once to the session's checkpoint folder.  Each round sends one row of sums per
cluster to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.vectors import floor_means, packed, unpacked, whole_vectors

BLOCK_VECTORS = 256
# Up to here sums of squares are exact in 64-bit floats, whose products are much faster.
EXACT_FLOAT = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells along the Hilbert curve, as rows of bytes that sort in curve order.

    ``cells`` has one row per point and one coordinate below ``2 ** bits`` per column.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):  # undo the turns of each level, from the coarsest down
        lower = np.uint32((1 << level) - 1)
        for axis in x:
            upper_half = (axis >> np.uint32(level)) & 1 == 1
            swap = np.where(upper_half, 0, (x[0] ^ axis) & lower).astype(np.uint32)
            x[0] ^= np.where(upper_half, lower, swap).astype(np.uint32)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(level)) & 1, (1 << level) - 1, 0).astype(np.uint32)
    x ^= flip
    planes = [(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Rows of up to ``BLOCK_VECTORS`` neighbours: their ids, vectors and box."""
    size = centroids.shape[1]
    axes = np.argsort(-centroids.std(axis=0), kind="stable")  # the most telling ones come first
    cuts = np.quantile(centroids, [0.25, 0.5, 0.75], axis=0)

    @F.pandas_udf("binary")
    def place(whole: pd.Series) -> pd.Series:
        points = unpacked(pa.array(whole, pa.binary()), size)
        cells = sum((points > cut).astype(np.uint32) for cut in cuts)
        return pd.Series([key.tobytes() for key in hilbert_keys(cells[:, axes], 2)], dtype=object)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpacked(batch.column("whole"), size)
            starts = np.arange(0, len(points), BLOCK_VECTORS)
            if len(starts):
                ends = np.append(starts[1:], len(points))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("_id")[a:b].to_pylist() for a, b in zip(starts, ends)],
                              pa.list_(batch.schema.field("_id").type)),
                     pa.array([points[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                     packed(np.minimum.reduceat(points, starts)),
                     packed(np.maximum.reduceat(points, starts))],
                    names=["ids", "points", "low", "high"])

    # The id parts equal vectors, so one very common vector is spread over many tasks.
    ordered = (vectors.withColumn("_place", place("whole")).repartitionByRange("_place", "_id")
               .sortWithinPartitions("_place", "_id").select("_id", "whole"))
    schema = ordered.select(F.array("_id").alias("ids"),
                            *[F.col("whole").alias(c) for c in ("points", "low", "high")]).schema
    return ordered.mapInArrow(cut, schema).checkpoint(eager=True)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector of a box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def _assigned(points: np.ndarray, low: np.ndarray, high: np.ndarray,
              centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block and the squared distance; ties to the smaller."""
    near = possible_centroids(low, high, centroids)
    peak = max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max())
    kind = np.float64 if peak < EXACT_FLOAT else np.int64
    x = points.astype(kind)

    def apart(chosen: np.ndarray) -> np.ndarray:
        c = centroids[chosen].astype(kind)
        return (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)

    # One centroid tried on the whole block gives a reach that rules out most of the others.
    outside = np.maximum(np.maximum(low - centroids[near], centroids[near] - high), 0)
    bound = (outside ** 2).sum(axis=1)
    near = near[bound <= apart(near[[bound.argmin()]]).max()]
    distance = apart(near)
    best = distance.argmin(axis=1)
    return near[best], distance[np.arange(len(x)), best].astype(np.int64)


def _each_block(batch: pa.RecordBatch, centroids: np.ndarray):
    size = centroids.shape[1]
    low = unpacked(batch.column("low"), size).astype(np.int64)
    high = unpacked(batch.column("high"), size).astype(np.int64)
    for k, given in enumerate(batch.column("points")):
        points = np.frombuffer(given.as_py(), "<i4").reshape(-1, size)
        yield k, points, *_assigned(points, low[k], high[k], centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each moves to the floor mean of its vectors."""
    count, size = centroids.shape
    names = [f"s{j}" for j in range(size + 1)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)  # the last column counts
        for batch in batches:
            for _, points, cluster, _ in _each_block(batch, centroids):
                order = np.argsort(cluster, kind="stable")
                used, starts = np.unique(cluster[order], return_index=True)
                ones = np.pad(points[order].astype(np.int64), ((0, 0), (0, 1)), constant_values=1)
                sums[used] += np.add.reduceat(ones, starts, axis=0)
        used = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(s) for s in sums[used].T]],
                                         names=["cluster", *names])

    schema = ", ".join(f"{name} long" for name in ["cluster", *names])
    rows = (blocks.select("points", "low", "high").mapInArrow(add, schema).groupBy("cluster")
            .agg(*[F.sum(name).alias(name) for name in names]).collect())
    found = {row["cluster"]: row[1:] for row in rows}
    flat = [found.get(c, (0,) * (size + 1)) for c in range(count)]
    return floor_means([row[:-1] for row in flat], [row[-1] for row in flat], centroids)


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64,
                    scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The id, ``cluster``, ``distance`` and the sums and centroid of its cluster per usable vector.

    The first centroids are the vectors whose id, after '2:', has the smallest SHA-256 digests (of
    equal ids the smaller vector first); with fewer vectors there are fewer clusters.  Distances are
    squared and in whole units of ``1 / scale``.  Unusable vectors, those of another length than
    ``size`` included, give no row; other columns are ignored.
    """
    named = rows.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_given"))
    vectors = whole_vectors(named, scale, size, "_id", "_given")
    draw = F.sha2(F.concat(F.lit("2:"), F.col("_id").cast("string")).cast("binary"), 256)
    first = (vectors.select(draw.alias("draw"), "whole").orderBy(F.col("draw").asc_nulls_last(),
                                                                "whole").limit(clusters).collect())
    centroids = np.array([np.frombuffer(row["whole"], "<i4") for row in first],
                         np.int64).reshape(-1, size)
    id_type = vectors.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, cluster int, distance long"
    if not first:
        placed = vectors.select("_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias(
            "distance"))
    else:
        blocks = _blocks(vectors, centroids)
        for _ in range(rounds):
            centroids = _moved(blocks, centroids)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, _, cluster, distance in _each_block(batch, centroids):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("ids")[k].values, pa.array(cluster.astype(np.int32)),
                         pa.array(distance)], names=["_id", "cluster", "distance"])

        placed = blocks.mapInArrow(assign, schema).checkpoint(eager=True)
    sums = {row[0]: row[1] for row in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    told = [(c, sums.get(c, 0), sum(sums.values()),
             hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for c, centroid in enumerate(centroids.tolist())]
    about = rows.sparkSession.createDataFrame(
        told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
