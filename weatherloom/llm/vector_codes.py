"""Short codes for embedding vectors: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by slicing.  For every dimension the entries are sorted by coordinate, and
each place in that order has the bit mask of all entries before it.  The entries between two
coordinates are then the difference of two masks, and the masks of all dimensions, ANDed, leave the
entries inside a box around the vector.  The box starts at a radius taken from the codebook and
grows for the vectors whose best candidate may still be beaten from outside.

Only codebooks and their sums pass the driver: ``parts * entries`` rows whatever the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.vectors import floor_means, unpacked, whole_vectors
from weatherloom.operators.skew import join_key_values

BLOCK = 4096
# Up to here sums of squares are exact in 64-bit floats, whose products are much faster.
EXACT_FLOAT = 1 << 21


class SlicedEntries:
    """Exact nearest entry by squared distance; the smaller number wins a tie."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, size = entries.shape
        words = -(-count // 64)
        self.sorted = np.sort(entries, axis=0)
        self.before = np.zeros((size, count + 1, words), np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        for j in range(size):
            own = np.zeros((count, words), np.uint64)
            own[np.arange(count), order[:, j] // 64] = np.uint64(1) << (
                order[:, j] % 64).astype(np.uint64)
            self.before[j, 1:] = np.bitwise_or.accumulate(own, axis=0)
        self.peak = int(np.abs(entries).max())
        self.squares = (entries ** 2).sum(axis=1)
        apart = self.squares[:, None] - 2 * (entries @ entries.T) + self.squares
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        near = np.median(apart.min(axis=1)) if count > 1 else 0
        self.radius = int(1.25 * np.sqrt(near)) + 1

    def inside(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries are at most ``radius`` away in each dimension: one row per point."""
        found = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for j, coordinates in enumerate(self.sorted.T):
            low = np.searchsorted(coordinates, points[:, j] - radius, "left")
            high = np.searchsorted(coordinates, points[:, j] + radius, "right")
            found &= self.before[j, high] ^ self.before[j, low]
        return np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little",
                             count=len(self.entries)).view(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each point.

        The candidates of all points are compared in one matrix product, in floats where these are
        exact.
        """
        exact = np.float64 if max(self.peak, np.abs(points).max()) < EXACT_FLOAT else np.int64
        entry = np.zeros(len(points), np.int64)
        distance = np.zeros(len(points), np.int64)
        radius = np.full(len(points), self.radius)
        left = np.arange(len(points))
        while len(left):
            x = points[left]
            inside = self.inside(x, radius[left])
            some = np.flatnonzero(inside.any(axis=0))
            if not len(some):
                radius[left] *= 2
                continue
            apart = (self.squares[some] - 2 * (x.astype(exact) @ self.entries[some].T.astype(exact))
                     + (x ** 2).sum(axis=1)[:, None])
            apart[~inside[:, some]] = np.iinfo(np.int64).max
            best = apart.argmin(axis=1)
            hit = inside.any(axis=1)
            entry[left], distance[left] = some[best], apart[np.arange(len(x)), best]
            # Whatever lies outside the box is farther than its radius.
            proven = hit & (distance[left] <= radius[left] ** 2)
            wider = np.sqrt(np.where(hit, distance[left], 0).astype(float)).astype(np.int64) + 1
            radius[left] = np.where(hit, wider, 2 * radius[left])
            left = left[~proven]
        return entry, distance


def _codes(whole: np.ndarray, books: list[SlicedEntries]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, one column per part."""
    step = whole.shape[1] // len(books)
    code = np.empty((len(whole), len(books)), np.int64)
    apart = np.empty_like(code)
    for start in range(0, len(whole), BLOCK):
        rows = slice(start, start + BLOCK)
        for p, book in enumerate(books):
            points = whole[rows, p * step:(p + 1) * step].astype(np.int64)
            code[rows, p], apart[rows, p] = book.nearest(points)
    return code, apart


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry moves to the floor mean of its parts."""
    parts, entries, step = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedEntries(book) for book in books]
        sums = np.zeros((parts, entries, step + 1), np.int64)  # the last column counts
        for batch in batches:
            whole = unpacked(batch.column("whole"), parts * step)
            if not len(whole):
                continue
            code, _ = _codes(whole, sliced)
            for p in range(parts):
                order = np.argsort(code[:, p], kind="stable")
                used, starts = np.unique(code[order, p], return_index=True)
                points = np.pad(whole[order, p * step:(p + 1) * step].astype(np.int64),
                                ((0, 0), (0, 1)), constant_values=1)
                sums[p, used] += np.add.reduceat(points, starts, axis=0)
        part, entry = np.nonzero(sums[:, :, step])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *[pa.array(s) for s in sums[part, entry].T]],
            names=["part", "entry", *names])

    names = [f"s{j}" for j in range(step + 1)]
    schema = ", ".join(f"{name} long" for name in ["part", "entry", *names])
    rows = (vectors.select("whole").mapInArrow(add, schema).groupBy("part", "entry")
            .agg(*[F.sum(name).alias(name) for name in names]).collect())
    found = {(row["part"], row["entry"]): row[2:] for row in rows}
    none = (0,) * (step + 1)
    flat = [found.get((p, e), none) for p in range(parts) for e in range(entries)]
    return floor_means([row[:-1] for row in flat], [row[-1] for row in flat],
                       books.reshape(-1, step)).reshape(books.shape)


def with_codes(rows: DataFrame, size: int = 64, parts: int = 4, entries: int = 256,
               rounds: int = 4, scale: int = 1024, id_col: str = "vec_id",
               vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``code`` names one entry per part in two hex digits, ``error`` is the squared distance to the
    coded vector and ``label_error`` its sum over all rows of the same label; null labels count as
    one.  The codebooks start as the parts of the vectors with the smallest ids (of equal ids the
    smaller vector first) and have fewer entries where there are fewer vectors.  Unusable vectors,
    those of another length than ``size`` included, give no row; other columns are ignored.
    """
    if size % parts or entries > 256:
        raise ValueError("a vector needs equal parts, and a codebook at most 256 entries")
    named = rows.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"),
                        F.col(vector_col).alias("_given"))
    vectors = whole_vectors(named, scale, size, "_id", "_given", ("_label",))
    first = vectors.select("_id", "whole").orderBy("_id", "whole").limit(entries).collect()
    start = np.array([np.frombuffer(row["whole"], "<i4") for row in first], np.int64)
    books = start.reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _refined(vectors, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedEntries(book) for book in books] if len(first) else []
        for batch in batches:
            if batch.num_rows:
                code, apart = _codes(unpacked(batch.column("whole"), size), sliced)
                text = [row.tobytes().hex() for row in code.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id"), batch.column("_label"), pa.array(text, pa.string()),
                     pa.array(apart.sum(axis=1))], names=["_id", "_label", "code", "error"])

    schema = vectors.select("_id", "_label", F.lit("").alias("code"),
                            F.lit(0).cast("long").alias("error")).schema
    coded = vectors.mapInArrow(encode, schema).checkpoint(eager=True)
    by_label = coded.groupBy("_label").agg(F.sum("error").alias("label_error"),
                                           F.count(F.lit(1)).alias("_rows"))
    return join_key_values(coded, by_label, ["_label"], "_rows", ["_id"]).select(
        F.col("_id").alias(id_col), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
