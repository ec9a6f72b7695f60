"""Embedding vectors as whole numbers, packed for exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared distances of vectors within this bound fit into 64 bits.
LARGEST = 1 << 27


def packed(matrix: np.ndarray) -> pa.BinaryArray:
    """One binary value per row of a matrix."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int64) * width)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(matrix), [None, ends.buffers()[1], pa.py_buffer(matrix)]).cast(
        pa.binary())


def unpacked(column: pa.Array, size: int) -> np.ndarray:
    """The matrix of 32-bit numbers behind a binary column whose values hold ``size`` each."""
    if not len(column):
        return np.empty((0, size), np.int32)
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size)


def whole_vectors(rows: DataFrame, scale: int, size: int, id_col: str = "vec_id",
                  vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """The id, the columns in ``keep`` and ``whole``: floor(scale * x) of each component, packed.

    Rows whose vector is null, has another length than ``size`` or holds a null, NaN or infinite
    component are left out.  A finite component that leaves the exact range ends the job with an
    error, since no distance to it could be stated.
    """
    columns = [id_col, *keep]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.filter(pc.equal(pc.list_value_length(table["_vector"]), size))
            lists = table["_vector"].combine_chunks()
            if isinstance(lists, pa.ChunkedArray):
                lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array(
                    [], lists.type)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(-1, size)
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(values[finite] * scale)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"a vector component times {scale} is beyond {LARGEST}")
            kept = table.select(columns).filter(pa.array(finite)).combine_chunks()
            yield from kept.append_column("whole", packed(whole.astype("<i4"))).to_batches()

    given = rows.select(*columns, F.col(vector_col).alias("_vector"))
    schema = given.select(*columns, F.lit(b"").alias("whole")).schema
    return given.mapInArrow(convert, schema)


def floor_means(sums: list[tuple[int, ...]], counts: list[int],
                before: np.ndarray) -> np.ndarray:
    """Componentwise floor(sum / count); where nothing was counted, the row of ``before``."""
    return np.array([[s // n for s in row] if n else old
                     for row, n, old in zip(sums, counts, before.tolist())],
                    np.int64).reshape(before.shape)
