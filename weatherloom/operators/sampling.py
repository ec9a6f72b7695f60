"""Reproducible exact sampling without replacement.

Every row gets a hashed draw (``functions.draws``); the sample is the ``n`` rows with the
smallest (draw, key).  Because the draw depends only on the key, the sample does not change with
partitioning, and a larger ``n`` always contains the smaller sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.draws import hash_bits

# The n-th draw is located from a histogram of this many leading bits.
_HISTOGRAM_BITS = 16


def with_draw(df: DataFrame, key: str, seed: int, tag: str = "sample",
              column: str = "u_sample") -> DataFrame:
    """Add the uniform draw ``u`` and its 32-bit integer form ``_bits`` for ``key``."""
    bits = hash_bits(seed, tag, key)
    return df.withColumn("_bits", bits).withColumn(column, F.col("_bits") / F.lit(4294967296.0))


def check_size(n: int | None, max_rows: int | None) -> None:
    """Refuse a negative sample size or one beyond the caller's cap."""
    if n is not None and n < 0:
        raise ValueError("sample size must not be negative")
    if n is not None and max_rows is not None and n > max_rows:
        raise ValueError(f"sample size {n} exceeds the allowed maximum {max_rows}")


def sample_exact(df: DataFrame, n: int, key: str, seed: int = 42, max_rows: int | None = None,
                 column: str = "u_sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, those with the smallest (draw, key).

    ``max_rows`` is a caller's cap: asking for more raises ``ValueError`` before any work.
    ``n = 0`` gives no rows.
    """
    check_size(n, max_rows)
    drawn = with_draw(df, key, seed, column=column)
    if n == 0:
        return drawn.limit(0).drop("_bits")
    return _sample_by_threshold(drawn, n, key).drop("_bits")


def _sample_by_threshold(drawn: DataFrame, n: int, key: str) -> DataFrame:
    """Find the histogram bucket holding the n-th draw, keep everything below it
    and the needed rows of that one bucket.  The histogram has 2^16 rows at most."""
    shift = 32 - _HISTOGRAM_BITS
    bucket = F.shiftright(F.col("_bits"), shift)
    counts = (drawn.select(bucket.alias("b")).groupBy("b").count().orderBy("b").collect())
    running = 0
    edge = None
    for row in counts:
        if running + row["count"] >= n:
            edge = row["b"]
            break
        running += row["count"]
    if edge is None:
        return drawn
    below = drawn.where(bucket < F.lit(edge))
    rest = drawn.where(bucket == F.lit(edge)).orderBy("_bits", key).limit(n - running)
    return below.unionByName(rest)
