"""Groups of rows with equal keys, read in bounded pieces by vectorised Python code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.simhash import _join, _runs


def dealt_pieces(rows: DataFrame, key: str, member: str, weight: str, most: int) -> DataFrame:
    """Rows sorted by ``key`` and piece, so that every two members of a key share some piece.

    A key whose members weigh more than ``most`` is cut into chunks, and each pair of chunks is a
    piece of its own, marked ``cut``.  All other keys are one piece.
    """
    heavy = (rows.groupBy(key).agg(F.sum(weight).alias("_all")).where(F.col("_all") > most)
             .select(key, F.ceil(F.col("_all") / most).cast("int").alias("_chunks")))
    cut = rows.join(heavy, key, "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
    own = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    columns = [*rows.columns, "cut"]
    pieces = cut.withColumn("cut", F.col("_chunks") > 1).select(
        *columns, own.alias("_own"), other.alias("_other")).select(
        *columns, F.least("_own", "_other").alias("_a"),
        F.greatest("_own", "_other").alias("_b"))
    return pieces.repartition(key, "_a", "_b").sortWithinPartitions(key, "_a", "_b", member)


def each_run(batches: Iterator[pd.DataFrame],
             key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Whole pieces of ``dealt_pieces``, many at a time, with the place where each begins."""
    keys = [key, "_a", "_b"]
    for rows in _runs(batches, keys):
        values = rows[keys].to_numpy()
        yield rows, np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])


def joined_members(count: int, close: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   block: int = 64) -> np.ndarray:
    """Component of each of ``count`` members as the smallest index in it.

    ``close(rows, columns)`` tells which pairs link.  Members already in one component are not
    compared again, so large groups of copies take far fewer comparisons than they have pairs.
    """
    component = np.arange(count)
    left = np.arange(count)
    while len(left):
        left = left[np.argsort(component[left], kind="stable")]
        rows, own = left[:block], component[left[:block]]
        columns = left[component[left] != own[0]] if (own == own[0]).all() else left
        left = left[block:]
        if len(columns):
            a, b = np.nonzero(close(rows, columns))
            component = _join(component, rows[a], columns[b])
    return component
