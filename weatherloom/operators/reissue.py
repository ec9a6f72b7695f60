"""Delivered records brought up to date: which copies of a row to withdraw and which to issue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.parsing import parse_day
from weatherloom.operators.updates import merge_updates
from weatherloom.sources.tables import OBSERVATION_COLUMNS, READING_COLUMNS


def _counted(parts: list[tuple[DataFrame, F.Column]], columns: list[str]) -> DataFrame:
    """Distinct rows of several tables with the sum of what each copy counts, where not zero."""
    both = None
    for rows, sign in parts:
        signed = rows.select(*columns, sign.cast("long").alias("_n"))
        both = signed if both is None else both.unionByName(signed)
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per copy that ``before`` or ``after`` holds more often than the other."""
    columns = before.columns
    found = _counted([(before, F.lit(-1)), (after, F.lit(1))], columns)
    change = F.when(F.col("_n") < 0, "withdraw").otherwise("issue").alias("change")
    return found.select(change, *columns, F.explode(F.sequence(F.lit(1), F.abs("_n")))).drop("col")


def apply_changes(delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """The delivered rows less the withdrawn copies plus the issued ones."""
    sign = F.when(F.col("change") == "withdraw", -1).otherwise(1)
    found = _counted([(delivered, F.lit(1)), (changes, sign)], delivered.columns)
    return found.select(*delivered.columns, F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("col")


def touched_observations(observations: DataFrame, updates: DataFrame, first,
                         last) -> tuple[DataFrame, DataFrame]:
    """Observations of the station-days that merging the updates can change, before and after.

    These are the days of an update and those with repeated rows, which the merge keeps once.
    """
    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_day", parse_day("Date")).where(F.col("_day").between(first, last))

    rows, late = dated(observations), dated(updates)
    # Different rows with equal hashes would only add a station-day that does not change.
    repeated = rows.groupBy("Location", "_day", F.xxhash64(*OBSERVATION_COLUMNS).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1")
    keys = repeated.select("Location", "_day").unionByName(late.select("Location", "_day")).distinct()
    old = (rows.join(keys, ["Location", "_day"], "left_semi").select(*OBSERVATION_COLUMNS)
           .checkpoint(eager=True))
    merged = merge_updates(old, late.drop("_day"))
    new = merged.select(F.col("day").cast("string").alias("Date"),
                        F.col("location").alias("Location"), *READING_COLUMNS)
    return old, new
