"""The observation history kept current: updates replace only the years that they touch.

The table is partitioned by year.  Rows of an update keep the time it was delivered, and deleted
station-days stay as markers, so that an older update arriving later changes nothing.  A merge first
writes the changed years beside the table and notes the step, then puts them in place; whatever stops
it, running the same step again finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.observations import packed_texts, unpacked_texts
from weatherloom.operators.updates import (
    MERGED_COLUMNS,
    keyed_history,
    newer_winners,
    winning_updates,
)
from weatherloom.plans.incremental import Progress
from weatherloom.sources.tables import READING_COLUMNS

STORED_SCHEMA = ("location string, day date, change string, "
                 + ", ".join(f"`{c}` string" for c in READING_COLUMNS)
                 + ", delivered_at timestamp_ntz, update_id bigint, year int")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
YEARS_AT_ONCE = 32  # rows of further years are sorted
OBSERVED = "observation"  # what the column ``change`` says for a row that no update brought


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def _write_by_year(rows: DataFrame, path: str, mode: str = "overwrite",
                   partitions: str = "static") -> None:
    """Write the rows partitioned by year; ``dynamic`` overwrites only the years that they have.

    Each task keeps the files of several years open, so it need not sort its rows by year first.
    """
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, YEARS_AT_ONCE)
    try:
        (rows.write.mode(mode).option("partitionOverwriteMode", partitions)
         .partitionBy("year").parquet(path))
    finally:
        conf.set(OPEN_FILES, before)


def _replace_years(rows: DataFrame, path: str) -> None:
    _write_by_year(rows, path, partitions="dynamic")


def _as_observed(rows: DataFrame) -> DataFrame:
    """Rows that no update brought, with all columns of the table."""
    return rows.withColumns({
        "change": F.lit(OBSERVED), "delivered_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"), "year": F.year("day")})


def begin_history(observations: DataFrame, path: str) -> None:
    """Write the distinct observations with a valid day as a new table."""
    rows = _as_observed(keyed_history(observations))
    _write_by_year(rows, path, mode="errorifexists")


def merge_into_history(path: str, updates: DataFrame, step: str) -> None:
    """Apply updates to the table at ``path``; a ``step`` applied before changes nothing.

    Files of years without an update stay as they are.
    """
    spark = updates.sparkSession
    progress = Progress(spark, f"{path}-steps")
    done, changed = progress.done(), f"{path}-changed"
    if f"merged {step}" in done:
        return
    if f"ready {step}" not in done:
        incoming = winning_updates(updates).checkpoint(eager=True)
        years = [r[0] for r in incoming.select(F.year("day")).distinct().collect()]
        if not years:
            return
        current = _stored(spark, path).where(F.col("year").isin(years))
        known = current.where(F.col("change") != OBSERVED)
        observed = current.where(F.col("change") == OBSERVED).select(
            "location", "day", packed_texts(READING_COLUMNS).alias("_readings"))
        kept = observed.join(incoming.select("location", "day"), ["location", "day"], "left_anti")
        merged = _as_observed(unpacked_texts(kept, "_readings", READING_COLUMNS)).unionByName(
            newer_winners(known, incoming).withColumn("year", F.year("day")))
        _write_by_year(merged, changed)
        progress.commit(f"ready {step}")
    _replace_years(_stored(spark, changed), path)
    progress.commit(f"merged {step}")


def merged_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as it stands, each row with its source."""
    source = F.when(F.col("change") == OBSERVED, OBSERVED).otherwise("update")
    return (_stored(spark, path).where(F.col("change") != "delete").withColumn("source", source)
            .select(*MERGED_COLUMNS))
