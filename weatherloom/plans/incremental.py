"""Restartable and incremental forms of the all-towns record job.

``records_in_slices`` splits the towns into hash slices and commits them one at a time: a run
that stops part way leaves committed slices alone, and the next run redoes only what is not
committed (overwriting a half-written slice).  The expensive shared inputs -- towns matched to
their station and day, and the record-year observations with their derived fields -- are staged
once and committed the same way, so every slice reads the staged tables instead of the raw
history.

``append_new_town_records`` extends an earlier output with the towns it does not contain,
appending new files without rewriting the existing ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.functions.draws import hash_bits
from weatherloom.functions.geo import round_half_away
from weatherloom.operators.matching import RECORD_SEED, match_towns, with_coordinates, with_random_day
from weatherloom.operators.observations import attach_codes, observations_between, with_record_fields
from weatherloom.operators.spatial import plan_search
from weatherloom.plans.records import (
    RECORD_SCHEMA,
    _record_days,
    generate_weather,
)

DEFAULT_SLICES = 8


class Progress:
    """Names of committed steps, kept as a small Parquet table beside the output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self) -> set[str]:
        try:
            rows = self.spark.read.schema("step string").parquet(self.path).collect()
        except AnalysisException:
            return set()
        return {r["step"] for r in rows}

    def commit(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], "step string").coalesce(1) \
            .write.mode("append").parquet(self.path)


def _slice_of(key: str, slices: int, seed: int) -> F.Column:
    return F.pmod(hash_bits(seed, "slice", key), F.lit(slices)).cast("int")


def records_in_slices(spark: SparkSession, towns: DataFrame, stations: DataFrame,
                      observations: DataFrame, codes: DataFrame, output: str,
                      slices: int = DEFAULT_SLICES, seed: int = RECORD_SEED,
                      stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the all-towns record job into ``output`` and return its committed rows.

    ``stop_after`` ends the run after that many newly committed slices, as an interruption
    would; calling again with the same arguments continues.
    """
    progress = Progress(spark, f"{output}/_progress")
    done = progress.done()
    settings = f"slices={slices},seed={seed}"
    if done and settings not in done:
        raise ValueError(f"{output} was begun with other settings than {settings}")
    if not done:
        progress.commit(settings)
    matched_path, obs_path = f"{output}/_stage/matched", f"{output}/_stage/observations"
    if "matched" not in done:
        valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
        matched = with_random_day(match_towns(valid, stations, plan=plan_search(stations)), seed)
        (matched.select("town_id", "latitude", "longitude", "station_name", "distance", "day")
         .withColumn("slice", _slice_of("town_id", slices, seed))
         .write.mode("overwrite").partitionBy("slice").parquet(matched_path))
        progress.commit("matched")
    if "observations" not in done:
        first, last = _record_days()
        obs = with_record_fields(observations_between(observations, first, last)).select(
            F.col("Location").alias("_loc"), F.col("day").alias("_day"), "condition",
            "avg_temp", "temp_imputed", "pressure", "humidity")
        obs.write.mode("overwrite").parquet(obs_path)
        progress.commit("observations")
    staged_obs = spark.read.parquet(obs_path)
    newly = 0
    for s in range(slices):
        step = f"slice={s}"
        if step in done:
            continue
        if stop_after is not None and newly >= stop_after:
            break
        part = spark.read.parquet(matched_path).where(F.col("slice") == s)
        joined = part.join(staged_obs, (F.col("station_name") == F.col("_loc"))
                           & (F.col("day") == F.col("_day"))).drop("_loc", "_day")
        records = attach_codes(joined, codes).select(
            "town_id", "code", round_half_away("latitude", 2).alias("latitude"),
            round_half_away("longitude", 2).alias("longitude"), "day", "condition", "avg_temp",
            "temp_imputed", "pressure", "humidity", "station_name", "distance")
        records.write.mode("overwrite").parquet(f"{output}/records/slice={s}")
        progress.commit(step)
        newly += 1
    return committed_records(spark, output)


def committed_records(spark: SparkSession, output: str) -> DataFrame:
    """Rows of the committed slices only (a half-written slice is never read)."""
    done = sorted(int(s.split("=")[1]) for s in Progress(spark, f"{output}/_progress").done()
                  if s.startswith("slice="))
    if not done:
        return spark.createDataFrame([], RECORD_SCHEMA)
    paths = [f"{output}/records/slice={s}" for s in done]
    return spark.read.schema(RECORD_SCHEMA).parquet(*paths)


def append_new_town_records(spark: SparkSession, towns: DataFrame, stations: DataFrame,
                            observations: DataFrame, codes: DataFrame, output: str,
                            seed: int = RECORD_SEED) -> DataFrame:
    """Append records for towns whose town_id has no record in ``output``; return those rows.

    Towns dropped earlier (no observation or code) have no record, so they are tried again.
    """
    earlier = spark.read.schema(RECORD_SCHEMA).parquet(output).select("town_id").distinct()
    new_towns = towns.join(earlier, "town_id", "left_anti")
    added = generate_weather(new_towns, stations, observations, codes, n=None, seed=seed)
    # The new rows are written once to a fresh staging folder, so the returned table is fixed
    # and the append copies exactly those rows; nothing already in the output is touched.
    staged = f"{output}/_appending-{uuid.uuid4().hex}"
    added.write.mode("errorifexists").parquet(staged)
    appended = spark.read.schema(RECORD_SCHEMA).parquet(staged)
    appended.write.mode("append").parquet(output)
    return appended
