"""Runnable forms of the streaming jobs over a folder of input tables.

Each function streams the named table from ``tables_dir`` into a fresh run folder under the
session's ``spark.checkpoint.dir`` (the shared folder the cluster provides), runs until caught
up, and returns the resulting table.  Re-running the underlying job with the same run folder
resumes it; these functions start a new run each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.matching import match_towns, with_coordinates, with_random_day
from weatherloom.operators.spatial import plan_search
from weatherloom.sources.tables import (
    ddl,
    read_codes,
    read_observations,
    read_stations,
    read_towns,
    table_path,
)
from weatherloom.sources.workspace import run_folder
from weatherloom.plans.merged_history import begin_history, merged_history
from weatherloom.plans.records import RECORD_SCHEMA
from weatherloom.streaming import jobs
from weatherloom.streaming.tables import VersionedTable



def table_source(tables_dir: str, table: str) -> str:
    """A glob matching exactly the table's Parquet file or folder.

    The file stream source reads folders and globs; a single-file table is given as a glob so the
    stream takes that file and nothing else of the folder.
    """
    path = table_path(tables_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_observation_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "observation-conditions")
    jobs.run_until_caught_up(jobs.observation_conditions_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/sink", f"{run}/checkpoint"))
    return _read_sink(spark, f"{run}/sink",
                      "location string, date_text string, day date, condition string")


def stream_daily_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "daily-condition-counts")
    jobs.run_until_caught_up(jobs.daily_condition_counts_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/table", f"{run}/checkpoint"))
    return VersionedTable(spark, f"{run}/table", jobs.DAILY_COUNTS_SCHEMA).read()


def stream_latest_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "latest-station-day")
    jobs.run_until_caught_up(jobs.latest_station_day_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/table", f"{run}/checkpoint"))
    return VersionedTable(spark, f"{run}/table", jobs.LATEST_DAY_SCHEMA).read()


def stream_distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "distinct-observations")
    jobs.run_until_caught_up(jobs.distinct_observations_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/sink", f"{run}/checkpoint"))
    return _read_sink(spark, f"{run}/sink", ddl("observations"))


def matched_towns(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Towns with coordinates, their nearest station and random day (the static side of the
    record stream)."""
    towns, stations = read_towns(spark, tables_dir), read_stations(spark, tables_dir)
    valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
    matched = match_towns(valid, stations, plan=plan_search(stations))
    return with_random_day(matched, seed).select("town_id", "latitude", "longitude",
                                                 "station_name", "distance", "day")


def stream_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "weather-records")
    # The static side is computed once per run and read back, not re-derived every batch.
    matched_towns(spark, tables_dir).write.mode("overwrite").parquet(f"{run}/matched")
    matched = spark.read.parquet(f"{run}/matched")
    jobs.run_until_caught_up(jobs.weather_records_stream(
        spark, matched, read_codes(spark, tables_dir), table_source(tables_dir, "observations"),
        f"{run}/sink", f"{run}/checkpoint"))
    return _read_sink(spark, f"{run}/sink", RECORD_SCHEMA)


def stream_update_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "update-delivery-lag")
    jobs.run_until_caught_up(jobs.update_delivery_lag_stream(
        spark, table_source(tables_dir, "observation_updates"), f"{run}/table",
        f"{run}/checkpoint"))
    return VersionedTable(spark, f"{run}/table", jobs.DELIVERY_LAG_SCHEMA).read()


def stream_station_rain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "station-rain-alerts")
    jobs.run_until_caught_up(jobs.station_rain_alerts_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/table", f"{run}/checkpoint"))
    return VersionedTable(spark, f"{run}/table", jobs.RAIN_ALERT_SCHEMA).read()


def stream_monthly_station_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "monthly-station-climate")
    jobs.run_until_caught_up(jobs.monthly_station_climate_stream(
        spark, table_source(tables_dir, "observations"), f"{run}/table", f"{run}/checkpoint"))
    return VersionedTable(spark, f"{run}/table", jobs.MONTHLY_CLIMATE_SCHEMA).read()


def stream_merge_observation_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "merge-observation-updates")
    begin_history(read_observations(spark, tables_dir), f"{run}/history")
    jobs.run_until_caught_up(jobs.merge_updates_stream(
        spark, table_source(tables_dir, "observation_updates"), f"{run}/history",
        f"{run}/checkpoint"))
    return merged_history(spark, f"{run}/history")


def incremental_observation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "incremental-observation-load")
    stations = read_stations(spark, tables_dir)
    for q in jobs.incremental_load_streams(
            spark, stations, table_source(tables_dir, "observations"), f"{run}/loaded",
            f"{run}/quarantine", f"{run}/checkpoint"):
        jobs.run_until_caught_up(q)
    loaded = spark.read.parquet(f"{run}/loaded")
    return loaded.select("station_id", "location", "day", F.col("year").cast("int"), "min_temp",
                         "max_temp", "rainfall", "sunshine", "wind_gust_speed", "humidity_9am",
                         "pressure_9am", "rain_today")
