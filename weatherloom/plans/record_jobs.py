"""Jobs around the weather-record generator."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.functions.conditions import CONDITION_LABELS
from weatherloom.functions.draws import RECORD_DAY_SPREAD
from weatherloom.operators.matching import (
    RECORD_SEED,
    match_towns,
    with_coordinates,
    with_random_day,
)
from weatherloom.operators.observations import observations_between
from weatherloom.operators.plausibility import implausible_readings, monthly_envelope
from weatherloom.operators.reissue import apply_changes, record_changes, touched_observations
from weatherloom.functions.parsing import parse_number
from weatherloom.plans.observation_jobs import loaded_readings
from weatherloom.plans.station_store import observations_of_stations, write_by_station
from weatherloom.plans.incremental import DEFAULT_SLICES, records_in_slices
from weatherloom.sources.workspace import run_folder
from weatherloom.operators.sampling import check_size
from weatherloom.operators.spatial import nearest_stations, plan_search, stations_within
from weatherloom.plans.records import (
    RECORD_SAMPLE_SIZE,
    _record_days,
    daily_weather,
    generate_weather,
    records_from_matches,
    records_of_all_days,
    write_records,
)
from weatherloom.sources.sinks import read_lines, write_table, written_table
from weatherloom.sources.tables import (
    OBSERVATION_COLUMNS,
    read_codes,
    read_observations,
    read_stations,
    read_towns,
    read_updates,
)

EXAMPLE_DAY = _dt.date(2016, 7, 14)
IDW_NEIGHBOURS = 3
RECORD_YEAR_START = _dt.date(2016, 1, 1)
RECORD_YEAR_DAYS = 365  # days that a draw can reach


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_towns(spark, tables_dir), read_stations(spark, tables_dir),
            read_observations(spark, tables_dir), read_codes(spark, tables_dir))


def _delivered(records: DataFrame, output: str, single_file: bool) -> DataFrame:
    """The records, computed once, after their lines replaced what ``output`` held."""
    made = records.checkpoint(eager=True)
    write_records(made, output, single_file=single_file)
    return made


def generate_weather_records(spark: SparkSession, tables_dir: str, n: int = RECORD_SAMPLE_SIZE,
                             seed: int = RECORD_SEED, max_rows: int | None = None,
                             output: str | None = None) -> DataFrame:
    """Records for ``n`` reproducibly sampled towns, also delivered as one text file.

    The lines replace the folder ``output``, by default a new run folder.
    """
    check_size(n, max_rows)  # before any table is opened
    records = generate_weather(*_inputs(spark, tables_dir), n=n, seed=seed, max_rows=max_rows)
    return _delivered(records, output or run_folder(spark, "sample-records"), single_file=True)


def weather_record_lines(spark: SparkSession, tables_dir: str,
                         output: str | None = None) -> DataFrame:
    """The text lines that ``generate_weather_records`` delivers, read from their file."""
    output = output or run_folder(spark, "sample-records")
    generate_weather_records(spark, tables_dir, output=output)
    return read_lines(spark, output)


def _all_town_records(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED) -> DataFrame:
    return generate_weather(*_inputs(spark, tables_dir), n=None, seed=seed)


def generate_weather_all_towns(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED,
                               output: str | None = None) -> DataFrame:
    """Records for every town with coordinates, also delivered as text in many files.

    The lines replace the folder ``output``, by default a new run folder.
    """
    return _delivered(_all_town_records(spark, tables_dir, seed),
                      output or run_folder(spark, "all-records"), single_file=False)


def town_weather_on_day(spark: SparkSession, tables_dir: str,
                        day: _dt.date = EXAMPLE_DAY) -> DataFrame:
    """Records for every town on one chosen day."""
    return generate_weather(*_inputs(spark, tables_dir), n=None, fixed_day=day)


def town_daily_weather_2016(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for every town on every day of 2016 its nearest station reported."""
    return daily_weather(*_inputs(spark, tables_dir))


def condition_mix_of_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition label of an all-towns run: records, default temperatures, pressures of
    1001 and the mean temperature."""
    records = _all_town_records(spark, tables_dir)
    return records.groupBy("condition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("temp_imputed")).alias("default_temps"),
        F.count_if(F.col("pressure") == 1001).alias("pressure_1001"),
        F.avg("avg_temp").alias("mean_avg_temp"))


def town_day_observation(spark: SparkSession, tables_dir: str,
                         seed: int = RECORD_SEED) -> DataFrame:
    """Raw observation text of each town's nearest station on the town's random day."""
    towns, stations, obs, _ = _inputs(spark, tables_dir)
    matched = match_towns(towns.select("town_id", "latitude", "longitude"), stations)
    dated = with_random_day(matched, seed).select("town_id", "station_name", "day")
    first, last = _record_days()
    o = observations_between(obs, first, last).select(
        F.col("Location").alias("_loc"), F.col("day").alias("_day"), "MinTemp", "MaxTemp",
        "Rainfall", "Sunshine", "WindGustSpeed", "Humidity9am", "Pressure9am", "RainToday")
    cond = (F.col("station_name") == F.col("_loc")) & (F.col("day") == F.col("_day"))
    return dated.join(o, cond).drop("_loc", "_day")


def record_drop_report(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED) -> DataFrame:
    """Where the all-towns job loses towns: no coordinates, no station, no observation on the
    day, no code, or kept (with the records the kept towns yield)."""
    towns, stations, obs, codes = _inputs(spark, tables_dir)
    valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
    matched = with_random_day(match_towns(valid, stations), seed).select(
        "town_id", "station_name", "day")
    first, last = _record_days()
    obs_counts = (observations_between(obs, first, last)
                  .groupBy(F.col("Location").alias("station_name"), "day")
                  .agg(F.count(F.lit(1)).alias("_obs")))
    code_counts = codes.groupBy(F.col("location_name").alias("station_name")).agg(
        F.count(F.lit(1)).alias("_codes"))
    placed = (towns.select("town_id", "latitude", "longitude").join(matched, "town_id", "left")
              .checkpoint(eager=True))
    # Towns without a station look nothing up: their null keys would all meet in one task.
    found = (placed.where(F.col("station_name").isNotNull())
             .join(obs_counts, ["station_name", "day"], "left")
             .join(code_counts, "station_name", "left"))
    staged = found.unionByName(placed.where(F.col("station_name").isNull()),
                               allowMissingColumns=True)
    stage = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates")
             .when(F.col("station_name").isNull(), "no_station")
             .when(F.col("_obs").isNull(), "no_observation")
             .when(F.col("_codes").isNull(), "no_code")
             .otherwise("kept"))
    yielded = F.when(stage == "kept", F.col("_obs") * F.col("_codes")).otherwise(F.lit(0))
    return (staged.select(stage.alias("stage"), yielded.alias("_rec"))
            .groupBy("stage").agg(F.count(F.lit(1)).alias("towns"),
                                  F.sum("_rec").cast("bigint").alias("records")))


def nearest_station_with_data(spark: SparkSession, tables_dir: str,
                              seed: int = RECORD_SEED) -> DataFrame:
    """For each town, the nearest station that reported on the town's random day, with that
    station's rank among all stations.

    The search matches towns and station-days on the day, so only stations that reported that
    day are candidates; the rank is then the number of stations (with coordinates) strictly
    ahead of the chosen one in (distance, name) order, found with the same grid search.
    """
    towns, stations, obs, _ = _inputs(spark, tables_dir)
    first, last = _record_days()
    dated = with_random_day(with_coordinates(towns).select("town_id", "latitude", "longitude"),
                            seed).select("town_id", "latitude", "longitude", "day")
    reported = (observations_between(obs, first, last)
                .select(F.col("Location").alias("station_name"), "day").distinct())
    # Station-days feed three branches of the search (sizing, cell arrays, fallback) and the
    # matches feed two; both are checkpointed once so the history is scanned once.
    station_days = stations.join(reported, "station_name").checkpoint(eager=True)
    chosen = nearest_stations(dated, station_days, match_on=("day",),
                              plan=plan_search(station_days, match_on=("day",))
                              ).checkpoint(eager=True)
    ranked = _rank_of_choice(chosen, stations)
    return ranked.select("town_id", "day", "station_id", "rank", "distance")


def _rank_of_choice(chosen: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank of the chosen station among all stations for its town: 1 + the number of stations
    ahead of it in (distance, station_name, station_id) order.

    Stations ahead lie within the town's own chosen distance, so a range join whose radius is
    per town finds them without forming the product.
    """
    per_town = chosen.select("town_id", "latitude", "longitude",
                             F.col("station_id").alias("_c_id"),
                             F.col("station_name").alias("_c_name"),
                             F.col("distance").alias("_c_d"))
    near = stations_within(per_town, stations, radius_column="_c_d")
    ahead = near.where(
        (F.col("distance") < F.col("_c_d"))
        | ((F.col("distance") == F.col("_c_d"))
           & ((F.col("station_name") < F.col("_c_name"))
              | ((F.col("station_name") == F.col("_c_name"))
                 & (F.col("station_id") < F.col("_c_id"))))))
    counts = ahead.groupBy("town_id").agg(F.count(F.lit(1)).alias("_ahead"))
    return (chosen.join(counts, "town_id", "left")
            .withColumn("rank", (F.coalesce(F.col("_ahead"), F.lit(0)) + 1).cast("int")))


def idw_town_temperature(spark: SparkSession, tables_dir: str, day: _dt.date = EXAMPLE_DAY,
                         neighbours: int = IDW_NEIGHBOURS) -> DataFrame:
    """Inverse-distance weighted maximum temperature of every town on ``day`` from its nearest
    stations that reported a maximum that day (weights 1 / max(distance, 1))."""
    towns, stations, obs, _ = _inputs(spark, tables_dir)
    values = (observations_between(obs, day, day).select(*OBSERVATION_COLUMNS).distinct()
              .select(F.col("Location").alias("station_name"), parse_number("MaxTemp").alias("v"))
              .groupBy("station_name").agg(F.avg("v").alias("value"))
              .where(F.col("value").isNotNull()))
    reporting = stations.join(values, "station_name")
    near = nearest_stations(with_coordinates(towns).select("town_id", "latitude", "longitude"),
                            reporting, k=neighbours)
    near = near.join(values, "station_name")
    w = F.lit(1.0) / F.greatest(F.col("distance"), F.lit(1)).cast("double")
    return near.groupBy("town_id").agg(
        F.count(F.lit(1)).cast("int").alias("stations_used"),
        (F.sum(w * F.col("value")) / F.sum(w)).alias("max_temp"))


def weather_records_restart(spark: SparkSession, tables_dir: str,
                            slices: int = DEFAULT_SLICES) -> DataFrame:
    """The all-towns job committed slice by slice into a new run folder; see ``incremental``."""
    output = run_folder(spark, "records-in-slices")
    return records_in_slices(spark, *_inputs(spark, tables_dir), output, slices=slices)


def records_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated records per state and month with their conditions, beside the expected towns.

    Record days are drawn unevenly, so the expected number of a month adds up the chances of its
    days.  Every state with a usable town has all twelve months.
    """
    towns = with_coordinates(read_towns(spark, tables_dir)).select("town_id", "state_code")
    days = [RECORD_YEAR_START + _dt.timedelta(d) for d in range(RECORD_YEAR_DAYS)]
    draws = [d % RECORD_YEAR_DAYS for d in range(RECORD_DAY_SPREAD)]
    chance = [sum(days[d].month == m for d in draws) / RECORD_DAY_SPREAD for m in range(1, 13)]
    labels = {name.lower().replace(" ", "_"): name for name in CONDITION_LABELS}

    per_state = towns.groupBy("state_code").agg(F.count(F.lit(1)).alias("_towns"))
    expected = per_state.select("state_code", F.posexplode(F.array(*map(F.lit, chance))).alias(
        "_m", "_chance"), "_towns").select(
        "state_code", (F.col("_m") + 1).alias("month"),
        (F.col("_towns") * F.col("_chance")).alias("expected_towns"))
    drawn = with_random_day(towns).groupBy("state_code", F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("drawn_towns"))
    made = _all_town_records(spark, tables_dir).select("town_id", "day", "condition")
    records = made.join(towns, "town_id").groupBy("state_code", F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("condition") == label).alias(name) for name, label in labels.items()])
    counts = ["drawn_towns", "records", *labels]
    rows = expected.unionByName(drawn, allowMissingColumns=True).unionByName(
        records, allowMissingColumns=True)
    return rows.groupBy("state_code", "month").agg(
        F.max("expected_towns").alias("expected_towns"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def reissued_weather_records(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED,
                             delivered: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Record copies to withdraw and to issue after late corrections to the history.

    Only the station-days that the corrections can change are computed again.  ``delivered`` names
    the table of an earlier all-towns run; without it, that run is made first.  The table with the
    changes applied is written to ``output``, by default in a new run folder.
    """
    folder = run_folder(spark, "reissue")
    towns, stations, obs, codes = _inputs(spark, tables_dir)
    if delivered is None:
        delivered = f"{folder}/delivered"
        write_table(generate_weather(towns, stations, obs, codes, n=None, seed=seed), delivered)
    valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
    dated = with_random_day(match_towns(valid, stations), seed).checkpoint(eager=True)
    days = _record_days()
    before, after = (records_from_matches(dated, rows, codes, *days) for rows in
                     touched_observations(obs, read_updates(spark, tables_dir), *days))
    changes = record_changes(before, after).checkpoint(eager=True)
    write_table(apply_changes(spark.read.parquet(delivered), changes), output or f"{folder}/updated",
                mode="errorifexists")
    return changes


def implausible_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-towns records with a reading that their station never had in that calendar month.

    The monthly extremes are written as a table of their own, for use with other runs.
    """
    envelope = written_table(monthly_envelope(loaded_readings(spark, tables_dir)),
                             f"{run_folder(spark, 'envelope')}/months")
    return implausible_readings(_all_town_records(spark, tables_dir), envelope)


def town_weather_history(spark: SparkSession, tables_dir: str, town_id: int | None = None,
                         history: str | None = None) -> DataFrame:
    """Records of one town for every day its nearest station ever reported.

    ``history`` names a table of ``write_by_station``, of which a report reads one partition; without
    it, the table is written first.  By default the town is the one with the smallest id that has
    coordinates.  An unknown town, or one without coordinates, has no rows.
    """
    towns, stations, obs, codes = _inputs(spark, tables_dir)
    if history is None:
        history = f"{run_folder(spark, 'history-by-station')}/observations"
        write_by_station(obs, history)
    towns = with_coordinates(towns)
    chosen = (towns.orderBy("town_id").limit(1) if town_id is None
              else towns.where(F.col("town_id") == town_id))
    matched = match_towns(chosen.select("town_id", "latitude", "longitude"), stations)
    found = matched.checkpoint(eager=True)
    names = [row["station_name"] for row in found.select("station_name").distinct().collect()]
    return records_of_all_days(found, observations_of_stations(spark, history, names), codes)
