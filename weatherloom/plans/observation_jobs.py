"""Jobs over the observation history: parsing, labels, loading, merging and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.functions.conditions import mean_temperature
from weatherloom.functions.formatting import RECORD_TIME_ZONE, local_midnight_stamp
from weatherloom.functions.parsing import parse_day, parse_number
from weatherloom.operators import history
from weatherloom.operators.codes import code_conflicts, station_codes as codes_of_stations
from weatherloom.operators.codes import stations_without_code as uncoded_stations
from weatherloom.operators.loading import classify_observations, loaded_rows, quarantined_rows
from weatherloom.operators.neighbours import (
    LENT_READINGS,
    daily_values,
    neighbour_error,
    without_gaps,
)
from weatherloom.operators.observations import (
    PARSED_PREFIX,
    PARSED_READINGS,
    condition_of_parsed,
    counted_rows,
    distinct_rows,
    parse_measures,
    with_parsed,
    with_record_fields,
)
from weatherloom.operators.simulation import one_row_per_day, simulated_days
from weatherloom.operators.spatial import nearest_reporting
from weatherloom.operators.updates import history_versions
from weatherloom.plans.merged_history import begin_history, merge_into_history, merged_history
from weatherloom.sources.sinks import written_table
from weatherloom.sources.tables import (
    READING_COLUMNS,
    read_codes,
    read_observations,
    read_stations,
    read_updates,
)
from weatherloom.sources.workspace import run_folder


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir)


def parsed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with its day and the record job's readings parsed."""
    return parse_measures(_obs(spark, tables_dir))


def observation_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation labelled with its sky condition."""
    p = parse_measures(_obs(spark, tables_dir))
    return p.select("location", "date_text", "day", condition_of_parsed().alias("condition"))


def observation_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's mean temperature (20 where a reading is missing)."""
    f = with_record_fields(with_parsed(_obs(spark, tables_dir)))
    return f.select(F.col("Location").alias("location"), F.col("Date").alias("date_text"), "day",
                    "avg_temp", "temp_imputed")


def imputed_pressure_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's 9am pressure and humidity, filled with the job's constants."""
    f = with_record_fields(with_parsed(_obs(spark, tables_dir)))
    return f.select(F.col("Location").alias("location"), F.col("Date").alias("date_text"), "day",
                    "pressure", "pressure_filled", "humidity", "humidity_filled")


def observation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Date text, its parsed day and how many rows carry it."""
    counts = _obs(spark, tables_dir).groupBy(F.col("Date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select("date_text", parse_day("date_text").alias("day"), "row_count")


def record_timestamps(spark: SparkSession, tables_dir: str,
                      tz: str = RECORD_TIME_ZONE) -> DataFrame:
    """Each distinct valid day rendered as local midnight with its UTC offset."""
    days = (_obs(spark, tables_dir).select(parse_day("Date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    return days.select("day", local_midnight_stamp("day", tz).alias("stamp"))


def station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with their airport codes by exact name."""
    return codes_of_stations(read_stations(spark, tables_dir), read_codes(spark, tables_dir))


def airport_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes shared by several stations and stations with several codes."""
    return code_conflicts(read_codes(spark, tables_dir))


def stations_without_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations the exact-name code lookup cannot serve."""
    return uncoded_stations(read_stations(spark, tables_dir), read_codes(spark, tables_dir))


def distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct observation rows with the number of input copies of each."""
    return counted_rows(_obs(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_observations(_obs(spark, tables_dir), read_stations(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str,
                 folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the typed history, partitioned by year, and beside it the rows the load rejects.

    Returns both tables as written under ``folder``, by default a new run folder.
    """
    folder = folder or run_folder(spark, "history")
    rows = _classified(spark, tables_dir)
    return (written_table(loaded_rows(rows), f"{folder}/observations", "year"),
            written_table(quarantined_rows(rows), f"{folder}/quarantine"))


def load_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station-day rows of the observations that have a valid day and a known station."""
    return load_history(spark, tables_dir)[0]


def observation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations the load rejects, with the reason."""
    return load_history(spark, tables_dir)[1]


def merge_observation_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table after the late deliveries and corrections were merged into it."""
    path = f"{run_folder(spark, 'merged-history')}/observations"
    begin_history(_obs(spark, tables_dir), path)
    merge_into_history(path, read_updates(spark, tables_dir), "all updates")
    return merged_history(spark, path)


def condition_counts_by_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.condition_counts_by_month(_obs(spark, tables_dir))


def monthly_station_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_climate(_obs(spark, tables_dir))


def annual_rainfall_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.annual_rainfall(_obs(spark, tables_dir))


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.missing_shares(_obs(spark, tables_dir))


def station_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.day_gaps(_obs(spark, tables_dir), read_stations(spark, tables_dir))


def observation_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.key_conflicts(_obs(spark, tables_dir))


def longest_dry_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.longest_dry_spells(_obs(spark, tables_dir))


def rolling_7day_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_rainfall(_obs(spark, tables_dir), days=7)


def temperature_extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.temperature_extremes(_obs(spark, tables_dir))


def hottest_days_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hottest_days(_obs(spark, tables_dir), top=10)


def rain_tomorrow_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rain_tomorrow_agreement(_obs(spark, tables_dir))


def observation_range_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.range_outliers(_obs(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per station (distinct rows)."""
    p = distinct_rows(_obs(spark, tables_dir), "Location", "Date", "MaxTemp").select(
        "Location", parse_day("Date").alias("day"), parse_number("MaxTemp").alias("max_temp"))
    p = p.where(F.col("day").isNotNull() & F.col("max_temp").isNotNull())
    q = F.percentile_approx("max_temp", [0.5, 0.9], accuracy)
    return (p.groupBy(F.col("Location").alias("location"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_reporting_stations_per_day(spark: SparkSession, tables_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct stations reporting each day (HyperLogLog++)."""
    o = _obs(spark, tables_dir).select("Location", parse_day("Date").alias("day"))
    return (o.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("Location", rsd).alias("stations")))


def approx_condition_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each condition label over all rows.

    One partial aggregate counts every row; reading a sample would scan the same files.
    """
    labelled = parse_measures(_obs(spark, tables_dir)).select(
        condition_of_parsed().alias("condition"))
    counts = labelled.groupBy("condition").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())  # one row per label
    return counts.select("condition", (F.col("_n") / total).alias("share"))


def loaded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct observations that load: station, day, parsed readings, condition and mean
    temperature."""
    used = distinct_rows(_obs(spark, tables_dir), "Date", "Location", "RainToday",
                         *[raw for _, raw in PARSED_READINGS])
    rows = classify_observations(used, read_stations(spark, tables_dir)).where("reason is null")
    readings = [F.col(PARSED_PREFIX + name).alias(name) for _, name, _, _ in history.READING_RANGES]
    return rows.select(
        "station_id", F.col("Location").alias("station_name"), "day", *readings,
        condition_of_parsed(PARSED_PREFIX).alias("condition"),
        mean_temperature("MinTemp", "MaxTemp").alias("avg_temp"))


def station_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month, means of the readings over all years."""
    return history.climate_normals(loaded_readings(spark, tables_dir))


def gap_filled_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station and day from its first to its last, with missing readings lent by the
    nearest station that has them."""
    return without_gaps(daily_values(loaded_readings(spark, tables_dir)),
                        read_stations(spark, tables_dir))


def nearest_station_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's weather is from that of its nearest other station."""
    return neighbour_error(loaded_readings(spark, tables_dir), read_stations(spark, tables_dir))


def observation_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the observation history ever held, with the time it was valid."""
    return history_versions(_obs(spark, tables_dir), read_updates(spark, tables_dir))


def weather_of_rows(rows: DataFrame, stations: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Each row's weather on its own day, from the nearest station that reported then.

    ``rows`` has a unique ``key``, latitude, longitude and day, and ``loaded`` the rows of
    ``loaded_readings``.  No row is lost: without a place, a day or a reporting station its weather is
    null.  The condition is the most frequent one of the station's day, ties to the first by name.
    """
    labels = (loaded.groupBy("station_id", "day", "condition").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("station_id", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), "condition"))
                                                .alias("_c")))
    daily = (daily_values(loaded).join(labels, ["station_id", "day"])
             .select("station_id", "day", *LENT_READINGS, F.col("_c.condition").alias("condition"))
             .checkpoint(eager=True))
    # Many rows share a place and day, which is searched once.
    spots = rows.select("latitude", "longitude", "day").dropna().distinct()
    found = nearest_reporting(spots, stations, daily).join(daily, ["station_id", "day"])
    return rows.join(found, ["latitude", "longitude", "day"], "left").select(
        key, "day", "station_id", "distance", *LENT_READINGS, "condition")


def simulated_station_year(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """A made-up year per station whose days copy history days that follow plausibly on each other."""
    readings = [*(name for name, _ in PARSED_READINGS), "rain_today"]
    loaded = _classified(spark, tables_dir).where("reason is null").withColumn(
        "condition", condition_of_parsed(PARSED_PREFIX))
    picked = one_row_per_day(loaded, READING_COLUMNS, ["condition", *(PARSED_PREFIX + r for r in readings)])
    # Used twice, to choose the days and to copy them.
    history = written_table(picked, f"{run_folder(spark, 'simulated-year')}/history")
    source = history.select("station_id", F.col("day").alias("source_day"), "condition",
                            *[F.col(PARSED_PREFIX + r).alias(r) for r in readings])
    return (simulated_days(history, year).join(source, ["station_id", "source_day"])
            .select("station_id", "day", "source_day", "condition", *readings))
