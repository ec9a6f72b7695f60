"""The weather-record job: towns -> nearest station -> random day -> observation -> record.

``generate_weather`` returns typed records; ``record_lines`` renders them as the delivered
pipe-separated text and ``write_records`` writes the file.  Variants cover every valid town, one
fixed day for all towns and every day of 2016.

Plan shape: the towns are matched by the grid search; the observation history is pruned to the needed
columns and to the record year at the Parquet scan, parsed, and equi-joined with the matched towns on
(station name, day), then with the codes.  Spark broadcasts whichever side is small enough.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.draws import RECORD_DAY_COUNT, RECORD_YEAR_START
from weatherloom.functions.formatting import RECORD_TIME_ZONE, record_line
from weatherloom.functions.geo import round_half_away
from weatherloom.operators.matching import RECORD_SEED, match_towns, with_coordinates, with_random_day
from weatherloom.operators.observations import (
    attach_codes,
    observations_between,
    with_parsed,
    with_record_fields,
)
from weatherloom.operators.sampling import sample_exact
from weatherloom.operators.skew import join_in_parts
from weatherloom.operators.spatial import plan_search
from weatherloom.sources.sinks import write_lines

RECORD_SAMPLE_SIZE = 400

RECORD_SCHEMA = ("town_id bigint, code string, latitude double, longitude double, day date, "
                 "condition string, avg_temp double, temp_imputed boolean, pressure double, "
                 "humidity double, station_name string, distance int")
RECORD_COLUMNS = ("town_id", "code", "latitude", "longitude", "day", "condition", "avg_temp",
                  "temp_imputed", "pressure", "humidity", "station_name", "distance")


def _record_days(first: _dt.date | None = None, days: int | None = None):
    first = first or RECORD_YEAR_START
    last = first + _dt.timedelta(days=(days or RECORD_DAY_COUNT) - 1)
    return first, last


def _as_records(joined: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the codes to towns joined with their observations and select the record columns."""
    return attach_codes(joined, codes).select(
        "town_id", "code",
        round_half_away("latitude", 2).alias("latitude"),
        round_half_away("longitude", 2).alias("longitude"),
        "day", "condition", "avg_temp", "temp_imputed", "pressure", "humidity",
        "station_name", "distance",
    )


def records_of_all_days(matched: DataFrame, observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Records of a few matched towns for every valid day of the given observations."""
    obs = with_record_fields(with_parsed(observations)).where("day is not null").select(
        F.col("Location").alias("_loc"), "day", "condition", "avg_temp", "temp_imputed", "pressure",
        "humidity")
    return _as_records(matched.join(obs, F.col("station_name") == F.col("_loc")).drop("_loc"), codes)


def records_from_matches(dated: DataFrame, observations: DataFrame, codes: DataFrame,
                         first: _dt.date, last: _dt.date, by_day: bool = True) -> DataFrame:
    """Join matched towns to their station's observations and codes and derive the fields.

    ``dated`` has town_id, latitude, longitude, station_name, distance and, when ``by_day``,
    ``day``.  Without ``by_day`` every observation day of the station in [first, last] is used.
    """
    obs = with_record_fields(observations_between(observations, first, last))
    obs = obs.select(F.col("Location").alias("_loc"), F.col("day").alias("_day"), "condition",
                     "avg_temp", "temp_imputed", "pressure", "humidity")
    towns = dated.select("town_id", "latitude", "longitude", "station_name", "distance",
                         *(["day"] if by_day else []))
    if by_day:
        cond = (F.col("station_name") == F.col("_loc")) & (F.col("day") == F.col("_day"))
        joined = towns.join(obs, cond, "inner").drop("_loc", "_day")
    else:
        # A station that serves many towns meets all of them on each of its days.
        joined = (join_in_parts(towns.checkpoint(eager=True), obs, "station_name", "_loc", "_day")
                  .withColumnRenamed("_day", "day").drop("_loc"))
    return _as_records(joined, codes)


def generate_weather(towns: DataFrame, stations: DataFrame, observations: DataFrame,
                     codes: DataFrame, n: int | None = RECORD_SAMPLE_SIZE, seed: int = RECORD_SEED,
                     max_rows: int | None = None, fixed_day: _dt.date | None = None) -> DataFrame:
    """Weather records for ``n`` sampled towns (``n=None``: every town with coordinates).

    A town whose station has no observation on its day, or no airport code, yields no record;
    repeated observation or code rows repeat it.  ``fixed_day`` gives every town that day
    instead of its random one.
    """
    if max_rows is not None and n is not None and n > max_rows:
        raise ValueError(f"sample size {n} exceeds the allowed maximum {max_rows}")
    valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
    chosen = valid if n is None else sample_exact(valid, n, "town_id", seed).drop("u_sample")
    matched = match_towns(chosen, stations, plan=plan_search(stations))
    if fixed_day is None:
        dated = with_random_day(matched, seed)
        first, last = _record_days()
    else:
        dated = matched.withColumn("day", F.lit(fixed_day))
        first = last = fixed_day
    return records_from_matches(dated, observations, codes, first, last)


def daily_weather(towns: DataFrame, stations: DataFrame, observations: DataFrame,
                  codes: DataFrame, first: _dt.date = RECORD_YEAR_START,
                  last: _dt.date = _dt.date(2016, 12, 31)) -> DataFrame:
    """Records for every town with coordinates on every day in [first, last] its station
    reported."""
    valid = with_coordinates(towns).select("town_id", "latitude", "longitude")
    matched = match_towns(valid, stations, plan=plan_search(stations))
    return records_from_matches(matched, observations, codes, first, last, by_day=False)


def record_lines(records: DataFrame, tz: str = RECORD_TIME_ZONE) -> DataFrame:
    """The delivered text: one ``line`` per record, seven '|'-separated fields."""
    return records.select(record_line("code", "latitude", "longitude", "day", "condition",
                                      "avg_temp", "temp_imputed", "pressure", "humidity",
                                      tz=tz).alias("line"))


def write_records(records: DataFrame, path: str, single_file: bool = True,
                  tz: str = RECORD_TIME_ZONE) -> None:
    """Write the records' lines to ``path``, replacing earlier output (one part file by
    default, as delivered)."""
    write_lines(record_lines(records, tz), path, single_file=single_file)
