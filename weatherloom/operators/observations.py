"""Observation operators: parse text readings, derive record fields, look up station-days.

All of them are projections or equi-joins over the observation history, so Catalyst prunes the
columns that a job does not use and keeps every step inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.conditions import (
    DEFAULT_HUMIDITY_9AM,
    DEFAULT_PRESSURE_9AM,
    condition_label,
    fill_missing,
    mean_temperature,
    temperature_imputed,
)
from weatherloom.functions.parsing import (
    parse_day,
    parse_number,
    parse_yes_no,
    year_window_prefilter,
)

# Parsed reading columns and the raw column each comes from.
PARSED_READINGS = (
    ("min_temp", "MinTemp"),
    ("max_temp", "MaxTemp"),
    ("rainfall", "Rainfall"),
    ("sunshine", "Sunshine"),
    ("wind_gust_speed", "WindGustSpeed"),
    ("humidity_9am", "Humidity9am"),
    ("pressure_9am", "Pressure9am"),
)
PARSED_COLUMNS = ("location", "date_text", "day") + tuple(n for n, _ in PARSED_READINGS) + ("rain_today",)


def parse_measures(obs: DataFrame) -> DataFrame:
    """One row per observation: location and Date text as given, the parsed day and readings."""
    return obs.select(
        F.col("Location").alias("location"),
        F.col("Date").alias("date_text"),
        parse_day("Date").alias("day"),
        *[parse_number(raw).alias(name) for name, raw in PARSED_READINGS],
        parse_yes_no("RainToday").alias("rain_today"),
    )


# Prefix of the parsed columns that ``with_parsed`` adds next to the raw ones.  Column names
# resolve case-insensitively, so 'rainfall' could not sit beside 'Rainfall'.
PARSED_PREFIX = "v_"


def with_parsed(obs: DataFrame) -> DataFrame:
    """The raw observation columns plus ``day`` and the parsed readings (``v_min_temp`` ...,
    ``v_rain_today``)."""
    return obs.select(
        "*",
        parse_day("Date").alias("day"),
        *[parse_number(raw).alias(PARSED_PREFIX + name) for name, raw in PARSED_READINGS],
        parse_yes_no("RainToday").alias(PARSED_PREFIX + "rain_today"),
    )


def condition_of_parsed(prefix: str = "") -> F.Column:
    """The sky condition from parsed reading columns: those of ``parse_measures`` (no prefix)
    or of ``with_parsed`` (``prefix=PARSED_PREFIX``)."""
    return condition_label(*[prefix + c for c in ("rain_today", "rainfall", "wind_gust_speed",
                                                  "pressure_9am", "humidity_9am", "sunshine")])


def with_record_fields(parsed: DataFrame) -> DataFrame:
    """Add the record's derived fields to rows of ``with_parsed``.

    ``condition`` is taken from the readings before filling; ``avg_temp`` and ``temp_imputed``
    from the raw temperature texts in decimal; ``pressure`` and ``humidity`` are the parsed
    9am readings or the job's constants.
    """
    return parsed.select(
        "*",
        condition_of_parsed(PARSED_PREFIX).alias("condition"),
        mean_temperature("MinTemp", "MaxTemp").alias("avg_temp"),
        temperature_imputed("MinTemp", "MaxTemp").alias("temp_imputed"),
        fill_missing("v_pressure_9am", DEFAULT_PRESSURE_9AM).alias("pressure"),
        F.col("v_pressure_9am").isNull().alias("pressure_filled"),
        fill_missing("v_humidity_9am", DEFAULT_HUMIDITY_9AM).alias("humidity"),
        F.col("v_humidity_9am").isNull().alias("humidity_filled"),
    )


def observations_between(obs: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Observations whose parsed day lies in [first, last], with parsed columns added.

    The raw-text range test reaches the Parquet scan, so row groups of other years are skipped
    before any parsing happens.
    """
    pre = obs.where(year_window_prefilter("Date", first.year, last.year))
    parsed = with_parsed(pre)
    return parsed.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))


def row_digest(columns: list[str]) -> list[F.Column]:
    """Two numbers of 64 bits, ``_row_a`` and ``_row_b``, that stand for a whole row.

    Null equals only null.  That two different rows share both numbers is as unlikely as for any
    good digest of 128 bits.
    """
    values = [v for c in columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(name)
            for seed, name in ((1, "_row_a"), (2, "_row_b"))]


def distinct_rows(obs: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct row of ``obs``; rows are compared in all columns.

    Only these columns and a digest of the row are shuffled.  Copies are dropped on the map side
    first, so a station that re-delivers the same rows many times is no burden.
    """
    return obs.select(*columns, *row_digest(obs.columns)).distinct().select(*columns)


# What parts the values in a packed row, and what marks this character, its own and a null in them.
_BETWEEN, _MARK = "\x1f", "\x1b"


def packed_texts(columns: list[str]) -> F.Column:
    """The values of several text columns as one text, from which ``unpacked_texts`` gets them back.

    Different values always give different texts.  A row of many short texts takes about a third of the
    memory in this form, and half the bytes of a shuffle.
    """
    def part(name: str) -> F.Column:
        plain = F.replace(F.col(f"`{name}`"), F.lit(_MARK), F.lit(f"{_MARK}m"))
        return F.coalesce(F.replace(plain, F.lit(_BETWEEN), F.lit(f"{_MARK}b")), F.lit(f"{_MARK}n"))

    return F.concat_ws(_BETWEEN, *map(part, columns))


def unpacked_texts(rows: DataFrame, packed: str, columns: list[str]) -> DataFrame:
    """The rows with the columns that ``packed_texts`` put into the column ``packed`` in its place."""
    def value(part: F.Column) -> F.Column:
        plain = F.replace(part, F.lit(f"{_MARK}b"), F.lit(_BETWEEN))
        return F.when(part != f"{_MARK}n", F.replace(plain, F.lit(f"{_MARK}m"), F.lit(_MARK)))

    others = [c for c in rows.columns if c != packed]
    # As the only element of an array, the text is split once and not again for each column.
    parts = rows.select(*others, F.explode(F.array(F.split(packed, _BETWEEN))).alias("_parts"))
    return parts.select(*others, *[value(F.col("_parts")[i]).alias(c) for i, c in enumerate(columns)])


def counted_rows(obs: DataFrame) -> DataFrame:
    """The distinct rows of a table of texts, with the number of ``copies`` of each."""
    counts = obs.groupBy(packed_texts(obs.columns).alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return unpacked_texts(counts, "_row", obs.columns).select(*obs.columns, "copies")


def attach_codes(df: DataFrame, codes: DataFrame, station_name: str = "station_name") -> DataFrame:
    """Inner join with the airport codes on the exact station name (case and spaces count).

    A station without a code drops its rows and a station with two code rows doubles them, as
    the record job does.
    """
    c = codes.select(F.col("location_name").alias("_code_name"),
                     F.col("iata_icao_code").alias("code"))
    return df.join(c, F.col(station_name) == F.col("_code_name"), "inner").drop("_code_name")
