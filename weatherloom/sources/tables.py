"""Typed readers for the job's inputs.

Every reader selects columns **by name** and casts them to an explicit type, so a file with
extra columns, or columns in another order, reads the same.  Parquet folders are the default
format; delimited text is read without schema inference (a single ``NA`` would otherwise turn a
numeric column into text, and inference costs an extra pass over the data).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = (
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustDir", "WindGustSpeed",
    "WindDir9am", "WindDir3pm", "WindSpeed9am", "WindSpeed3pm", "Humidity9am", "Humidity3pm",
    "Pressure9am", "Pressure3pm", "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday",
    "RainTomorrow",
)
OBSERVATION_COLUMNS = ("Date", "Location") + READING_COLUMNS

SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "towns": (("town_id", "bigint"), ("name", "string"), ("state_code", "string"),
              ("latitude", "double"), ("longitude", "double"), ("elevation", "int")),
    "weather_stations": (("station_id", "bigint"), ("station_name", "string"),
                         ("latitude", "double"), ("longitude", "double")),
    "revised_weather_stations": (("station_id", "bigint"), ("station_name", "string"),
                                 ("latitude", "double"), ("longitude", "double")),
    "airport_codes": (("location_name", "string"), ("iata_icao_code", "string")),
    "observations": tuple((c, "string") for c in OBSERVATION_COLUMNS),
    # delivered_at is a UTC wall-clock time; as TIMESTAMP_NTZ it never shifts with the
    # session time zone.
    "observation_updates": (("update_id", "bigint"), ("batch_id", "bigint"),
                            ("delivered_at", "timestamp_ntz"), ("change", "string"))
    + tuple((c, "string") for c in OBSERVATION_COLUMNS),
    # Text files of the record job under their own headings.
    "place_file": (("name", "string"), ("state_code", "string"), ("latitude", "double"),
                   ("longitude", "double")),
    "station_file": (("City", "string"), ("latitude", "double"), ("longitude", "double")),
    "code_file": (("Location_Name", "string"), ("IATA_ICAO_CODE", "string")),
}


def ddl(table: str) -> str:
    """The table's schema as a DDL string, for readers that need one up front (streams, CSV)."""
    return ", ".join(f"`{name}` {kind}" for name, kind in SCHEMAS[table])


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name and cast each to its declared type."""
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in SCHEMAS[table]])


def table_path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` with the table's declared columns and types."""
    return typed(spark.read.parquet(table_path(tables_dir, table)), table)


def read_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "towns")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_stations")


def read_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airport_codes")


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observation_updates")


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = ",") -> DataFrame:
    """Read delimited text with a header, binding columns by header name, never by position.

    Fields keep their text exactly, quoted ones included; a quote inside them is written twice.  An
    empty field is null, and so is a number that does not parse.  All files of a folder must have
    their columns in one order; one that differs ends the job instead of shifting its values.
    """
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', inferSchema=False)
    named = reader.csv(path).schema
    raw = reader.schema(named).option("enforceSchema", False).csv(path)
    return raw.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).try_cast(kind).alias(name)
                        for name, kind in SCHEMAS[table]])
