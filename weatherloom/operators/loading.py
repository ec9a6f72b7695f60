"""Validation of raw inputs into typed tables, with a quarantine for rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.matching import place_key
from weatherloom.operators.observations import PARSED_PREFIX, PARSED_READINGS, with_parsed

LOADED_COLUMNS = ("station_id", "location", "day", "year") + tuple(
    n for n, _ in PARSED_READINGS) + ("rain_today",)


def classify_observations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Parsed observations with ``station_id`` (exact name match) and ``reason`` for rejection:
    'bad_date' (no valid day), 'unknown_station', or null when the row loads."""
    st = stations.select(F.col("station_name").alias("_name"), "station_id")
    parsed = with_parsed(obs)
    joined = parsed.join(st, F.col("Location") == F.col("_name"), "left").drop("_name")
    reason = (F.when(F.col("day").isNull(), F.lit("bad_date"))
              .when(F.col("station_id").isNull(), F.lit("unknown_station")))
    return joined.withColumn("reason", reason)


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Rows that load: typed readings with station_id and year (for partitioning)."""
    return (classified.where(F.col("reason").isNull())
            .select("station_id", F.col("Location").alias("location"), "day",
                    F.year("day").alias("year"),
                    *[F.col(PARSED_PREFIX + n).alias(n) for n, _ in PARSED_READINGS],
                    F.col(PARSED_PREFIX + "rain_today").alias("rain_today")))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows: Date and Location as given and the reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select(F.col("Date").alias("date_text"), F.col("Location").alias("location"),
                    "reason"))


def classify_towns(towns: DataFrame) -> DataFrame:
    """Towns with their place key and a ``reason`` ('missing_coordinate', 'out_of_range' or null)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinate"))
              .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range")))
    return towns.withColumn("place_key", place_key()).withColumn("reason", reason)


def valid_towns(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("town_id", "place_key", "latitude", "longitude"))


def town_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("town_id", "reason")
