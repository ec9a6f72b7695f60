"""The airport-code lookup and its ambiguities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.parsing import strip_space


def station_codes(stations: DataFrame, codes: DataFrame) -> DataFrame:
    """Stations joined to their code rows by exact name; two code rows give two rows."""
    c = codes.select(F.col("location_name").alias("station_name"),
                     F.col("iata_icao_code").alias("code"))
    return stations.select("station_id", "station_name").join(c, "station_name").select(
        "station_id", "station_name", "code")


def code_conflicts(codes: DataFrame) -> DataFrame:
    """Codes used for several station names, and names carrying several codes (exact text)."""
    pairs = codes.select("location_name", "iata_icao_code").distinct()
    shared = (pairs.groupBy("iata_icao_code").agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") > 1)
              .select(F.lit("shared_code").alias("kind"), F.col("iata_icao_code").alias("subject"),
                      "count"))
    many = (pairs.groupBy("location_name").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit("many_codes").alias("kind"), F.col("location_name").alias("subject"),
                    "count"))
    return shared.unionByName(many)


def _loose(c) -> F.Column:
    """Name compared without surrounding white space and case."""
    return F.lower(strip_space(c))


def stations_without_code(stations: DataFrame, codes: DataFrame) -> DataFrame:
    """Stations with no exact-name code row; ``near_match`` when only case or spaces block them."""
    exact = codes.select(F.col("location_name").alias("station_name")).distinct()
    missing = stations.select("station_id", "station_name").join(exact, "station_name", "left_anti")
    loose = codes.select(_loose("location_name").alias("_loose")).distinct().withColumn(
        "near_match", F.lit(True))
    return (missing.join(loose, _loose("station_name") == F.col("_loose"), "left")
            .select("station_id", "station_name",
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))
