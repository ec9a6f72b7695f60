"""The record job from text files to the delivered file.

Places, stations, codes and observations are comma-separated files with headings.  A place has no id
but its key, the name directly followed by the state code, so rows with equal keys are one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.matching import (
    RECORD_SEED,
    match_towns,
    place_key,
    with_random_day,
)
from weatherloom.plans.records import _record_days, records_from_matches, write_records
from weatherloom.sources.sinks import read_lines, write_table
from weatherloom.sources.tables import read_delimited


@dataclass(frozen=True)
class TextInputs:
    """Paths of the job's four text tables, each a file or a folder of files."""

    places: str
    stations: str
    codes: str
    observations: str


def usable_places(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places with a key and coordinates, and the others with the ``reason`` they are set aside."""
    reason = (F.when(F.col("name").isNull(), "missing_name")
              .when(F.col("state_code").isNull(), "missing_state")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "missing_coordinate"))
    judged = places.withColumn("reason", reason)
    usable = judged.where("reason is null").select(place_key().alias("place_key"), "latitude",
                                                   "longitude")
    return usable, judged.where("reason is not null")


def one_row_per_place(places: DataFrame, stations: DataFrame) -> DataFrame:
    """Each place key with its nearest station; of several rows, the one nearest to its station.

    Ties go to the smaller station name, latitude and longitude.  The choice is a minimum, so a key
    that very many rows share is reduced before it is shuffled.
    """
    points = places.distinct().withColumn("_point", F.struct("place_key", "latitude", "longitude"))
    near = F.min(F.struct("distance", "station_name", "latitude", "longitude"))
    found = match_towns(points, stations, key="_point").groupBy("place_key").agg(near.alias("_n"))
    return found.select("place_key", "_n.*")


def deliver_weather_file(spark: SparkSession, inputs: TextInputs, output: str, set_aside: str,
                         seed: int = RECORD_SEED, single_file: bool = False) -> DataFrame:
    """Write one record line per place to ``output``, replacing the earlier delivery.

    Places without a name, state or coordinate go to the table ``set_aside`` with the reason.  A
    place gets no line if its station has no observation on the place's day or no row among the
    codes.  ``single_file`` gathers all lines in one part file, for deliveries of moderate size.
    Returns the delivered lines.
    """
    places, rejected = usable_places(read_delimited(spark, inputs.places, "place_file"))
    write_table(rejected, set_aside)
    stations = read_delimited(spark, inputs.stations, "station_file").select(
        F.col("City").alias("station_id"), F.col("City").alias("station_name"), "latitude",
        "longitude").where("station_name is not null")
    codes = read_delimited(spark, inputs.codes, "code_file").select(
        F.col("Location_Name").alias("location_name"),
        F.col("IATA_ICAO_CODE").alias("iata_icao_code"))
    dated = with_random_day(one_row_per_place(places, stations), seed, key="place_key")
    records = records_from_matches(dated.withColumnRenamed("place_key", "town_id"),
                                   read_delimited(spark, inputs.observations, "observations"),
                                   codes, *_record_days())
    write_records(records, output, single_file=single_file)
    return read_lines(spark, output)
