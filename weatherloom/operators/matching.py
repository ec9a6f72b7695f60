"""Town-level steps of the record job: valid towns, nearest station and the random day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.draws import hash_bits, random_day
from weatherloom.functions.geo import coordinate_label, round_half_away
from weatherloom.operators.spatial import nearest_stations

RECORD_SEED = 42


def with_coordinates(towns: DataFrame, latitude: str = "latitude",
                     longitude: str = "longitude") -> DataFrame:
    """Towns that can take part: both coordinates present (values are used as given)."""
    return towns.where(F.col(latitude).isNotNull() & F.col(longitude).isNotNull())


def place_key(name: str = "name", state: str = "state_code") -> F.Column:
    """The place key: name immediately followed by the state code, null if either is."""
    return F.concat(F.col(name), F.col(state))


def with_random_day(df: DataFrame, seed: int = RECORD_SEED, key: str = "town_id") -> DataFrame:
    """Add ``u_date`` and the town's ``day`` of 2016 (the uneven record-day draw)."""
    bits = hash_bits(seed, "date", key)
    return (df.withColumn("u_date", bits / F.lit(4294967296.0))
            .withColumn("day", random_day(bits)))


def rounded_coordinates(df: DataFrame, digits: int = 2) -> DataFrame:
    """Add ``lat2``/``lon2`` (half away from zero on the decimal form) and the 'lat,lon' label."""
    return (df.withColumn("lat2", round_half_away("latitude", digits))
            .withColumn("lon2", round_half_away("longitude", digits))
            .withColumn("label", coordinate_label("latitude", "longitude", digits)))


def match_towns(towns: DataFrame, stations: DataFrame, plan=None,
                key: str = "town_id") -> DataFrame:
    """Towns with coordinates and their nearest station: town columns + station_id,
    station_name, distance."""
    return nearest_stations(with_coordinates(towns), stations, k=1, plan=plan, key=key)
