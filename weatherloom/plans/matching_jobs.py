"""Jobs about towns, stations and the distances between them.

Each job takes a session and the folder holding the input tables (``towns.parquet``,
``weather_stations.parquet`` ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.functions.draws import hash_bits, random_day
from weatherloom.operators.graph import connected_components
from weatherloom.operators.loading import classify_towns, town_quarantine, valid_towns
from weatherloom.operators.changes import changed_stations
from weatherloom.operators.matching import (
    RECORD_SEED,
    place_key,
    rounded_coordinates,
    with_coordinates,
)
from weatherloom.operators.models import town_clusters
from weatherloom.operators.sampling import sample_exact
from weatherloom.operators.skew import join_key_values
from weatherloom.functions.geo import great_circle_miles
from weatherloom.operators.spatial import (
    Tolerance,
    distance_matrix,
    nearest_stations,
    rank_all_stations,
    stations_within,
)
from weatherloom.plans.records import RECORD_SAMPLE_SIZE
from weatherloom.sources.sinks import write_table, written_table
from weatherloom.sources.tables import read_stations, read_table, read_towns
from weatherloom.sources.workspace import run_folder

FAR_MILES = 100
NEAR_MILES = 25
RADIUS_MILES = 50
NEIGHBOUR_MILES = 25


def _inputs(spark: SparkSession, tables_dir: str):
    return read_towns(spark, tables_dir), read_stations(spark, tables_dir)


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest station of every town with coordinates (whole miles, ties by station name)."""
    towns, stations = _inputs(spark, tables_dir)
    return nearest_stations(towns.select("town_id", "latitude", "longitude"), stations) \
        .select("town_id", "station_id", "station_name", "distance")


def town_station_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-mile distance of every town and station pair (the full product)."""
    towns, stations = _inputs(spark, tables_dir)
    return distance_matrix(towns.select("town_id", "latitude", "longitude"), stations) \
        .select("town_id", "station_id", "distance")


def station_rank_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station with coordinates numbered for every town, nearest first."""
    towns, stations = _inputs(spark, tables_dir)
    return rank_all_stations(towns.select("town_id", "latitude", "longitude"), stations) \
        .select("town_id", "station_id", "distance", "rank")


def nearest_k_stations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest stations of every town with coordinates."""
    towns, stations = _inputs(spark, tables_dir)
    return nearest_stations(towns.select("town_id", "latitude", "longitude"), stations, k=k) \
        .select("town_id", "rank", "station_id", "station_name", "distance")


def stations_within_radius(spark: SparkSession, tables_dir: str,
                           radius: float = RADIUS_MILES) -> DataFrame:
    """Every (town, station) pair at most ``radius`` whole miles apart."""
    towns, stations = _inputs(spark, tables_dir)
    return stations_within(towns.select("town_id", "latitude", "longitude"), stations, radius) \
        .select("town_id", "station_id", "distance")


def station_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every unordered pair of stations with coordinates (station_a < station_b)."""
    stations = read_stations(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = stations.select(F.col("station_id").alias("station_a"), F.col("latitude").alias("lat_a"),
                        F.col("longitude").alias("lon_a"))
    b = stations.select(F.col("station_id").alias("station_b"), F.col("latitude").alias("lat_b"),
                        F.col("longitude").alias("lon_b"))
    return (a.join(b, F.col("station_a") < F.col("station_b"))
            .select("station_a", "station_b",
                    great_circle_miles("lat_a", "lon_a", "lat_b", "lon_b").alias("distance")))


def station_service_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station with coordinates: towns it serves as nearest station and how far they are."""
    towns, stations = _inputs(spark, tables_dir)
    served = (nearest_stations(towns.select("town_id", "latitude", "longitude"), stations)
              .groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("town_count"),
                   F.avg("distance").alias("mean_distance"),
                   F.max("distance").alias("max_distance")))
    usable = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (usable.select("station_id", "station_name").join(served, "station_id", "left")
            .select("station_id", "station_name",
                    F.coalesce(F.col("town_count"), F.lit(0)).alias("town_count"),
                    "mean_distance", "max_distance"))


def towns_far_from_station(spark: SparkSession, tables_dir: str,
                           threshold: int = FAR_MILES) -> DataFrame:
    """Towns whose nearest station is more than ``threshold`` miles away."""
    towns, stations = _inputs(spark, tables_dir)
    near = nearest_stations(towns.select("town_id", "name", "state_code", "latitude", "longitude"),
                            stations)
    return near.where(F.col("distance") > threshold).select(
        "town_id", "name", "state_code", "station_name", "distance")


def state_station_coverage(spark: SparkSession, tables_dir: str,
                           threshold: int = FAR_MILES) -> DataFrame:
    """Per state code as given: towns, mean and largest distance to the nearest station."""
    towns, stations = _inputs(spark, tables_dir)
    near = nearest_stations(towns.select("town_id", "state_code", "latitude", "longitude"),
                            stations)
    return near.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("town_count"), F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.count_if(F.col("distance") > threshold).alias("far_count"))


def approx_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest station within 2% + 1 mile of the best: the grid search accepts a block's answer
    as soon as the tolerance is proven, which leaves fewer towns for the wider passes."""
    towns, stations = _inputs(spark, tables_dir)
    return nearest_stations(towns.select("town_id", "latitude", "longitude"), stations,
                            tolerance=Tolerance(1.02, 1.0)) \
        .select("town_id", "station_id", "distance")


def nearest_station_sample_distances(spark: SparkSession, tables_dir: str,
                                     n: int = RECORD_SAMPLE_SIZE,
                                     seed: int = RECORD_SEED) -> DataFrame:
    """Sampled towns with their nearest station and a distance band (near / mid / far)."""
    towns, stations = _inputs(spark, tables_dir)
    sample = sample_exact(with_coordinates(towns).select("town_id", "latitude", "longitude"),
                          n, "town_id", seed)
    near = nearest_stations(sample, stations)
    band = (F.when(F.col("distance") < NEAR_MILES, "near")
            .when(F.col("distance") < FAR_MILES, "mid").otherwise("far"))
    return near.select("town_id", "station_name", "distance", band.alias("band"))


def station_proximity_components(spark: SparkSession, tables_dir: str,
                                 radius: float = NEIGHBOUR_MILES) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within ``radius`` miles."""
    stations = read_stations(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = stations.select(F.col("station_id").alias("src"), "latitude", "longitude")
    links = stations_within(points, stations, radius, key="src").select(
        "src", F.col("station_id").alias("dst"))
    return connected_components(stations.select(F.col("station_id").alias("id")), links) \
        .select(F.col("id").alias("station_id"), "component_id", "component_size")


def town_draws(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED) -> DataFrame:
    """The per-town uniform draws for sampling and for the random day."""
    towns = read_towns(spark, tables_dir)
    return towns.select("town_id",
                        (hash_bits(seed, "sample", "town_id") / F.lit(4294967296.0)).alias("u_sample"),
                        (hash_bits(seed, "date", "town_id") / F.lit(4294967296.0)).alias("u_date"))


def town_sample(spark: SparkSession, tables_dir: str, n: int = RECORD_SAMPLE_SIZE,
                seed: int = RECORD_SEED, max_rows: int | None = None) -> DataFrame:
    """Exactly min(n, valid towns) towns with coordinates, reproducibly drawn."""
    towns = with_coordinates(read_towns(spark, tables_dir))
    return sample_exact(towns, n, "town_id", seed, max_rows=max_rows) \
        .select("town_id", "u_sample", "latitude", "longitude")


def town_random_days(spark: SparkSession, tables_dir: str, seed: int = RECORD_SEED) -> DataFrame:
    """Each town with coordinates and its day of 2016."""
    towns = with_coordinates(read_towns(spark, tables_dir))
    bits = hash_bits(seed, "date", "town_id")
    return towns.select("town_id", (bits / F.lit(4294967296.0)).alias("u_date"),
                        random_day(bits).alias("day"))


def town_place_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place key (name + state, no separator) of every town and how many towns share it."""
    towns = read_towns(spark, tables_dir).withColumn("place_key", place_key())
    counts = towns.groupBy("place_key").agg(F.count(F.lit(1)).alias("key_count"))
    return join_key_values(towns, counts, ["place_key"], "key_count", ["town_id"]).select(
        "town_id", "place_key", "latitude", "longitude",
        F.when(F.col("place_key").isNotNull(), F.col("key_count")).alias("key_count"))


def town_coordinate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal coordinates and the record's 'lat,lon' label of every town with coordinates."""
    towns = with_coordinates(read_towns(spark, tables_dir))
    return rounded_coordinates(towns).select("town_id", "lat2", "lon2", "label")


def load_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns with usable coordinates and their place key; the others go to a table beside them."""
    folder = run_folder(spark, "towns")
    rows = classify_towns(read_towns(spark, tables_dir))
    write_table(town_quarantine(rows), f"{folder}/quarantine", mode="errorifexists")
    return written_table(valid_towns(rows), f"{folder}/towns")


def nearest_station_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns whose nearest station changes with the next version of the station table, and why."""
    towns, stations = _inputs(spark, tables_dir)
    revised = read_table(spark, tables_dir, "revised_weather_stations")
    return changed_stations(towns.select("town_id", "latitude", "longitude"), stations, revised)


def town_clusters_kmeans(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Regional clusters of towns (k-means on the unit sphere) with each cluster's centre."""
    return town_clusters(read_towns(spark, tables_dir), k=k)
