"""What a new version of the station table changes for the towns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.spatial import nearest_stations


def changed_stations(towns: DataFrame, current: DataFrame, revised: DataFrame) -> DataFrame:
    """Towns whose nearest station differs between two versions, matched by station id.

    ``reason`` says why the old station was given up: it was removed, lost its coordinates, or
    another one is nearer now.  A town that only one version can serve is a change too.
    """
    old = nearest_stations(towns, current).select(
        "town_id", F.col("station_id").alias("old_station_id"),
        F.col("distance").alias("old_distance"))
    new = nearest_stations(towns, revised).select(
        "town_id", F.col("station_id").alias("new_station_id"),
        F.col("distance").alias("new_distance"))
    later = revised.select(F.col("station_id").alias("old_station_id"), F.lit(True).alias("_there"),
                           (F.col("latitude").isNull() | F.col("longitude").isNull())
                           .alias("_lost"))
    moved = (old.join(new, "town_id", "full")
             .where(~F.col("old_station_id").eqNullSafe(F.col("new_station_id"))))
    reason = (F.when(F.col("old_station_id").isNull(), None)
              .when(F.col("_there").isNull(), "removed")
              .when(F.col("_lost"), "lost_coordinates").otherwise("nearer_station"))
    return moved.join(later, "old_station_id", "left").select(
        "town_id", "old_station_id", "old_distance", "new_station_id", "new_distance",
        reason.alias("reason"))
