"""The observation history laid out by station, so that a report on one reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.sources.tables import OBSERVATION_COLUMNS

BUCKETS = 64
FILES_PER_BUCKET = 4  # a station with very many rows is written by several tasks


def _bucket(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def write_by_station(observations: DataFrame, path: str) -> None:
    """Write the observations partitioned by a hash of the station name."""
    rows = observations.withColumn("bucket", _bucket(F.col("Location")))
    piece = F.pmod(F.xxhash64("Date"), F.lit(FILES_PER_BUCKET))
    rows.repartition("bucket", piece).write.partitionBy("bucket").parquet(path)


def observations_of_stations(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The observations of some stations; only their partitions are read."""
    stored = spark.read.schema(", ".join(f"`{c}` string" for c in OBSERVATION_COLUMNS)
                               + ", bucket int").parquet(path)
    buckets = [row[0] for row in spark.createDataFrame([(n,) for n in names], "n string")
               .select(_bucket(F.col("n"))).distinct().collect()]
    return stored.where(F.col("bucket").isin(buckets) & F.col("Location").isin(names)).select(
        *OBSERVATION_COLUMNS)
