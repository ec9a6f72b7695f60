"""Generated records whose readings their station never had in that calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.neighbours import plausible

# Reading of a record and the loaded value that it is judged by.
JUDGED = {"avg_temp": "avg_temp", "pressure": "pressure_9am", "humidity": "humidity_9am"}


def monthly_envelope(loaded: DataFrame) -> DataFrame:
    """Lowest and highest genuine value per station name, calendar month and reading.

    ``loaded`` has station_name, day, avg_temp and the parsed readings.  A mean temperature is
    genuine when both its readings are present and plausible.
    """
    sane = plausible(loaded).withColumn("avg_temp", F.when(
        F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull(), F.col("avg_temp")))
    wide = sane.groupBy("station_name", F.month("day").alias("month")).agg(
        *[f(value).alias(f"{name}_{reading}") for reading, value in JUDGED.items()
          for name, f in (("low", F.min), ("high", F.max))])
    rows = F.array(*[F.struct(F.lit(r).alias("reading"), F.col(f"low_{r}").alias("lowest"),
                              F.col(f"high_{r}").alias("highest")) for r in JUDGED])
    return wide.select("station_name", "month", F.inline(rows)).where("lowest is not null")


def implausible_readings(records: DataFrame, envelope: DataFrame) -> DataFrame:
    """One row per record and reading outside its station's envelope for that month."""
    read = F.array(*[F.struct(F.lit(r).alias("reading"), F.col(r).alias("value")) for r in JUDGED])
    values = records.select("town_id", "station_name", "day", F.month("day").alias("month"),
                            F.inline(read))
    return (values.join(envelope, ["station_name", "month", "reading"])
            .where((F.col("value") < F.col("lowest")) | (F.col("value") > F.col("highest")))
            .select("town_id", "station_name", "day", "reading", "value", "lowest", "highest"))
