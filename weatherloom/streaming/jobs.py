"""Structured Streaming forms of the jobs.

Every job reads newly arrived files of a source folder (or glob), keeps its progress in a
checkpoint folder and writes to a sink folder; running it again with the same folders resumes
where it stopped.  ``run_until_caught_up`` processes what has arrived and returns (trigger
``availableNow``), which is how scheduled incremental runs and tests drive the queries.

Sinks:

* append-only outputs use Spark's file sink, which commits each micro-batch exactly once;
* outputs whose rows change use a ``VersionedTable`` fed by ``foreachBatch``; aggregations keep
  their running values in Spark's state store (update mode) and only changed keys are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherloom.functions.geo import round_half_away
from weatherloom.functions.parsing import parse_day, parse_decimal
from weatherloom.operators.loading import classify_observations, loaded_rows, quarantined_rows
from weatherloom.operators.observations import (
    attach_codes,
    condition_of_parsed,
    parse_measures,
    with_parsed,
    with_record_fields,
)
from weatherloom.plans.merged_history import merge_into_history
from weatherloom.sources.tables import OBSERVATION_COLUMNS, ddl, typed
from weatherloom.streaming.tables import VersionedTable, fold_batches, replace_keys

RAIN_ALERT_MM = 50
LATE_UPDATE_DAYS = 30


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``source`` as a stream, with the table's declared columns and types."""
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed(reader.parquet(source), table)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def row_hash(columns=OBSERVATION_COLUMNS) -> F.Column:
    """SHA-256 of a row's values (JSON of the struct, so null and '' differ)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


# ------------------------------------------------------------------------- append-only sinks

def observation_conditions_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Label arriving observations and append them to a Parquet table (exactly once)."""
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    labelled = parse_measures(obs).select("location", "date_text", "day",
                                          condition_of_parsed().alias("condition"))
    return (labelled.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def distinct_observations_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each distinct observation row on the first time it is seen.

    The state remembers a SHA-256 of every row seen, not the rows, so it stays a fixed 32 bytes
    per distinct row however wide the rows are.
    """
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    first_seen = (obs.withColumn("_row", row_hash()).dropDuplicates(["_row"]).drop("_row"))
    return (first_seen.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def weather_records_stream(spark: SparkSession, matched: DataFrame, codes: DataFrame, source: str,
                           sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit records as soon as the observation of a town's station and day arrives.

    ``matched`` is the static table of towns with their station and day (town_id, latitude,
    longitude, station_name, distance, day), materialised once; each micro-batch joins its
    observations to it on (station name, day).
    """
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    fields = with_record_fields(with_parsed(obs)).where(F.col("day").isNotNull()).select(
        F.col("Location").alias("_loc"), F.col("day").alias("_day"), "condition", "avg_temp",
        "temp_imputed", "pressure", "humidity")
    joined = fields.join(matched, (F.col("_loc") == F.col("station_name"))
                         & (F.col("_day") == F.col("day"))).drop("_loc", "_day")
    records = attach_codes(joined, codes).select(
        "town_id", "code", round_half_away("latitude", 2).alias("latitude"),
        round_half_away("longitude", 2).alias("longitude"), "day", "condition", "avg_temp",
        "temp_imputed", "pressure", "humidity", "station_name", "distance")
    return (records.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def incremental_load_streams(spark: SparkSession, stations: DataFrame, source: str,
                             loaded_path: str, quarantine_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Load observation files as they land: typed rows partitioned by year, rejects to the
    quarantine.  Each sink has its own query and checkpoint, and the file source records which
    files each has taken, so no file is loaded twice even when a run stops half way."""
    queries = []
    for path, pick, part, sub in ((loaded_path, loaded_rows, "year", "loaded"),
                                  (quarantine_path, quarantined_rows, None, "quarantine")):
        obs = read_stream(spark, source, "observations", max_files_per_trigger)
        out = pick(classify_observations(obs, stations))
        w = out.writeStream.format("parquet").option("path", path)
        if part:
            w = w.partitionBy(part)
        queries.append(w.option("checkpointLocation", f"{checkpoint}/{sub}")
                       .trigger(availableNow=True).start())
    return queries


# --------------------------------------------------------------------------- upserted sinks

DAILY_COUNTS_SCHEMA = "day date, condition string, row_count bigint"


def daily_condition_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts per (day, condition); every row counts whenever it arrives (no watermark:
    the state has one entry per calendar day and label)."""
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    counts = (parse_measures(obs).where(F.col("day").isNotNull())
              .groupBy("day", condition_of_parsed().alias("condition"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    sink = VersionedTable(spark, table, DAILY_COUNTS_SCHEMA)
    return (counts.writeStream.outputMode("update")
            .foreachBatch(replace_keys(sink, ["day", "condition"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


LATEST_DAY_SCHEMA = "location string, latest_day date, rows_on_latest bigint"


def _latest_per_location(rows: DataFrame) -> DataFrame:
    """From (location, latest_day, rows_on_latest) rows, the latest day per location with the
    rows counted on it."""
    top = rows.groupBy("location").agg(F.max("latest_day").alias("_top"))
    return (rows.join(top, "location").where(F.col("latest_day") == F.col("_top"))
            .groupBy("location", "latest_day").agg(F.sum("rows_on_latest").alias("rows_on_latest")))


def latest_station_day_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per station, the most recent day reported and its row count, folded batch by batch."""
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    days = (obs.select(F.col("Location").alias("location"), parse_day("Date").alias("latest_day"))
            .where(F.col("latest_day").isNotNull()))
    sink = VersionedTable(spark, table, LATEST_DAY_SCHEMA)

    def combine(previous: DataFrame, batch: DataFrame) -> DataFrame:
        per_day = batch.groupBy("location", "latest_day").agg(
            F.count(F.lit(1)).alias("rows_on_latest"))
        return _latest_per_location(previous.unionByName(per_day))

    return (days.writeStream.foreachBatch(fold_batches(sink, combine))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


DELIVERY_LAG_SCHEMA = ("delivery_day date, updates bigint, deletes bigint, max_lag_days int, "
                       "late_updates bigint")


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a UTC wall-clock time (TIMESTAMP_NTZ), whatever the session zone."""
    return F.to_date(ts)


def update_delivery_lag_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per UTC delivery day: updates, deletes, largest and late (over 30 days) lags.  A re-sent
    update (same update_id) counts once, however late it comes."""
    upd = read_stream(spark, source, "observation_updates", max_files_per_trigger)
    lagged = (upd.dropDuplicates(["update_id"])
              .withColumn("day", parse_day("Date")).where(F.col("day").isNotNull())
              .withColumn("delivery_day", utc_date(F.col("delivered_at")))
              .withColumn("lag", F.date_diff("delivery_day", "day")))
    summary = lagged.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("change") == "delete").alias("deletes"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") > LATE_UPDATE_DAYS).alias("late_updates"))
    sink = VersionedTable(spark, table, DELIVERY_LAG_SCHEMA)
    return (summary.writeStream.outputMode("update")
            .foreachBatch(replace_keys(sink, ["delivery_day"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


RAIN_ALERT_SCHEMA = "location string, day date, rainfall double"


def station_rain_alerts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               threshold: float = RAIN_ALERT_MM) -> StreamingQuery:
    """One alert row per station-day with rainfall above ``threshold``, holding the largest
    rainfall seen for that key."""
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    wet = (parse_measures(obs).where(F.col("day").isNotNull() & (F.col("rainfall") > threshold))
           .groupBy("location", "day").agg(F.max("rainfall").alias("rainfall")))
    sink = VersionedTable(spark, table, RAIN_ALERT_SCHEMA)
    return (wet.writeStream.outputMode("update")
            .foreachBatch(replace_keys(sink, ["location", "day"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


MONTHLY_CLIMATE_SCHEMA = ("location string, month date, rows bigint, mean_min_temp double, "
                          "mean_max_temp double, total_rainfall double, rain_days bigint, "
                          "max_gust double")


def monthly_station_climate_stream(spark: SparkSession, source: str, table: str,
                                   checkpoint: str,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The monthly station summary kept current as rows arrive, late months included; an exact
    re-delivery of a row changes nothing (rows are deduplicated by content first)."""
    obs = read_stream(spark, source, "observations", max_files_per_trigger)
    distinct = obs.withColumn("_row", row_hash()).dropDuplicates(["_row"]).drop("_row")
    parsed = with_parsed(distinct).where(F.col("day").isNotNull())
    summary = (parsed.groupBy(F.col("Location").alias("location"),
                              F.trunc("day", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.avg(parse_decimal("MinTemp")).cast("double").alias("mean_min_temp"),
                    F.avg(parse_decimal("MaxTemp")).cast("double").alias("mean_max_temp"),
                    F.coalesce(F.sum(parse_decimal("Rainfall")).cast("double"),
                               F.lit(0.0)).alias("total_rainfall"),
                    F.count_if(F.col("v_rain_today") == "Yes").alias("rain_days"),
                    F.max("v_wind_gust_speed").alias("max_gust")))
    sink = VersionedTable(spark, table, MONTHLY_CLIMATE_SCHEMA)
    return (summary.writeStream.outputMode("update")
            .foreachBatch(replace_keys(sink, ["location", "month"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_updates_stream(spark: SparkSession, source: str, history: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving updates into the history table that ``begin_history`` wrote.

    Per station-day the update with the latest (delivered_at, update_id) holds, so re-sent and very
    late rows are harmless, and a batch that runs again after a stop is applied once.
    """
    upd = read_stream(spark, source, "observation_updates", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_history(history, batch, f"batch {batch_id}")

    return (upd.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
