"""Streaming jobs: files arrive in several deliveries, runs stop and restart, and the final
tables must equal the batch results over the whole input."""

import os

import pytest
from pyspark.sql import functions as F

from compare import difference, duck_connection
from weatherloom.plans import observation_sql as osq
from weatherloom.plans import record_sql as rs
from weatherloom.plans.merged_history import begin_history, merged_history
from weatherloom.sources.tables import read_codes, read_observations, read_stations, read_updates
from weatherloom.streaming import jobs
from weatherloom.streaming import reference_sql as ssql
from weatherloom.streaming.runs import matched_towns
from weatherloom.streaming.tables import VersionedTable, replace_keys

DELIVERIES = 4


def _deliver(df, landing, part):
    """Write one delivery of rows as a new file in the landing folder."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"delivery-{part}"))


def _split(df, parts, seed=7):
    return df.randomSplit([1.0] * parts, seed=seed)


@pytest.fixture(scope="module")
def odd_obs(spark, odd):
    return read_observations(spark, odd)


def _landing_glob(landing):
    return os.path.join(landing, "delivery-*")


def _run_in_deliveries(spark, scratch, table_df, start, parts=DELIVERIES):
    """Deliver the rows in ``parts`` files, running the job after each delivery; the second
    delivery holds a repeat of the first, and one run is started twice with nothing new."""
    landing = os.path.join(scratch, "landing")
    pieces = _split(table_df, parts)
    for i, piece in enumerate(pieces):
        _deliver(piece, landing, i)
        queries = start(_landing_glob(landing))
        for q in queries if isinstance(queries, list) else [queries]:
            jobs.run_until_caught_up(q)
    again = start(_landing_glob(landing))  # a run with nothing new changes nothing
    for q in again if isinstance(again, list) else [again]:
        jobs.run_until_caught_up(q)


def test_conditions_stream_survives_restarts(spark, scratch, odd, odd_obs):
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _run_in_deliveries(spark, scratch, odd_obs,
                       lambda src: jobs.observation_conditions_stream(spark, src, sink, ckpt, 1))
    out = spark.read.parquet(sink)
    assert difference(out, duck_connection(odd), osq.OBSERVATION_CONDITIONS_SQL) is None


def test_distinct_stream_drops_late_repeats(spark, scratch, odd, odd_obs):
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    doubled = odd_obs.unionByName(odd_obs.sample(0.3, seed=3))
    _run_in_deliveries(spark, scratch, doubled,
                       lambda src: jobs.distinct_observations_stream(spark, src, sink, ckpt, 1))
    out = spark.read.parquet(sink)
    assert difference(out, duck_connection(odd), ssql.STREAM_DISTINCT_OBSERVATIONS_SQL) is None


@pytest.mark.parametrize("job,schema,sql", [
    (jobs.daily_condition_counts_stream, jobs.DAILY_COUNTS_SCHEMA,
     ssql.STREAM_DAILY_CONDITION_COUNTS_SQL),
    (jobs.latest_station_day_stream, jobs.LATEST_DAY_SCHEMA, ssql.STREAM_LATEST_STATION_DAY_SQL),
    (jobs.station_rain_alerts_stream, jobs.RAIN_ALERT_SCHEMA, ssql.STREAM_STATION_RAIN_ALERTS_SQL),
    (jobs.monthly_station_climate_stream, jobs.MONTHLY_CLIMATE_SCHEMA,
     ssql.STREAM_MONTHLY_STATION_CLIMATE_SQL),
], ids=["daily_counts", "latest_day", "rain_alerts", "monthly_climate"])
def test_upserted_streams_survive_restarts(spark, scratch, odd, odd_obs, job, schema, sql):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_deliveries(spark, scratch, odd_obs, lambda src: job(spark, src, table, ckpt, 1))
    out = VersionedTable(spark, table, schema).read()
    assert difference(out, duck_connection(odd), sql) is None


def test_replayed_batch_gives_same_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", "k int, v bigint")
    apply = replace_keys(table, ["k"])
    apply(spark.createDataFrame([(1, 10), (2, 20)], "k int, v bigint"), 0)
    batch = spark.createDataFrame([(2, 25), (3, 30)], "k int, v bigint")
    apply(batch, 1)
    apply(batch, 1)  # the same batch again after a failure
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 10), (2, 25), (3, 30)]


def test_delivery_lag_stream(spark, scratch, odd):
    updates = read_updates(spark, odd)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_deliveries(spark, scratch, updates,
                       lambda src: jobs.update_delivery_lag_stream(spark, src, table, ckpt, 1))
    out = VersionedTable(spark, table, jobs.DELIVERY_LAG_SCHEMA).read()
    assert difference(out, duck_connection(odd), ssql.STREAM_UPDATE_DELIVERY_LAG_SQL) is None


def test_merge_stream_survives_restarts(spark, scratch, odd, odd_obs):
    updates = read_updates(spark, odd)
    history, ckpt = f"{scratch}/history", f"{scratch}/ckpt"
    begin_history(odd_obs, history)
    _run_in_deliveries(spark, scratch, updates.unionByName(updates.limit(50)),
                       lambda src: jobs.merge_updates_stream(spark, src, history, ckpt, 1))
    out = merged_history(spark, history)
    assert difference(out, duck_connection(odd), osq.MERGE_OBSERVATION_UPDATES_SQL) is None


def test_record_stream_emits_all_records(spark, scratch, odd, odd_obs):
    matched_towns(spark, odd).write.parquet(f"{scratch}/matched")
    matched = spark.read.parquet(f"{scratch}/matched")
    codes = read_codes(spark, odd)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _run_in_deliveries(spark, scratch, odd_obs,
                       lambda src: jobs.weather_records_stream(spark, matched, codes, src, sink,
                                                               ckpt, 1))
    out = spark.read.parquet(sink)
    assert difference(out, duck_connection(odd), rs.GENERATE_WEATHER_ALL_TOWNS_SQL) is None


def test_incremental_load_loads_each_file_once(spark, scratch, odd, odd_obs):
    stations = read_stations(spark, odd)
    loaded, quarantine, ckpt = f"{scratch}/loaded", f"{scratch}/quarantine", f"{scratch}/ckpt"
    _run_in_deliveries(spark, scratch, odd_obs,
                       lambda src: jobs.incremental_load_streams(spark, stations, src, loaded,
                                                                 quarantine, ckpt, 1))
    con = duck_connection(odd)
    got = spark.read.parquet(loaded).select(
        "station_id", "location", "day", F.col("year").cast("int"), "min_temp", "max_temp",
        "rainfall", "sunshine", "wind_gust_speed", "humidity_9am", "pressure_9am", "rain_today")
    assert difference(got, con, osq.LOAD_OBSERVATIONS_SQL) is None
    assert difference(spark.read.parquet(quarantine), con, osq.OBSERVATION_QUARANTINE_SQL) is None
    assert {p.split("=")[0] for p in os.listdir(loaded) if "=" in p} == {"year"}
