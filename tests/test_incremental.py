"""Restartable sliced runs and incremental appends of the record job."""

import os

from compare import difference, duck_connection
from weatherloom.plans import record_sql as rs
from weatherloom.plans.incremental import append_new_town_records, records_in_slices
from weatherloom.plans.records import generate_weather
from weatherloom.sources.tables import read_codes, read_observations, read_stations, read_towns


def _inputs(spark, folder):
    return (read_towns(spark, folder), read_stations(spark, folder),
            read_observations(spark, folder), read_codes(spark, folder))


def test_sliced_run_resumes_after_stops(spark, scratch, odd):
    out = f"{scratch}/records"
    inputs = _inputs(spark, odd)
    first = records_in_slices(spark, *inputs, out, slices=6, stop_after=2)
    assert first.count() >= 0
    # A slice that was being written when the run stopped: files present, not committed.
    half = f"{out}/records/slice=4"
    generate_weather(*inputs, n=5).write.mode("overwrite").parquet(half)
    records_in_slices(spark, *inputs, out, slices=6, stop_after=1)
    final = records_in_slices(spark, *inputs, out, slices=6)
    con = duck_connection(odd)
    assert difference(final, con, rs.GENERATE_WEATHER_ALL_TOWNS_SQL) is None
    again = records_in_slices(spark, *inputs, out, slices=6)  # a completed run changes nothing
    assert difference(again, con, rs.GENERATE_WEATHER_ALL_TOWNS_SQL) is None


def test_new_towns_are_appended(spark, scratch, odd):
    towns, stations, obs, codes = _inputs(spark, odd)
    out = f"{scratch}/records"
    earlier = generate_weather(towns.where("town_id % 3 = 0"), stations, obs, codes, n=None)
    earlier.write.parquet(out)
    before = set(os.listdir(out))
    added = append_new_town_records(spark, towns, stations, obs, codes, out)
    assert before <= set(os.listdir(out))  # nothing rewritten, files only added
    full = spark.read.parquet(out)
    assert difference(full, duck_connection(odd), rs.GENERATE_WEATHER_ALL_TOWNS_SQL) is None
    assert added.where("town_id % 3 = 0").count() == 0
    # A second run only retries towns that still have no record, so it adds nothing.
    second = append_new_town_records(spark, towns, stations, obs, codes, out)
    assert second.count() == 0
