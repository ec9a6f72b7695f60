"""Writers: the delivered record file and delimited text."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from weatherloom.plans.records import write_records
from weatherloom.sources.tables import read_delimited
from weatherloom.streaming.jobs import utc_date

RECORDS = ("town_id bigint, code string, latitude double, longitude double, day date, "
           "condition string, avg_temp double, temp_imputed boolean, pressure double, "
           "humidity double, station_name string, distance int")


def _part_files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def test_record_file_is_one_unquoted_part_and_replaces_output(spark, scratch):
    # Made-up records for the test.
    rows = [(1, "ABC", -30.5, 145.25, dt.date(2016, 7, 14), "Partial Cloudy", 12.5, False,
             1018.0, 61.0, "Station A", 12),
            (2, "XYZ", -21.0, 146.1, dt.date(2016, 4, 3), "Clear Sky", 20.0, True, 1001.0,
             55.0, "Station B", 40)]
    out = os.path.join(scratch, "records")
    write_records(spark.createDataFrame(rows * 50, RECORDS).repartition(5), out)
    parts = _part_files(out)
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert len(text) == 100
    assert set(text) == {
        "ABC|-30.5,145.25|2016-07-14T00:00:00.000+10:00|Partial Cloudy|12.5|1018|61",
        "XYZ|-21.0,146.1|2016-04-03T00:00:00.000+11:00|Clear Sky|20|1001|55"}
    write_records(spark.createDataFrame(rows[:1], RECORDS), out)
    parts = _part_files(out)
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines() == [
        "ABC|-30.5,145.25|2016-07-14T00:00:00.000+10:00|Partial Cloudy|12.5|1018|61"]


def test_delimited_text_binds_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "named")
    spark.createDataFrame([("iata_icao_code|location_name\nABC|Beta, Creek",)], "line string") \
        .write.text(path)
    back = read_delimited(spark, path, "airport_codes", sep="|")
    assert [tuple(r) for r in back.collect()] == [("Beta, Creek", "ABC")]


def test_delivery_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        df = spark.createDataFrame([("2016-03-01 23:30:00",)], "t string").select(
            F.to_timestamp_ntz("t").alias("t"))
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2016, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
