"""Column functions: distance, parsing, labels, draws and formatting, with hand-written cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weatherloom.functions.conditions import condition_label, mean_temperature, temperature_imputed
from weatherloom.functions.draws import hash_bits, random_day
from weatherloom.functions.formatting import (
    local_midnight_stamp,
    one_decimal_text,
    plain_decimal_text,
    record_line,
)
from weatherloom.functions.geo import coordinate_label, great_circle_miles, round_half_away
from weatherloom.functions.parsing import parse_day, parse_number, parse_yes_no
from weatherloom.operators import history
from weatherloom.operators.observations import distinct_rows
from weatherloom.sources.tables import OBSERVATION_COLUMNS


def _one(spark, expr, schema=None, rows=((1,),)):
    df = spark.createDataFrame(list(rows), schema or "x int")
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("lat1,lon1,lat2,lon2,miles", [
    (0.0, 0.0, 0.0, 1.0, 69),
    (0.0, 0.0, 90.0, 0.0, 6218),
    (0.0, 0.0, 0.0, 180.0, 12437),
    (0.0, 179.5, 0.0, -179.5, 69),
])
def test_distance_checks(spark, lat1, lon1, lat2, lon2, miles):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    assert df.select(great_circle_miles("a", "b", "c", "d")).first()[0] == miles


def test_same_point_is_zero_for_every_latitude(spark):
    lats = [(-(10.0 + i / 100.0),) for i in range(3400)]
    df = spark.createDataFrame(lats, "lat double")
    out = df.select(great_circle_miles("lat", F.lit(147.5), "lat", F.lit(147.5)).alias("d"))
    assert {r["d"] for r in out.collect()} == {0}


def test_null_coordinate_gives_null_distance(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(great_circle_miles("a", "b", "c", "d")).first()[0] is None


BASE = {"RainToday": "No", "Rainfall": "0", "WindGustSpeed": "30", "Pressure9am": "1015",
        "Humidity9am": "50", "Sunshine": "NA"}
ALL_NA = {k: "NA" for k in BASE}


@pytest.mark.parametrize("change,label", [
    ({}, "Clear Sky"),
    (ALL_NA, "Clear Sky"),
    ({"RainToday": "Yes", "WindGustSpeed": "90"}, "Rainy"),
    ({"Rainfall": "20"}, "Clear Sky"),
    ({"Rainfall": "20.1"}, "Rainy"),
    ({"WindGustSpeed": "50"}, "Clear Sky"),
    ({"WindGustSpeed": "50.9"}, "Clear Sky"),
    ({"WindGustSpeed": "51"}, "Windy"),
    ({"Pressure9am": "99.9"}, "Windy"),
    ({"Pressure9am": "100"}, "Clear Sky"),
    ({"Pressure9am": "995"}, "Clear Sky"),
    ({"Humidity9am": "85"}, "Clear Sky"),
    ({"Humidity9am": "86"}, "Humid"),
    ({"WindGustSpeed": "51", "Humidity9am": "99"}, "Windy"),
    ({"Humidity9am": "86", "Sunshine": "12"}, "Humid"),
    ({"Sunshine": "4.9"}, "Cloudy"),
    ({"Sunshine": "5"}, "Clear Sky"),
    ({"Sunshine": "5.1"}, "Partial Cloudy"),
    ({"Sunshine": "9.9"}, "Partial Cloudy"),
    ({"Sunshine": "10"}, "Clear Sky"),
    ({"Sunshine": "10.1"}, "Sunny"),
])
def test_condition_rules(spark, change, label):
    row = dict(BASE, **change)
    cols = list(row)
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    expr = condition_label(parse_yes_no("RainToday"), parse_number("Rainfall"),
                           parse_number("WindGustSpeed"), parse_number("Pressure9am"),
                           parse_number("Humidity9am"), parse_number("Sunshine"))
    assert df.select(expr).first()[0] == label


@pytest.mark.parametrize("text,value", [
    ("12.5", 12.5), (" 15.2 ", 15.2), ("20", 20.0), ("-3.0", -3.0), ("+4", 4.0),
    ("NA", None), ("", None), (None, None), ("--", None), ("n/a", None), ("?", None),
    ("12,4", None), ("-", None), ("NaN", None), ("9999", 9999.0), ("1e3", None), (".5", None),
])
def test_number_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_number("t")).first()[0] == value


@pytest.mark.parametrize("text,day", [
    ("2016-02-29", dt.date(2016, 2, 29)), ("2016-02-29 00:00:00", dt.date(2016, 2, 29)),
    (" 2016-03-01 ", dt.date(2016, 3, 1)), ("2016-02-30", None), ("31/12/2016", None),
    ("2015-13-01", None), ("NA", None), ("", None), (None, None),
])
def test_day_parsing(spark, text, day):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day("t")).first()[0] == day


def test_yes_no_parsing(spark):
    df = spark.createDataFrame([("Yes",), (" No ",), ("yes",), ("NA",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_yes_no("t")).collect()] == ["Yes", "No", None, None, None]


def test_draw_check_value(spark):
    df = spark.createDataFrame([(7,)], "town_id bigint")
    assert df.select(hash_bits(42, "date", "town_id")).first()[0] == 768385535


@pytest.mark.parametrize("u,day", [
    (0.0, dt.date(2016, 1, 1)), (0.0595, dt.date(2016, 2, 29)), (0.3645, dt.date(2016, 12, 30)),
    (0.3655, dt.date(2016, 1, 1)), (0.9995, dt.date(2016, 9, 26)),
])
def test_random_day(spark, u, day):
    bits = int(u * 4294967296) + 1
    df = spark.createDataFrame([(bits,)], "b bigint")
    assert df.select(random_day(F.col("b"))).first()[0] == day


def test_december_31_never_drawn(spark):
    df = spark.range(0, 4294967296, 4294967296 // 20000).withColumnRenamed("id", "b")
    days = {r[0] for r in df.select(random_day(F.col("b"))).distinct().collect()}
    assert dt.date(2016, 12, 31) not in days and dt.date(2016, 12, 30) in days


@pytest.mark.parametrize("lo,hi,mean,imputed", [
    ("10.1", "20.2", 15.2, False), ("-0.1", "0", -0.1, False), ("NA", "30", 20.0, True),
    ("12.3", "", 20.0, True), ("0.05", "0", 0.0, False), ("-0.05", "-0.05", -0.1, False),
])
def test_mean_temperature(spark, lo, hi, mean, imputed):
    df = spark.createDataFrame([(lo, hi)], "lo string, hi string")
    row = df.select(mean_temperature("lo", "hi"), temperature_imputed("lo", "hi")).first()
    assert (row[0], row[1]) == (mean, imputed)


@pytest.mark.parametrize("day,stamp", [
    (dt.date(2016, 4, 3), "2016-04-03T00:00:00.000+11:00"),
    (dt.date(2016, 4, 4), "2016-04-04T00:00:00.000+10:00"),
    (dt.date(2016, 10, 2), "2016-10-02T00:00:00.000+10:00"),
    (dt.date(2016, 10, 3), "2016-10-03T00:00:00.000+11:00"),
])
def test_sydney_offsets(spark, day, stamp):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(local_midnight_stamp("d")).first()[0] == stamp


def test_offsets_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.date(2016, 4, 3),)], "d date")
        assert df.select(local_midnight_stamp("d")).first()[0] == "2016-04-03T00:00:00.000+11:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("lat,lon,label", [
    (-21.0, 146.104, "-21.0,146.1"), (-33.8612, 151.2066, "-33.86,151.21"),
    (-21.005, 100.0, "-21.01,100.0"), (0.004, -0.005, "0.0,-0.01"),
])
def test_coordinate_label(spark, lat, lon, label):
    df = spark.createDataFrame([(lat, lon)], "a double, b double")
    assert df.select(coordinate_label("a", "b")).first()[0] == label


def test_round_half_away_on_written_value(spark):
    df = spark.createDataFrame([(-21.005,), (146.105,), (1.004,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [-21.01, 146.11, 1.0]


@pytest.mark.parametrize("value,text", [(1019.0, "1019"), (1014.8, "1014.8"), (1001.0, "1001"),
                                        (55.0, "55"), (30.05, "30.05"), (0.0, "0")])
def test_plain_decimal_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_decimal_text("x")).first()[0] == text


def test_one_decimal_text(spark):
    df = spark.createDataFrame([(20.0,), (-0.1,), (15.2,)], "x double")
    assert [r[0] for r in df.select(one_decimal_text("x")).collect()] == ["20.0", "-0.1", "15.2"]


def test_record_line_shape(spark):
    # A made-up record, shaped like a delivered line.
    df = spark.createDataFrame(
        [("ABC", -30.5, 145.25, dt.date(2016, 7, 14), "Partial Cloudy", 12.5, False, 1018.0, 61.0),
         ("XYZ", -30.5, 145.25, dt.date(2016, 7, 14), "Sunny", 20.0, True, 1001.0, 55.0)],
        "code string, lat double, lon double, day date, cond string, t double, imp boolean, "
        "p double, h double")
    lines = [r[0] for r in df.select(record_line("code", "lat", "lon", "day", "cond", "t", "imp",
                                                 "p", "h")).collect()]
    assert lines == ["ABC|-30.5,145.25|2016-07-14T00:00:00.000+10:00|Partial Cloudy|12.5|1018|61",
                     "XYZ|-30.5,145.25|2016-07-14T00:00:00.000+10:00|Sunny|20|1001|55"]


def test_rows_are_told_apart_in_columns_that_are_not_returned(spark):
    rows = [("s", None, "5"), ("s", "5", None), ("s", "5", None), ("s", "", "5"), (None, "s", "5")]
    obs = spark.createDataFrame(rows, "Location string, MinTemp string, MaxTemp string")
    assert sorted(r[0] or "" for r in distinct_rows(obs, "Location").collect()) == ["", "s", "s", "s"]


def test_history_jobs_do_not_shuffle_whole_rows(spark):
    obs = spark.range(3).selectExpr(*[f"cast(id as string) as {c}" for c in OBSERVATION_COLUMNS])
    for job in (history.monthly_climate, history.annual_rainfall, history.rolling_rainfall,
                history.key_conflicts, history.rain_tomorrow_agreement):
        plan = job(obs)._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("Cloud3pm" in line for line in shuffles), job.__name__
