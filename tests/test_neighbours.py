"""Lent readings, neighbour errors and reissued records on small tables of known answers."""

import datetime as dt

from weatherloom.operators import neighbours, reissue

STATIONS = "station_id long, station_name string, latitude double, longitude double"
VALUES = "station_id long, day date, " + ", ".join(f"{r} double" for r in neighbours.LENT_READINGS)


def test_a_reading_is_lent_from_however_far_and_never_passed_on(spark):
    # Forty made-up stations in a row; only the last one has a maximum temperature.
    stations = spark.createDataFrame([(k, f"s{k:02}", -30.0, 120.0 + k) for k in range(40)], STATIONS)
    first, last = dt.date(2016, 1, 1), dt.date(2016, 1, 3)
    rows = [(k, day, float(k), 30.0 if k == 39 else None, None, 50.0, 1000.0)
            for k in range(40) for day in (first, last)]
    got = {(r["station_id"], r["day"]): r for r in neighbours.without_gaps(
        spark.createDataFrame(rows, VALUES), stations).collect()}
    assert len(got) == 120  # the middle day is in each station's span, though nobody reported
    far = got[(0, first)]
    assert (far["min_temp"], far["max_temp"], far["rainfall"], far["filled"]) == (0.0, 30.0, None, 1)
    assert far["farthest"] > 2000
    middle = got[(5, dt.date(2016, 1, 2))]
    assert middle["min_temp"] is None and middle["filled"] == 0 and middle["farthest"] is None


def test_pairs_of_a_day_sent_many_times_are_counted_not_formed(spark):
    stations = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0, 0.1), (3, "c", None, 0.0)],
                                     STATIONS)
    day = dt.date(2016, 1, 1)
    ours = [(1, day, "Rainy" if k % 2 else "Sunny", float(k % 7), 1.0, 2.0) for k in range(50)]
    theirs = [(2, day, "Rainy", k / 10, 1.0 if k else None, 2.0) for k in range(40)]
    loaded = spark.createDataFrame(
        ours + theirs, "station_id long, day date, condition string, avg_temp double, "
                       "min_temp double, max_temp double")
    got = {r["station_id"]: r for r in neighbours.neighbour_error(loaded, stations).collect()}
    pairs = [abs(a[3] - b[3]) for a in ours for b in theirs[1:]]
    for station in (1, 2):
        row = got[station]
        assert (row["pairs"], row["same_condition"], row["temp_pairs"]) == (2000, 0.5, 1950)
        assert abs(row["temp_error"] - sum(pairs) / len(pairs)) < 1e-9
    assert set(got) == {1, 2}


def test_changes_turn_the_delivered_copies_into_the_new_ones(spark):
    schema = "town_id long, code string"
    before = spark.createDataFrame([(1, "A"), (1, "A"), (1, "A"), (2, None), (3, "C")], schema)
    after = spark.createDataFrame([(1, "A"), (2, None), (2, None), (4, "D")], schema)
    changes = reissue.record_changes(before, after)
    assert sorted((r[0], r[1], r[2] or "") for r in changes.collect()) == [
        ("issue", 2, ""), ("issue", 4, "D"), ("withdraw", 1, "A"), ("withdraw", 1, "A"),
        ("withdraw", 3, "C")]
    updated = reissue.apply_changes(before, changes)
    assert sorted(map(str, updated.collect())) == sorted(map(str, after.collect()))
