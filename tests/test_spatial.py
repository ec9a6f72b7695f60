"""Spatial operators: the grid search must equal the plain rank-everything definition."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from weatherloom.functions.geo import Grid
from weatherloom.operators import spatial
from weatherloom.operators.spatial import (
    Tolerance,
    distance_matrix,
    nearest_reporting,
    nearest_stations,
    plan_search,
    rank_all_stations,
    stations_within,
)

TOWN_SCHEMA = "town_id bigint, latitude double, longitude double"
STATION_SCHEMA = "station_id bigint, station_name string, latitude double, longitude double"


def _made_up_points(seed, n, spread):
    """Made-up coordinates for the test: clustered, scattered, polar, across the date line,
    swapped, placeholder and null."""
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.6:
            pts.append((-25 + rnd.uniform(-spread, spread), 135 + rnd.uniform(-spread, spread)))
        elif kind < 0.7:
            pts.append((rnd.uniform(-90, 90), rnd.uniform(-180, 180)))
        elif kind < 0.75:
            pts.append((rnd.choice([89.9, -89.95, 90.0, -90.0]), rnd.uniform(-180, 180)))
        elif kind < 0.82:
            pts.append((rnd.uniform(-5, 5), rnd.choice([179.9, -179.95, 180.0, -180.0])))
        elif kind < 0.87:
            pts.append((rnd.uniform(100, 170), rnd.uniform(-50, -10)))  # swapped, out of range
        elif kind < 0.92:
            pts.append((0.0, 0.0))
        elif kind < 0.95:
            pts.append((None, rnd.uniform(0, 10)))
        else:
            pts.append((round(rnd.uniform(-30, -20), 1), round(rnd.uniform(130, 140), 1)))
    return pts


@pytest.fixture(scope="module")
def geo(spark):
    towns = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(_made_up_points(1, 600, 15))], TOWN_SCHEMA)
    st_pts = _made_up_points(2, 120, 15)
    st_pts += st_pts[:6]  # stations at exactly the same spot: distances tie
    stations = spark.createDataFrame(
        [(1000 + i, f"S{(i * 7919) % 1000:04d}", a, b) for i, (a, b) in enumerate(st_pts)],
        STATION_SCHEMA)
    return towns, stations


def _brute_ranked(towns, stations):
    t = towns.where("latitude is not null and longitude is not null")
    s = stations.where("latitude is not null and longitude is not null")
    pairs = distance_matrix(t, s)
    w = Window.partitionBy("town_id").orderBy("distance", "station_name", "station_id")
    return pairs.withColumn("rank", F.row_number().over(w))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("width", [None, 0.001, 8.0])
@pytest.mark.parametrize("k", [1, 3])
def test_nearest_equals_brute_force(spark, geo, width, k):
    towns, stations = geo
    plan = Grid.for_width(width) if width else plan_search(stations, k=k)
    got = nearest_stations(towns, stations, k=k, plan=plan, keep_rank=True)
    want = _brute_ranked(towns, stations).where(F.col("rank") <= k)
    cols = ["town_id", "rank", "station_id", "distance"]
    assert _rows(got, cols) == _rows(want, cols)


def test_within_radius_equals_brute_force(spark, geo):
    towns, stations = geo
    got = stations_within(towns, stations, 300)
    want = _brute_ranked(towns, stations).where(F.col("distance") <= 300)
    cols = ["town_id", "station_id", "distance"]
    assert _rows(got, cols) == _rows(want, cols)


def test_rank_all_equals_brute_force(spark, geo):
    towns, stations = geo
    cols = ["town_id", "station_id", "distance", "rank"]
    assert _rows(rank_all_stations(towns, stations), cols) == _rows(_brute_ranked(towns, stations), cols)


def test_whole_mile_tie_goes_to_smaller_name(spark):
    towns = spark.createDataFrame([(1, 0.0, 0.0)], TOWN_SCHEMA)
    stations = spark.createDataFrame([(1, "B", 0.0, 0.105), (2, "A", 0.0, 0.11)], STATION_SCHEMA)
    row = nearest_stations(towns, stations).first()
    assert (row["station_name"], row["distance"]) == ("A", 7)


def test_null_station_never_matches(spark):
    towns = spark.createDataFrame([(1, -30.0, 140.0)], TOWN_SCHEMA)
    stations = spark.createDataFrame([(1, "NULLSPOT", None, None), (2, "Far", 10.0, 10.0)],
                                     STATION_SCHEMA)
    assert nearest_stations(towns, stations).first()["station_name"] == "Far"


def test_no_station_gives_no_rows(spark):
    towns = spark.createDataFrame([(1, -30.0, 140.0)], TOWN_SCHEMA)
    stations = spark.createDataFrame([(1, "X", None, 1.0)], STATION_SCHEMA)
    assert nearest_stations(towns, stations).count() == 0


def test_tolerance_bound_holds(spark, geo):
    towns, stations = geo
    best = {r["town_id"]: r["distance"] for r in nearest_stations(towns, stations).collect()}
    approx = nearest_stations(towns, stations, tolerance=Tolerance(1.02, 1.0))
    truth = distance_matrix(towns, stations).select("town_id", "station_id", "distance")
    rows = approx.select("town_id", "station_id", F.col("distance").alias("d")).join(
        truth, ["town_id", "station_id"]).collect()
    assert len(rows) == len(best)
    for r in rows:
        assert r["d"] == r["distance"]
        assert r["d"] <= 1.02 * best[r["town_id"]] + 1


def test_result_survives_repartitioning(spark, geo):
    towns, stations = geo
    a = _rows(nearest_stations(towns, stations), ["town_id", "station_id"])
    b = _rows(nearest_stations(towns.repartition(7), stations.repartition(3)),
              ["town_id", "station_id"])
    assert a == b


def test_match_on_restricts_candidates(spark):
    towns = spark.createDataFrame([(1, 0.0, 0.0, 1), (2, 0.0, 0.0, 2)],
                                  TOWN_SCHEMA + ", day int")
    stations = spark.createDataFrame(
        [(1, "Near", 0.0, 0.1, 1), (2, "Far", 0.0, 2.0, 1), (2, "Far", 0.0, 2.0, 2)],
        STATION_SCHEMA + ", day int")
    got = nearest_stations(towns, stations, match_on=("day",))
    assert _rows(got, ["town_id", "station_name"]) == [(1, "Near"), (2, "Far")]


def test_towns_far_from_all_stations_are_spread_over_tasks(spark):
    """Made-up towns on one far-off point, which only the coarsest grid can answer."""
    rnd = random.Random(4)
    stations = spark.createDataFrame(
        [(k, f"S{k}", rnd.uniform(-35, -25), rnd.uniform(130, 140)) for k in range(400)],
        STATION_SCHEMA)
    towns = spark.createDataFrame([(k, 60.0, -40.0) for k in range(3000)], TOWN_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join small partitions
        found = nearest_stations(towns, stations).selectExpr(
            "*", "spark_partition_id() part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found) == 3000 and len({r["station_id"] for r in found}) == 1
    assert len({r["part"] for r in found}) > 1


def test_the_grid_is_refined_where_stations_crowd(spark):
    crowd = spark.range(3000).selectExpr("id station_id", "concat('S', id) station_name",
                                         "-30 + id * 1e-5 latitude", "140 + id % 7 * 1e-5 longitude")
    spread = spark.range(100).selectExpr("id + 9000 station_id", "concat('T', id) station_name",
                                         "-40 + id * 0.2D latitude", "120 + id * 0.2D longitude")
    assert plan_search(crowd.union(spread)).width < 0.01


def test_ranking_all_stations_moves_only_the_points(spark):
    points = spark.range(50).selectExpr("id town_id", "-20.0 - id / 7 latitude", "140.0 + id / 9 longitude")
    stations = spark.range(30).selectExpr("id station_id", "concat('S', id) station_name",
                                          "-20.0 - id / 5 latitude", "141.0 + id / 4 longitude")
    ranked = rank_all_stations(points, stations)
    assert ranked.count() == 50 * 30
    prepared = ranked._jdf.queryExecution().executedPlan().toString()
    before_join = prepared[:prepared.index("NestedLoopJoin")]
    assert "Exchange" not in before_join and "CartesianProduct" not in prepared


def test_nearest_of_a_cell_list_equals_that_of_its_pairs(spark):
    points = spark.range(20_000).selectExpr(
        "id town_id", "-20.0 - (id % 100) / 50 latitude", "140.0 + (id % 137) / 70 longitude")
    stations = spark.range(2_000).selectExpr(
        "id station_id", "concat('S', id) station_name", "-20.0 - (id % 41) / 20 latitude",
        "140.0 + (id % 47) / 23 longitude")
    grid = plan_search(stations)
    p, s = spatial._level_inputs(
        spatial._prepared_points(points, "town_id", "latitude", "longitude"),
        spatial._thin_colocated(spatial._prepared_stations(stations, spatial.StationColumns()), 1, ()),
        grid, True)
    pairs = p.join(s, F.col("_p_cell") == F.col("_cell"), "left")
    columns = ["town_id", "_s_key", "_s_name", "_d", "_n", "_kd"]
    found = spatial._best_of_cell(p, s, "town_id").select(*columns)
    plain = spatial._best_of_block(spatial._with_miles(pairs), p.columns, "town_id", 1).select(*columns)
    assert found.count() == 20_000
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_nearest_reporting_station_equals_brute_force(spark, geo, monkeypatch):
    # On day 0 most stations reported, on day 1 few, on day 2 one and on day 3 none.
    monkeypatch.setattr(spatial, "ASKED_STATIONS", (2, 5))
    towns, stations = geo
    spots = towns.where("latitude is not null").select(
        "latitude", "longitude", (F.col("town_id") % 4).cast("int").alias("day")).distinct()
    every = stations.select("station_id", F.explode(F.array(*map(F.lit, range(3)))).alias("day"))
    reported = every.where("day = 0 and station_id % 3 > 0 or day = 1 and station_id % 20 = 1 "
                           "or day = 2 and station_id = 1001")
    pairs = distance_matrix(spots, stations).where("distance is not null").join(
        reported, ["station_id", "day"])
    best = pairs.groupBy("latitude", "longitude", "day").agg(
        F.min(F.struct("distance", "station_name", "station_id")).alias("b"))
    want = {(r[0], r[1], r[2]): (r.b.station_id, r.b.distance) for r in best.collect()}
    got = nearest_reporting(spots, stations, reported).collect()
    assert {(r.latitude, r.longitude, r.day): (r.station_id, r.distance) for r in got} == want
    assert len(got) == len(want) and {r.day for r in got} == {0, 1, 2}


def test_station_days_are_not_copied_for_places_with_a_reporting_neighbour(spark, geo, monkeypatch):
    searched = []
    search = spatial.nearest_stations

    def noted(*args, **options):
        searched.append(options.get("match_on", ()))
        return search(*args, **options)

    monkeypatch.setattr(spatial, "nearest_stations", noted)
    towns, stations = geo
    spots = towns.where("latitude is not null").select("latitude", "longitude", F.lit(1).alias("day"))
    nearest_reporting(spots.distinct(), stations, stations.select("station_id", F.lit(1).alias("day")))
    assert searched and not any(searched)
