"""Approximate queries stay within their stated error bounds."""

from pyspark.sql import functions as F

from compare import duck_connection
from weatherloom.plans import matching_jobs as mj
from weatherloom.plans import matching_sql as ms
from weatherloom.plans import observation_jobs as oj
from weatherloom.plans import sql_parts as q


def test_temperature_quantiles_rank_bounds(spark, sf01):
    got = {r["location"]: r for r in oj.approx_temperature_quantiles(spark, sf01).collect()}
    con = duck_connection(sf01)
    values = con.execute(f"""
        SELECT Location, list({q.number('MaxTemp')} ORDER BY {q.number('MaxTemp')})
        FROM (SELECT DISTINCT * FROM observations)
        WHERE {q.day('Date')} IS NOT NULL AND {q.number('MaxTemp')} IS NOT NULL
        GROUP BY Location""").fetchall()
    assert len(values) == len(got)
    for loc, vals in values:
        n = len(vals)
        row = got[loc]
        assert row["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (loc, col)
            slack = 0.01 * n + 1
            assert any(abs(r - p * n) <= slack for r in ranks), (loc, col)


def test_reporting_stations_close_to_exact(spark, sf01):
    got = {r["day"]: r["stations"] for r in oj.approx_reporting_stations_per_day(spark, sf01).collect()}
    exact = dict(duck_connection(sf01).execute(f"""
        SELECT {q.day('Date')} AS d, count(DISTINCT Location) FROM observations
        WHERE {q.day('Date')} IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 2)


def test_condition_shares_close_to_exact(spark, sf01):
    got = {r["condition"]: r["share"] for r in oj.approx_condition_shares(spark, sf01).collect()}
    exact = dict(duck_connection(sf01).execute(f"""
        SELECT {q.raw_condition()}, count(*) / (SELECT count(*) FROM observations)
        FROM observations GROUP BY 1""").fetchall())
    for label, share in exact.items():
        if share >= 0.01:
            assert abs(got[label] - share) <= 0.005


def test_approx_nearest_within_tolerance(spark, odd):
    got = spark.createDataFrame(mj.approx_nearest_station(spark, odd).collect(),
                                "town_id bigint, station_id bigint, distance int")
    best = {r[0]: r[3] for r in duck_connection(odd).execute(ms.NEAREST_STATION_SQL).fetchall()}
    truth = mj.town_station_distances(spark, odd)
    rows = got.join(truth.withColumnRenamed("distance", "d"), ["town_id", "station_id"]).collect()
    assert len(rows) == len(best)
    for r in rows:
        assert r["distance"] == r["d"]
        assert r["d"] <= 1.02 * best[r["town_id"]] + 1
    assert got.where(F.col("town_id").isNull()).count() == 0
