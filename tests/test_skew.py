"""Joins with very common keys."""

import numpy as np

from weatherloom.operators.skew import join_in_parts, join_key_values


def test_rows_of_one_very_common_key_are_spread_over_partitions(spark):
    given = spark.range(4000).selectExpr("id", "if(id % 10 = 0, id, null) key")
    counts = given.groupBy("key").count().selectExpr("key", "count", "count * 2 twice")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = join_key_values(given, counts, ["key"], "count", ["id"])
        rows = found.selectExpr("*", "spark_partition_id() part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(rows) == 4000 and all(r["twice"] == (2 if r["key"] is not None else 7200)
                                     for r in rows)
    sizes = np.unique([r["part"] for r in rows], return_counts=True)[1]
    assert sizes.max() < 2000


def test_a_key_common_on_both_sides_is_joined_in_parts(spark):
    few = spark.range(200).selectExpr("id", "if(id < 150, 'hot', concat('k', id)) k")
    many = spark.range(400).selectExpr("id day", "if(id < 300, 'hot', concat('k', id - 200)) m")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = join_in_parts(few, many, "k", "m", "day").selectExpr(
            "id", "day", "k", "spark_partition_id() part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(found) == len({(r["id"], r["day"]) for r in found}) == 150 * 300 + 50
    assert len({r["part"] for r in found if r["k"] == "hot"}) > 1
