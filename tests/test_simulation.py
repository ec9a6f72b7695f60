"""The history that a made-up year is drawn from."""

from weatherloom.operators.simulation import one_row_per_day


def test_choosing_a_row_per_day_sorts_no_texts(spark):
    rows = spark.createDataFrame([(1, 1, "x", "p"), (1, 1, "y", "q"), (1, 2, None, "r")],
                                 "station_id int, day int, text string, value string")
    picked = one_row_per_day(rows, ("text",), ["value"])
    # MD5 of "y" starts with 4, that of "x" with 9.
    assert {tuple(r) for r in picked.collect()} == {(1, 1, "q"), (1, 2, "r")}
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    assert "text" not in plan[:plan.index("Project [station_id")]
