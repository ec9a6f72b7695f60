"""Wide text rows travel as one text, which keeps every value apart."""

from weatherloom.operators.observations import counted_rows, packed_texts, unpacked_texts

# Made up for the test: these values hold the characters that part and mark packed ones.
ROWS = [("a", None), ("a", ""), ("", "a"), (None, "a"), ("a\x1fb", "c"), ("a", "b\x1fc"), ("\x1bn", None),
        ("\x1b", "n"), ("\x1bb", "\x1f"), ("\x1bm\x1b", "\x1b\x1f\x1b"), ("Zoë |,\\", " \n"), (None, None)]


def test_different_rows_stay_apart_and_come_back_whole(spark):
    given = spark.createDataFrame(ROWS, "x string, y string")
    packed = given.select(packed_texts(["x", "y"]).alias("p"))
    assert packed.distinct().count() == len(ROWS)
    assert {tuple(r) for r in unpacked_texts(packed, "p", ["x", "y"]).collect()} == set(ROWS)


def test_copies_are_counted_and_shuffled_as_one_text(spark):
    given = spark.createDataFrame(ROWS + ROWS[:3], "x string, y string")
    counts = counted_rows(given)
    assert counts.columns == ["x", "y", "copies"]
    assert {tuple(r) for r in counts.collect()} == {(*r, 2 if r in ROWS[:3] else 1) for r in ROWS}
    assert "hashpartitioning(_row" in counts._jdf.queryExecution().executedPlan().toString().replace(
        "_groupingexpression", "_row")
