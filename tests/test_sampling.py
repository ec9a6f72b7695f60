"""Exact reproducible sampling."""

import pytest

from weatherloom.operators.sampling import sample_exact, with_draw


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.range(0, 5000).withColumnRenamed("id", "town_id")


def test_sizes(keyed):
    assert sample_exact(keyed, 0, "town_id").count() == 0
    assert sample_exact(keyed, 400, "town_id").select("town_id").distinct().count() == 400
    assert sample_exact(keyed, 9999, "town_id").count() == 5000


def test_cap_raises_before_work(keyed):
    with pytest.raises(ValueError):
        sample_exact(keyed, 441, "town_id", max_rows=440)


def test_smaller_sample_is_prefix_and_partition_independent(keyed):
    small = {r[0] for r in sample_exact(keyed, 100, "town_id").select("town_id").collect()}
    large = {r[0] for r in sample_exact(keyed.repartition(5), 300, "town_id")
             .select("town_id").collect()}
    assert small <= large


def test_sample_holds_the_smallest_draws(keyed):
    drawn = with_draw(keyed, "town_id", 42).orderBy("_bits", "town_id").limit(1234)
    want = {r[0] for r in drawn.select("town_id").collect()}
    assert {r[0] for r in sample_exact(keyed, 1234, "town_id").select("town_id").collect()} == want
