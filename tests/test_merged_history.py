"""The history table: updates replace the years that they touch and nothing else."""

import glob
import os
import re

from pyspark.sql import functions as F

from weatherloom.operators.updates import history_as_of, merge_updates
from weatherloom.plans import observation_jobs, record_jobs
from weatherloom.plans.merged_history import begin_history, merge_into_history, merged_history
from weatherloom.plans.station_store import observations_of_stations, write_by_station
from weatherloom.sources.tables import read_observations, read_updates


def _files(path: str) -> dict[str, set[str]]:
    return {os.path.basename(year): {os.path.basename(f) for f in glob.glob(f"{year}/*.parquet")}
            for year in glob.glob(f"{path}/year=*")}


def _plain(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_untouched_years_keep_their_files(spark, scratch, odd):
    path = f"{scratch}/history"
    begin_history(read_observations(spark, odd), path)
    before = _files(path)
    late = read_updates(spark, odd).where("Date like '2012-%' or Date like '2015-%'")
    merge_into_history(path, late, "a")
    after = _files(path)
    assert {y for y in before if before[y] != after[y]} == {"year=2012", "year=2015"}
    held = _plain(merged_history(spark, path))
    merge_into_history(path, late, "a")  # a step applied before
    assert _files(path) == after
    merge_into_history(path, late, "again")  # the same rows sent once more
    assert _plain(merged_history(spark, path)) == held


def test_years_beyond_the_open_files_lose_nothing(spark, scratch, odd, monkeypatch):
    from weatherloom.plans import merged_history as module
    before = spark.conf.get(module.OPEN_FILES)
    begin_history(read_observations(spark, odd), f"{scratch}/all")
    monkeypatch.setattr(module, "YEARS_AT_ONCE", 2)
    begin_history(read_observations(spark, odd), f"{scratch}/few")
    assert _plain(merged_history(spark, f"{scratch}/few")) == _plain(merged_history(spark, f"{scratch}/all"))
    assert spark.conf.get(module.OPEN_FILES) == before


def test_updates_in_any_order_give_the_same_history(spark, scratch, odd):
    updates = read_updates(spark, odd)
    held = []
    for name, order in (("early", [0, 1]), ("late", [1, 0])):
        begin_history(read_observations(spark, odd), f"{scratch}/{name}")
        for k in order:
            merge_into_history(f"{scratch}/{name}", updates.where(f"update_id % 2 = {k}"), str(k))
        held.append(_plain(merged_history(spark, f"{scratch}/{name}")))
    assert held[0] == held[1]


def test_an_interrupted_merge_is_finished_by_the_next_run(spark, scratch, odd, monkeypatch):
    from weatherloom.plans import merged_history as module
    path, updates = f"{scratch}/history", read_updates(spark, odd)
    begin_history(read_observations(spark, odd), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(module, "_replace_years", stop)
        try:
            merge_into_history(path, updates, "a")
        except KeyboardInterrupt:
            pass
    merge_into_history(path, updates, "a")
    begin_history(read_observations(spark, odd), f"{scratch}/whole")
    merge_into_history(f"{scratch}/whole", updates, "a")
    assert _plain(merged_history(spark, path)) == _plain(merged_history(spark, f"{scratch}/whole"))


def test_a_report_on_one_town_reads_one_partition(spark, scratch, odd):
    history = f"{scratch}/by-station"
    write_by_station(read_observations(spark, odd), history)
    name = read_observations(spark, odd).first()["Location"]
    few = observations_of_stations(spark, history, [name])
    plan = few._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)
    everyone = record_jobs.generate_weather_all_towns(spark, odd)
    town = everyone.first()["town_id"]
    report = record_jobs.town_weather_history(spark, odd, town, history)
    own = everyone.where(f"town_id = {town}")
    day = own.first()["day"]
    assert _plain(report.where(f"day = date'{day}'")) == _plain(own)
    assert record_jobs.town_weather_history(spark, odd, -1, history).count() == 0


def test_versions_without_an_end_are_the_merged_history(spark, odd):
    updates = read_updates(spark, odd)
    versions = observation_jobs.observation_history_versions(spark, odd)
    held = merge_updates(read_observations(spark, odd), updates)
    assert _plain(versions.where("valid_to is null").select(held.columns)) == _plain(held)
    at = updates.orderBy("delivered_at").offset(updates.count() // 2).first()["delivered_at"]
    known = merge_updates(read_observations(spark, odd), updates.where(F.col("delivered_at") <= at))
    assert _plain(history_as_of(versions, at)) == _plain(known)
