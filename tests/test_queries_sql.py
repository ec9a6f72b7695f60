"""Every job with reference SQL gives exactly the rows of that SQL (run by DuckDB)."""

import pytest

from compare import difference, duck_connection
from weatherloom.plans import (
    matching_jobs as mj,
    matching_sql as ms,
    observation_jobs as oj,
    observation_sql as osq,
    record_jobs as rj,
    record_sql as rs,
)

PAIRS = [
    (mj.nearest_station, ms.NEAREST_STATION_SQL),
    (mj.town_station_distances, ms.TOWN_STATION_DISTANCES_SQL),
    (mj.station_rank_by_distance, ms.STATION_RANK_BY_DISTANCE_SQL),
    (mj.nearest_k_stations, ms.NEAREST_K_STATIONS_SQL),
    (mj.stations_within_radius, ms.STATIONS_WITHIN_RADIUS_SQL),
    (mj.station_pair_distances, ms.STATION_PAIR_DISTANCES_SQL),
    (mj.station_service_area, ms.STATION_SERVICE_AREA_SQL),
    (mj.towns_far_from_station, ms.TOWNS_FAR_FROM_STATION_SQL),
    (mj.state_station_coverage, ms.STATE_STATION_COVERAGE_SQL),
    (mj.nearest_station_sample_distances, ms.NEAREST_STATION_SAMPLE_DISTANCES_SQL),
    (mj.station_proximity_components, ms.STATION_PROXIMITY_COMPONENTS_SQL),
    (mj.town_draws, ms.TOWN_DRAWS_SQL),
    (mj.town_sample, ms.TOWN_SAMPLE_SQL),
    (mj.town_random_days, ms.TOWN_RANDOM_DAYS_SQL),
    (mj.town_place_keys, ms.TOWN_PLACE_KEYS_SQL),
    (mj.town_coordinate_labels, ms.TOWN_COORDINATE_LABELS_SQL),
    (mj.load_towns, ms.LOAD_TOWNS_SQL),
    (rj.generate_weather_records, rs.GENERATE_WEATHER_RECORDS_SQL),
    (rj.weather_record_lines, rs.WEATHER_RECORD_LINES_SQL),
    (rj.generate_weather_all_towns, rs.GENERATE_WEATHER_ALL_TOWNS_SQL),
    (rj.town_weather_on_day, rs.TOWN_WEATHER_ON_DAY_SQL),
    (rj.town_daily_weather_2016, rs.TOWN_DAILY_WEATHER_2016_SQL),
    (rj.condition_mix_of_records, rs.CONDITION_MIX_OF_RECORDS_SQL),
    (rj.town_day_observation, rs.TOWN_DAY_OBSERVATION_SQL),
    (rj.record_drop_report, rs.RECORD_DROP_REPORT_SQL),
    (rj.nearest_station_with_data, rs.NEAREST_STATION_WITH_DATA_SQL),
    (rj.idw_town_temperature, rs.IDW_TOWN_TEMPERATURE_SQL),
    (rj.reissued_weather_records, rs.REISSUED_WEATHER_RECORDS_SQL),
    (rj.town_weather_history, rs.TOWN_WEATHER_HISTORY_SQL),
    (rj.implausible_weather_records, rs.IMPLAUSIBLE_WEATHER_RECORDS_SQL),
    (oj.gap_filled_station_history, osq.GAP_FILLED_STATION_HISTORY_SQL),
    (oj.observation_history_versions, osq.OBSERVATION_HISTORY_VERSIONS_SQL),
    (oj.nearest_station_error, osq.NEAREST_STATION_ERROR_SQL),
    (oj.simulated_station_year, osq.SIMULATED_STATION_YEAR_SQL),
    (oj.parsed_measures, osq.PARSED_MEASURES_SQL),
    (oj.observation_conditions, osq.OBSERVATION_CONDITIONS_SQL),
    (oj.observation_mean_temperature, osq.OBSERVATION_MEAN_TEMPERATURE_SQL),
    (oj.imputed_pressure_humidity, osq.IMPUTED_PRESSURE_HUMIDITY_SQL),
    (oj.observation_days, osq.OBSERVATION_DAYS_SQL),
    (oj.record_timestamps, osq.RECORD_TIMESTAMPS_SQL),
    (oj.station_codes, osq.STATION_CODES_SQL),
    (oj.airport_code_conflicts, osq.AIRPORT_CODE_CONFLICTS_SQL),
    (oj.stations_without_code, osq.STATIONS_WITHOUT_CODE_SQL),
    (oj.distinct_observations, osq.DISTINCT_OBSERVATIONS_SQL),
    (oj.load_observations, osq.LOAD_OBSERVATIONS_SQL),
    (oj.observation_quarantine, osq.OBSERVATION_QUARANTINE_SQL),
    (oj.merge_observation_updates, osq.MERGE_OBSERVATION_UPDATES_SQL),
    (oj.condition_counts_by_station_month, osq.CONDITION_COUNTS_BY_STATION_MONTH_SQL),
    (oj.monthly_station_climate, osq.MONTHLY_STATION_CLIMATE_SQL),
    (oj.annual_rainfall_by_station, osq.ANNUAL_RAINFALL_BY_STATION_SQL),
    (oj.station_completeness, osq.STATION_COMPLETENESS_SQL),
    (oj.station_day_gaps, osq.STATION_DAY_GAPS_SQL),
    (oj.observation_key_conflicts, osq.OBSERVATION_KEY_CONFLICTS_SQL),
    (oj.longest_dry_spell, osq.LONGEST_DRY_SPELL_SQL),
    (oj.rolling_7day_rainfall, osq.ROLLING_7DAY_RAINFALL_SQL),
    (oj.temperature_extremes_by_year, osq.TEMPERATURE_EXTREMES_BY_YEAR_SQL),
    (oj.hottest_days_top10, osq.HOTTEST_DAYS_TOP10_SQL),
    (oj.rain_tomorrow_consistency, osq.RAIN_TOMORROW_CONSISTENCY_SQL),
    (oj.observation_range_outliers, osq.OBSERVATION_RANGE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert difference(job(spark, folder), duck_connection(folder), sql) is None


def test_results_hold_without_ansi_and_in_another_zone(spark, odd):
    con = duck_connection(odd)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for job, sql in [(rj.weather_record_lines, rs.WEATHER_RECORD_LINES_SQL),
                         (oj.parsed_measures, osq.PARSED_MEASURES_SQL),
                         (mj.nearest_station, ms.NEAREST_STATION_SQL)]:
            assert difference(job(spark, odd), con, sql) is None, job.__name__
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
