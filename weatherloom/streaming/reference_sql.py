"""Reference SQL (DuckDB) for the final tables of the streaming jobs.

Once the whole input has arrived, each streaming job must hold exactly what these batch
statements compute over the complete tables.
"""

from __future__ import annotations

from weatherloom.plans import sql_parts as q
from weatherloom.plans.observation_sql import (
    LOAD_OBSERVATIONS_SQL,
    MERGE_OBSERVATION_UPDATES_SQL,
    MONTHLY_STATION_CLIMATE_SQL,
    OBSERVATION_CONDITIONS_SQL,
)
from weatherloom.plans.record_sql import GENERATE_WEATHER_ALL_TOWNS_SQL
from weatherloom.sources.tables import OBSERVATION_COLUMNS

STREAM_OBSERVATION_CONDITIONS_SQL = OBSERVATION_CONDITIONS_SQL

STREAM_DAILY_CONDITION_COUNTS_SQL = f"""
SELECT {q.day('Date')} AS day, {q.raw_condition()} AS condition, count(*) AS row_count
FROM observations WHERE {q.day('Date')} IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATEST_STATION_DAY_SQL = f"""
WITH p AS (SELECT Location AS location, {q.day('Date')} AS day FROM observations),
m AS (SELECT location, max(day) AS latest_day FROM p WHERE day IS NOT NULL GROUP BY location)
SELECT m.location, m.latest_day, count(*) AS rows_on_latest
FROM m JOIN p ON p.location = m.location AND p.day = m.latest_day
GROUP BY m.location, m.latest_day
"""

STREAM_DISTINCT_OBSERVATIONS_SQL = f"SELECT DISTINCT {', '.join(OBSERVATION_COLUMNS)} FROM observations"

STREAM_WEATHER_RECORDS_SQL = GENERATE_WEATHER_ALL_TOWNS_SQL

STREAM_UPDATE_DELIVERY_LAG_SQL = f"""
WITH u AS (SELECT DISTINCT update_id, delivered_at, change, Date FROM observation_updates),
p AS (SELECT CAST(timezone('UTC', delivered_at::TIMESTAMPTZ) AS DATE) AS delivery_day,
             {q.day('Date')} AS day, change FROM u)
SELECT delivery_day, count(*) AS updates, count(*) FILTER (WHERE change = 'delete') AS deletes,
       CAST(max(delivery_day - day) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE delivery_day - day > 30) AS late_updates
FROM p WHERE day IS NOT NULL GROUP BY delivery_day
"""

STREAM_STATION_RAIN_ALERTS_SQL = f"""
SELECT Location AS location, {q.day('Date')} AS day, max({q.number('Rainfall')}) AS rainfall
FROM observations WHERE {q.day('Date')} IS NOT NULL
GROUP BY 1, 2 HAVING max({q.number('Rainfall')}) > 50
"""

STREAM_MONTHLY_STATION_CLIMATE_SQL = MONTHLY_STATION_CLIMATE_SQL

STREAM_MERGE_OBSERVATION_UPDATES_SQL = MERGE_OBSERVATION_UPDATES_SQL

INCREMENTAL_OBSERVATION_LOAD_SQL = LOAD_OBSERVATIONS_SQL
