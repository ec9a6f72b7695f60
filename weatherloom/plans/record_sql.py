"""Reference SQL (DuckDB) for the record jobs of ``record_jobs``."""

from __future__ import annotations

from weatherloom.plans import sql_parts as q
from weatherloom.plans.observation_sql import LOADED_READINGS_SQL, MERGE_OBSERVATION_UPDATES_SQL

_VALID = q.valid_towns()


def _records(towns_sql: str, day_sql: str | None, obs_filter: str = "TRUE") -> str:
    """Records of the given towns: nearest station, the day (``day_sql`` over the matched row,
    or every observation day when None), observations and codes."""
    matched = f"SELECT * FROM ({q.ranked_pairs(towns_sql)}) WHERE rank = 1"
    if day_sql is None:
        dated = f"SELECT m.* FROM ({matched}) m"
        join_day = ""
        day_col = "o.oday"
    else:
        dated = f"SELECT m.*, {day_sql} AS day FROM ({matched}) m"
        join_day = "AND o.oday = d.day"
        day_col = "d.day"
    return f"""
WITH d AS ({dated}),
o AS (SELECT Location, {q.day('Date')} AS oday, {q.raw_condition()} AS condition,
             {q.mean_temperature()} AS avg_temp, {q.temp_imputed()} AS temp_imputed,
             coalesce({q.number('Pressure9am')}, 1001.0) AS pressure,
             coalesce({q.number('Humidity9am')}, 55.0) AS humidity
      FROM observations)
SELECT d.town_id, c.iata_icao_code AS code, {q.round2('d.latitude')} AS latitude,
       {q.round2('d.longitude')} AS longitude, {day_col} AS day, o.condition, o.avg_temp,
       o.temp_imputed, o.pressure, o.humidity, d.station_name, d.distance
FROM d
JOIN o ON o.Location = d.station_name {join_day}
JOIN airport_codes c ON c.location_name = d.station_name
WHERE {obs_filter}
"""


_SAMPLE = (f"SELECT * FROM ({_VALID}) v ORDER BY {q.draw_bits('sample', 'town_id')}, town_id "
           f"LIMIT 400")

GENERATE_WEATHER_RECORDS_SQL = _records(_SAMPLE, q.random_day("m.town_id"))

GENERATE_WEATHER_ALL_TOWNS_SQL = _records(_VALID, q.random_day("m.town_id"))

TOWN_WEATHER_ON_DAY_SQL = _records(_VALID, "DATE '2016-07-14'")

TOWN_DAILY_WEATHER_2016_SQL = _records(
    _VALID, None, "o.oday BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'")



def record_lines(records_sql: str) -> str:
    """The delivered line of each of the given records."""
    return f"""
SELECT coalesce(code, '') || '|' || {q.label2('latitude')} || ',' || {q.label2('longitude')} || '|'
       || {q.sydney_stamp('day')} || '|' || condition || '|'
       || CASE WHEN temp_imputed THEN '20'
               ELSE CAST(CAST(round(CAST(avg_temp AS DECIMAL(38,12)), 1) AS DECIMAL(38,1))
                         AS VARCHAR) END
       || '|' || {q.plain('pressure')} || '|' || {q.plain('humidity')} AS line
FROM ({records_sql})
"""


WEATHER_RECORD_LINES_SQL = record_lines(GENERATE_WEATHER_RECORDS_SQL)

CONDITION_MIX_OF_RECORDS_SQL = f"""
SELECT condition, count(*) AS records, count(*) FILTER (WHERE temp_imputed) AS default_temps,
       count(*) FILTER (WHERE pressure = 1001) AS pressure_1001, avg(avg_temp) AS mean_avg_temp
FROM ({GENERATE_WEATHER_ALL_TOWNS_SQL}) GROUP BY condition
"""

TOWN_DAY_OBSERVATION_SQL = f"""
WITH d AS (SELECT town_id, station_name, {q.random_day('town_id')} AS day
           FROM ({q.ranked_pairs(_VALID)}) WHERE rank = 1)
SELECT d.town_id, d.station_name, d.day, o.MinTemp, o.MaxTemp, o.Rainfall, o.Sunshine,
       o.WindGustSpeed, o.Humidity9am, o.Pressure9am, o.RainToday
FROM d JOIN observations o ON o.Location = d.station_name AND {q.day('o.Date')} = d.day
"""

RECORD_DROP_REPORT_SQL = f"""
WITH m AS (SELECT town_id, station_name, {q.random_day('town_id')} AS day
           FROM ({q.ranked_pairs(_VALID)}) WHERE rank = 1),
oc AS (SELECT Location, {q.day('Date')} AS day, count(*) AS n FROM observations GROUP BY 1, 2),
cc AS (SELECT location_name, count(*) AS n FROM airport_codes GROUP BY 1),
s AS (SELECT t.town_id,
             CASE WHEN t.latitude IS NULL OR t.longitude IS NULL THEN 'no_coordinates'
                  WHEN m.station_name IS NULL THEN 'no_station'
                  WHEN oc.n IS NULL THEN 'no_observation'
                  WHEN cc.n IS NULL THEN 'no_code' ELSE 'kept' END AS stage,
             coalesce(oc.n, 0) * coalesce(cc.n, 0) AS rec
      FROM towns t LEFT JOIN m ON m.town_id = t.town_id
      LEFT JOIN oc ON oc.Location = m.station_name AND oc.day = m.day
      LEFT JOIN cc ON cc.location_name = m.station_name)
SELECT stage, count(*) AS towns,
       CAST(sum(CASE WHEN stage = 'kept' THEN rec ELSE 0 END) AS BIGINT) AS records
FROM s GROUP BY stage
"""

NEAREST_STATION_WITH_DATA_SQL = f"""
WITH r AS ({q.ranked_pairs(_VALID)}),
d AS (SELECT r.*, {q.random_day('r.town_id')} AS day FROM r),
rep AS (SELECT DISTINCT Location, {q.day('Date')} AS oday FROM observations),
ok AS (SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM rep WHERE rep.Location = d.station_name
                                                           AND rep.oday = d.day)),
b AS (SELECT *, row_number() OVER (PARTITION BY town_id ORDER BY rank) AS rn FROM ok)
SELECT town_id, day, station_id, rank, distance FROM b WHERE rn = 1
"""

IDW_TOWN_TEMPERATURE_SQL = f"""
WITH v AS (SELECT Location, avg({q.number('MaxTemp')}) AS value
           FROM (SELECT DISTINCT * FROM observations)
           WHERE {q.day('Date')} = DATE '2016-07-14' GROUP BY Location
           HAVING avg({q.number('MaxTemp')}) IS NOT NULL),
r AS (SELECT p.*, v.value,
             row_number() OVER (PARTITION BY p.town_id ORDER BY p.rank) AS k
      FROM ({q.ranked_pairs(_VALID)}) p JOIN v ON v.Location = p.station_name)
SELECT town_id, CAST(count(*) AS INTEGER) AS stations_used,
       sum(value / greatest(distance, 1)) / sum(1.0 / greatest(distance, 1)) AS max_temp
FROM r WHERE k <= 3 GROUP BY town_id
"""

_AFTER = f"""
WITH merged AS ({MERGE_OBSERVATION_UPDATES_SQL}),
after AS (WITH observations AS (SELECT *, strftime(day, '%Y-%m-%d') AS Date FROM merged)
          SELECT * FROM ({GENERATE_WEATHER_ALL_TOWNS_SQL}))
SELECT * FROM after
"""

REISSUED_WEATHER_RECORDS_SQL = f"""
SELECT 'withdraw' AS change, * FROM (
  SELECT * FROM ({GENERATE_WEATHER_ALL_TOWNS_SQL}) EXCEPT ALL SELECT * FROM ({_AFTER}))
UNION ALL
SELECT 'issue', * FROM (
  SELECT * FROM ({_AFTER}) EXCEPT ALL SELECT * FROM ({GENERATE_WEATHER_ALL_TOWNS_SQL}))
"""

IMPLAUSIBLE_WEATHER_RECORDS_SQL = f"""
WITH genuine AS (
  SELECT station_name, month(day) AS month, unnest([
    {{'reading': 'avg_temp', 'value': CASE WHEN min_temp IS NOT NULL AND max_temp IS NOT NULL
                                           THEN avg_temp END}},
    {{'reading': 'pressure', 'value': pressure_9am}},
    {{'reading': 'humidity', 'value': humidity_9am}}]) AS g
  FROM ({LOADED_READINGS_SQL})),
envelope AS (SELECT station_name, month, g.reading AS reading, min(g.value) AS lowest,
                    max(g.value) AS highest FROM genuine GROUP BY ALL),
recorded AS (
  SELECT town_id, station_name, day, unnest([{{'reading': 'avg_temp', 'value': avg_temp}},
    {{'reading': 'pressure', 'value': pressure}}, {{'reading': 'humidity', 'value': humidity}}]) AS r
  FROM ({GENERATE_WEATHER_ALL_TOWNS_SQL}))
SELECT town_id, r.station_name, day, r.r.reading, r.r.value, lowest, highest
FROM recorded r JOIN envelope e ON e.station_name = r.station_name AND e.month = month(r.day)
                               AND e.reading = r.r.reading
WHERE r.r.value < lowest OR r.r.value > highest
"""

TOWN_WEATHER_HISTORY_SQL = _records(f"SELECT * FROM ({_VALID}) v ORDER BY town_id LIMIT 1", None,
                                    "o.oday IS NOT NULL")
