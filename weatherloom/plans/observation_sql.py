"""Reference SQL (DuckDB) for the observation jobs of ``observation_jobs``."""

from __future__ import annotations

from weatherloom.plans import sql_parts as q
from weatherloom.sources.tables import OBSERVATION_COLUMNS, READING_COLUMNS

_READINGS = ", ".join(READING_COLUMNS)
_ALL = ", ".join(OBSERVATION_COLUMNS)

_PARSED = f"""
SELECT Location AS location, Date AS date_text, {q.day('Date')} AS day,
       {q.number('MinTemp')} AS min_temp, {q.number('MaxTemp')} AS max_temp,
       {q.number('Rainfall')} AS rainfall, {q.number('Sunshine')} AS sunshine,
       {q.number('WindGustSpeed')} AS wind_gust_speed, {q.number('Humidity9am')} AS humidity_9am,
       {q.number('Pressure9am')} AS pressure_9am, {q.yes_no('RainToday')} AS rain_today
FROM observations
"""

PARSED_MEASURES_SQL = _PARSED

OBSERVATION_CONDITIONS_SQL = f"""
SELECT Location AS location, Date AS date_text, {q.day('Date')} AS day,
       {q.raw_condition()} AS condition
FROM observations
"""

OBSERVATION_MEAN_TEMPERATURE_SQL = f"""
SELECT Location AS location, Date AS date_text, {q.day('Date')} AS day,
       {q.mean_temperature()} AS avg_temp, {q.temp_imputed()} AS temp_imputed
FROM observations
"""

IMPUTED_PRESSURE_HUMIDITY_SQL = f"""
SELECT Location AS location, Date AS date_text, {q.day('Date')} AS day,
       coalesce({q.number('Pressure9am')}, 1001.0) AS pressure,
       {q.number('Pressure9am')} IS NULL AS pressure_filled,
       coalesce({q.number('Humidity9am')}, 55.0) AS humidity,
       {q.number('Humidity9am')} IS NULL AS humidity_filled
FROM observations
"""

OBSERVATION_DAYS_SQL = f"""
SELECT Date AS date_text, {q.day('Date')} AS day, count(*) AS row_count
FROM observations GROUP BY Date
"""

RECORD_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT DISTINCT {q.day('Date')} AS day FROM observations)
SELECT day, {q.sydney_stamp('day')} AS stamp FROM d WHERE day IS NOT NULL
"""

STATION_CODES_SQL = """
SELECT s.station_id, s.station_name, c.iata_icao_code AS code
FROM weather_stations s JOIN airport_codes c ON c.location_name = s.station_name
"""

AIRPORT_CODE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT location_name, iata_icao_code FROM airport_codes)
SELECT 'shared_code' AS kind, iata_icao_code AS subject, count(*) AS count
FROM p GROUP BY iata_icao_code HAVING count(*) > 1
UNION ALL
SELECT 'many_codes' AS kind, location_name AS subject, count(*) AS count
FROM p GROUP BY location_name HAVING count(*) > 1
"""

STATIONS_WITHOUT_CODE_SQL = f"""
SELECT s.station_id, s.station_name,
       EXISTS (SELECT 1 FROM airport_codes c
               WHERE lower({q.trimmed('c.location_name')}) = lower({q.trimmed('s.station_name')}))
         AS near_match
FROM weather_stations s
WHERE NOT EXISTS (SELECT 1 FROM airport_codes c WHERE c.location_name = s.station_name)
"""

DISTINCT_OBSERVATIONS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM observations GROUP BY {_ALL}
"""

LOAD_OBSERVATIONS_SQL = f"""
SELECT s.station_id, p.location, p.day, CAST(year(p.day) AS INTEGER) AS year, p.min_temp,
       p.max_temp, p.rainfall, p.sunshine, p.wind_gust_speed, p.humidity_9am, p.pressure_9am,
       p.rain_today
FROM ({_PARSED}) p JOIN weather_stations s ON s.station_name = p.location
WHERE p.day IS NOT NULL
"""

OBSERVATION_QUARANTINE_SQL = f"""
SELECT Date AS date_text, Location AS location,
       CASE WHEN {q.day('Date')} IS NULL THEN 'bad_date' ELSE 'unknown_station' END AS reason
FROM observations o
WHERE {q.day('Date')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM weather_stations s WHERE s.station_name = o.Location)
"""

MERGE_OBSERVATION_UPDATES_SQL = f"""
WITH u AS (SELECT *, {q.day('Date')} AS day FROM observation_updates),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Location, day
                                     ORDER BY delivered_at DESC, update_id DESC) AS rn
        FROM u WHERE day IS NOT NULL) WHERE rn = 1),
h AS (SELECT *, {q.day('Date')} AS day FROM (SELECT DISTINCT * FROM observations))
SELECT Location AS location, day, {_READINGS}, 'observation' AS source
FROM h
WHERE day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w WHERE w.Location = h.Location AND w.day = h.day)
UNION ALL
SELECT Location AS location, day, {_READINGS}, 'update' AS source
FROM w WHERE change <> 'delete'
"""

CONDITION_COUNTS_BY_STATION_MONTH_SQL = f"""
SELECT Location AS location, CAST(date_trunc('month', {q.day('Date')}) AS DATE) AS month,
       {q.raw_condition()} AS condition, count(*) AS day_count
FROM observations WHERE {q.day('Date')} IS NOT NULL
GROUP BY ALL
"""

MONTHLY_STATION_CLIMATE_SQL = f"""
SELECT Location AS location, CAST(date_trunc('month', {q.day('Date')}) AS DATE) AS month,
       count(*) AS rows,
       CAST(avg({q.decimal('MinTemp')}) AS DOUBLE) AS mean_min_temp,
       CAST(avg({q.decimal('MaxTemp')}) AS DOUBLE) AS mean_max_temp,
       CAST(coalesce(sum({q.decimal('Rainfall')}), 0) AS DOUBLE) AS total_rainfall,
       count(*) FILTER (WHERE {q.yes_no('RainToday')} = 'Yes') AS rain_days,
       max({q.number('WindGustSpeed')}) AS max_gust
FROM (SELECT DISTINCT * FROM observations) WHERE {q.day('Date')} IS NOT NULL
GROUP BY 1, 2
"""

ANNUAL_RAINFALL_BY_STATION_SQL = f"""
WITH p AS (SELECT Location AS location, {q.day('Date')} AS day, {q.number('Rainfall')} AS r,
                  {q.decimal('Rainfall')} AS rd
           FROM (SELECT DISTINCT * FROM observations))
SELECT location, CAST(year(day) AS INTEGER) AS year,
       CAST(coalesce(sum(rd), 0) AS DOUBLE) AS total_rainfall,
       count(DISTINCT CASE WHEN r IS NOT NULL THEN day END) AS reported_days,
       first(day ORDER BY r DESC, day) FILTER (WHERE r IS NOT NULL) AS wettest_day,
       max(r) AS wettest_rainfall
FROM p WHERE day IS NOT NULL
GROUP BY 1, 2
"""

_NAMES = ", ".join(f"'{c}'" for c in READING_COLUMNS)


def _missing(c: str) -> str:
    if c in ("WindGustDir", "WindDir9am", "WindDir3pm"):
        parsed = q.compass(c)
    elif c in ("RainToday", "RainTomorrow"):
        parsed = q.yes_no(c)
    else:
        parsed = q.number(c)
    return f"CASE WHEN {parsed} IS NULL THEN 1 ELSE 0 END"


STATION_COMPLETENESS_SQL = f"""
WITH u AS (SELECT Location AS location, unnest([{_NAMES}]) AS column_name,
                  unnest([{', '.join(_missing(c) for c in READING_COLUMNS)}]) AS m
           FROM observations)
SELECT location, column_name, count(*) AS total_rows, CAST(sum(m) AS BIGINT) AS missing_rows,
       sum(m) / count(*) AS missing_share
FROM u GROUP BY location, column_name
"""

STATION_DAY_GAPS_SQL = f"""
WITH sd AS (SELECT DISTINCT s.station_id, {q.day('o.Date')} AS day
            FROM observations o JOIN weather_stations s ON o.Location = s.station_name
            WHERE {q.day('o.Date')} IS NOT NULL),
g AS (SELECT station_id, day,
             day - lag(day) OVER (PARTITION BY station_id ORDER BY day) - 1 AS gap FROM sd)
SELECT station_id, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days_in_period,
       CAST(count(*) AS INTEGER) AS days_reported,
       CAST(max(day) - min(day) + 1 - count(*) AS INTEGER) AS days_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY station_id
"""

OBSERVATION_KEY_CONFLICTS_SQL = f"""
WITH c AS (SELECT {_ALL}, {q.day('Date')} AS day, count(*) AS n FROM observations
           WHERE {q.day('Date')} IS NOT NULL GROUP BY ALL)
SELECT Location AS location, day, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM c GROUP BY Location, day HAVING count(*) > 1
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH p AS (SELECT Location AS location, {q.day('Date')} AS day, {q.number('Rainfall')} AS r
           FROM observations),
d AS (SELECT location, day FROM p WHERE day IS NOT NULL GROUP BY location, day
      HAVING bool_and(coalesce(r = 0, false))),
i AS (SELECT location, day,
             day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS grp
      FROM d),
s AS (SELECT location, count(*) AS n, min(day) AS start FROM i GROUP BY location, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY n DESC, start) AS rn FROM s)
SELECT location, CAST(n AS INTEGER) AS spell_days, start AS spell_start FROM b WHERE rn = 1
"""

ROLLING_7DAY_RAINFALL_SQL = f"""
WITH k AS (SELECT Location AS location, {q.day('Date')} AS day, max({q.decimal('Rainfall')}) AS r
           FROM (SELECT DISTINCT * FROM observations) WHERE {q.day('Date')} IS NOT NULL
           GROUP BY 1, 2)
SELECT location, day, CAST(sum(r) OVER w AS DOUBLE) AS rain_7d,
       CAST(count(r) OVER w AS INTEGER) AS days_counted
FROM k
WINDOW w AS (PARTITION BY location ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_EXTREMES_BY_YEAR_SQL = f"""
SELECT location, CAST(year(day) AS INTEGER) AS year, max(max_temp) AS max_temp,
       first(day ORDER BY max_temp DESC, day) FILTER (WHERE max_temp IS NOT NULL) AS max_day,
       min(min_temp) AS min_temp,
       first(day ORDER BY min_temp, day) FILTER (WHERE min_temp IS NOT NULL) AS min_day
FROM ({_PARSED}) WHERE day IS NOT NULL
GROUP BY 1, 2
HAVING max(max_temp) IS NOT NULL OR min(min_temp) IS NOT NULL
"""

HOTTEST_DAYS_TOP10_SQL = f"""
WITH k AS (SELECT location, day, max(max_temp) AS mt FROM ({_PARSED})
           WHERE day IS NOT NULL AND max_temp IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY mt DESC, location, day) AS INTEGER) AS rank,
       location, day, mt AS max_temp
FROM k ORDER BY rank LIMIT 10
"""

RAIN_TOMORROW_CONSISTENCY_SQL = f"""
WITH p AS (SELECT Location AS location, {q.day('Date')} AS day, {q.yes_no('RainToday')} AS td,
                  {q.yes_no('RainTomorrow')} AS tm
           FROM (SELECT DISTINCT * FROM observations) WHERE {q.day('Date')} IS NOT NULL)
SELECT a.location, count(*) AS pairs,
       count(*) FILTER (WHERE a.tm IS NOT NULL AND b.td IS NOT NULL AND a.tm = b.td) AS agree,
       count(*) FILTER (WHERE a.tm IS NOT NULL AND b.td IS NOT NULL AND a.tm <> b.td) AS disagree,
       count(*) FILTER (WHERE a.tm IS NULL OR b.td IS NULL) AS unknown
FROM p a JOIN p b ON a.location = b.location AND b.day = a.day + 1
GROUP BY a.location
"""

_RANGES = (("MinTemp", "min_temp", -30, 55), ("MaxTemp", "max_temp", -30, 55),
           ("Rainfall", "rainfall", 0, 800), ("Sunshine", "sunshine", 0, 15),
           ("WindGustSpeed", "wind_gust_speed", 0, 250), ("Humidity9am", "humidity_9am", 0, 100),
           ("Pressure9am", "pressure_9am", 850, 1100))

OBSERVATION_RANGE_OUTLIERS_SQL = "\nUNION ALL\n".join(
    [f"SELECT location, date_text, '{raw}' AS column_name, {name} AS value FROM ({_PARSED}) "
     f"WHERE {name} IS NOT NULL AND ({name} < {lo} OR {name} > {hi})"
     for raw, name, lo, hi in _RANGES]
    + [f"SELECT location, date_text, 'MinTemp>MaxTemp' AS column_name, min_temp AS value "
       f"FROM ({_PARSED}) WHERE min_temp > max_temp"])


def _sane(column: str, low: float, high: float) -> str:
    v = q.number(column)
    return f"CASE WHEN {v} BETWEEN {low} AND {high} THEN {v} END"


# Distinct observations that load, with plausible readings only.
LOADED_READINGS_SQL = f"""
SELECT s.station_id, s.station_name, {q.day('Date')} AS day, {q.raw_condition()} AS condition,
       {q.mean_temperature()} AS avg_temp, {_sane('MinTemp', -30, 55)} AS min_temp,
       {_sane('MaxTemp', -30, 55)} AS max_temp, {_sane('Rainfall', 0, 800)} AS rainfall,
       {_sane('Humidity9am', 0, 100)} AS humidity_9am,
       {_sane('Pressure9am', 850, 1100)} AS pressure_9am
FROM (SELECT DISTINCT * FROM observations) o
JOIN weather_stations s ON s.station_name = o.Location
WHERE {q.day('Date')} IS NOT NULL
"""

# Every two different stations with coordinates, the nearest ranked first.
_NEIGHBOURS = f"""
SELECT a.station_id AS a, b.station_id AS b,
       {q.miles('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance,
       row_number() OVER (PARTITION BY a.station_id ORDER BY
         {q.miles('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')},
         b.station_name) AS rank
FROM ({q.valid_stations()}) a JOIN ({q.valid_stations()}) b ON a.station_id <> b.station_id
"""

_LENT = ("min_temp", "max_temp", "rainfall", "humidity_9am", "pressure_9am")

GAP_FILLED_STATION_HISTORY_SQL = f"""
WITH own AS (
  SELECT station_id, day, {', '.join(f'avg({r}) AS {r}' for r in _LENT)}
  FROM ({LOADED_READINGS_SQL})
  WHERE station_id IN (SELECT station_id FROM ({q.valid_stations()})) GROUP BY ALL),
cells AS (SELECT station_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))
                                  AS DATE) AS day FROM own GROUP BY 1),
lent AS (
  SELECT c.station_id, c.day,
         {', '.join(f'arg_min(o.{r}, p.rank) FILTER (o.{r} IS NOT NULL) AS {r}, '
                    f'arg_min(p.distance, p.rank) FILTER (o.{r} IS NOT NULL) AS far_{r}'
                    for r in _LENT)}
  FROM cells c JOIN ({_NEIGHBOURS}) p ON p.a = c.station_id
  JOIN own o ON o.station_id = p.b AND o.day = c.day GROUP BY ALL)
SELECT c.station_id, c.day, {', '.join(f'coalesce(o.{r}, l.{r})' for r in _LENT)},
       {' + '.join(f'CAST(o.{r} IS NULL AND l.{r} IS NOT NULL AS INTEGER)' for r in _LENT)},
       greatest({', '.join(f'CASE WHEN o.{r} IS NULL THEN l.far_{r} END' for r in _LENT)})
FROM cells c LEFT JOIN own o USING (station_id, day) LEFT JOIN lent l USING (station_id, day)
"""

NEAREST_STATION_ERROR_SQL = f"""
WITH l AS (SELECT *, min_temp IS NOT NULL AND max_temp IS NOT NULL AS usable
           FROM ({LOADED_READINGS_SQL}))
SELECT p.a, p.b, any_value(p.distance), count(y.day), avg(CAST(x.condition = y.condition AS INTEGER)),
       count(*) FILTER (x.usable AND y.usable),
       avg(abs(x.avg_temp - y.avg_temp)) FILTER (x.usable AND y.usable)
FROM ({_NEIGHBOURS}) p LEFT JOIN l x ON x.station_id = p.a
LEFT JOIN l y ON y.station_id = p.b AND y.day = x.day
WHERE p.rank = 1 GROUP BY 1, 2
"""

OBSERVATION_HISTORY_VERSIONS_SQL = f"""
WITH u AS (SELECT Location AS location, {q.day('Date')} AS day, * EXCLUDE (Location, Date)
           FROM observation_updates WHERE {q.day('Date')} IS NOT NULL),
steps AS (SELECT *, lead(delivered_at) OVER (PARTITION BY location, day ORDER BY delivered_at)
                      AS valid_to
          FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM u
                QUALIFY row_number() OVER (PARTITION BY location, day, delivered_at
                                           ORDER BY update_id DESC) = 1))
SELECT location, day, {_READINGS}, 'update' AS source, delivered_at AS valid_from, valid_to
FROM steps WHERE change <> 'delete'
UNION ALL
SELECT o.Location, {q.day('o.Date')}, {_READINGS}, 'observation', NULL,
       (SELECT min(delivered_at) FROM steps s
        WHERE s.location = o.Location AND s.day = {q.day('o.Date')})
FROM (SELECT DISTINCT * FROM observations) o WHERE {q.day('o.Date')} IS NOT NULL
"""

_DIGEST = "md5(concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in READING_COLUMNS) + "))"
_SIMULATED_DRAW = q.draw_bits("simulate", "s.station_id || '|' || CAST(s.day + 1 AS DATE)")

SIMULATED_STATION_YEAR_SQL = f"""
WITH RECURSIVE h AS (
  SELECT s.station_id, {q.day('Date')} AS day, {q.raw_condition()} AS condition,
         {q.number('MinTemp')} AS min_temp, {q.number('MaxTemp')} AS max_temp,
         {q.number('Rainfall')} AS rainfall, {q.number('Sunshine')} AS sunshine,
         {q.number('WindGustSpeed')} AS wind_gust_speed, {q.number('Humidity9am')} AS humidity_9am,
         {q.number('Pressure9am')} AS pressure_9am, {q.yes_no('RainToday')} AS rain_today
  FROM observations o JOIN weather_stations s ON s.station_name = o.Location
  WHERE {q.day('Date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.station_id, {q.day('Date')} ORDER BY {_DIGEST}) = 1),
anywhere AS (SELECT station_id, month(day) AS m, list({{'day': day, 'condition': condition}} ORDER BY day) AS days
             FROM h GROUP BY ALL),
after AS (SELECT h.station_id, month(h.day) AS m, p.condition AS before,
                 list({{'day': h.day, 'condition': h.condition}} ORDER BY h.day) AS days
          FROM h JOIN h p ON p.station_id = h.station_id AND p.day = h.day - 1 GROUP BY ALL),
simulated(station_id, day, taken) AS (
  SELECT DISTINCT station_id, DATE '2017-12-31', CAST(NULL AS STRUCT(day DATE, condition VARCHAR)) FROM h
  UNION ALL
  SELECT s.station_id, CAST(s.day + 1 AS DATE),
         coalesce(f.days, a.days)[{_SIMULATED_DRAW} % len(coalesce(f.days, a.days)) + 1]
  FROM simulated s
  LEFT JOIN after f ON f.station_id = s.station_id AND f.m = month(s.day + 1) AND f.before = s.taken.condition
  LEFT JOIN anywhere a ON a.station_id = s.station_id AND a.m = month(s.day + 1)
  WHERE s.day < DATE '2018-12-31')
SELECT h.station_id, s.day, h.day AS source_day, h.* EXCLUDE (station_id, day)
FROM simulated s JOIN h ON h.station_id = s.station_id AND h.day = s.taken.day
"""
