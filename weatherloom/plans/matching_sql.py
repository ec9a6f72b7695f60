"""Reference SQL (DuckDB) for the town and station jobs of ``matching_jobs``.

Each constant states one job's result over the input tables registered as views under their
names.  The product-and-rank form used here is the plain definition the grid search must equal.
"""

from __future__ import annotations

from weatherloom.plans import sql_parts as q

_VALID_TOWNS = q.valid_towns()
_RANKED = q.ranked_pairs(_VALID_TOWNS)

NEAREST_STATION_SQL = f"""
SELECT town_id, station_id, station_name, distance
FROM ({_RANKED}) WHERE rank = 1
"""

TOWN_STATION_DISTANCES_SQL = f"""
SELECT t.town_id, s.station_id,
       {q.miles('t.latitude', 't.longitude', 's.latitude', 's.longitude')} AS distance
FROM towns t CROSS JOIN weather_stations s
"""

STATION_RANK_BY_DISTANCE_SQL = f"""
SELECT town_id, station_id, distance, rank FROM ({_RANKED})
"""

NEAREST_K_STATIONS_SQL = f"""
SELECT town_id, rank, station_id, station_name, distance FROM ({_RANKED}) WHERE rank <= 3
"""

STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT town_id, station_id, distance FROM ({_RANKED}) WHERE distance <= 50
"""

STATION_PAIR_DISTANCES_SQL = f"""
SELECT a.station_id AS station_a, b.station_id AS station_b,
       {q.miles('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance
FROM ({q.valid_stations()}) a JOIN ({q.valid_stations()}) b ON a.station_id < b.station_id
"""

STATION_SERVICE_AREA_SQL = f"""
WITH n AS (SELECT * FROM ({_RANKED}) WHERE rank = 1),
a AS (SELECT station_id, count(*) AS town_count, avg(distance) AS mean_distance,
             max(distance) AS max_distance FROM n GROUP BY station_id)
SELECT s.station_id, s.station_name, coalesce(a.town_count, 0) AS town_count,
       a.mean_distance, a.max_distance
FROM ({q.valid_stations()}) s LEFT JOIN a ON a.station_id = s.station_id
"""

TOWNS_FAR_FROM_STATION_SQL = f"""
SELECT n.town_id, t.name, t.state_code, n.station_name, n.distance
FROM ({_RANKED}) n JOIN towns t ON t.town_id = n.town_id
WHERE n.rank = 1 AND n.distance > 100
"""

STATE_STATION_COVERAGE_SQL = f"""
SELECT t.state_code, count(*) AS town_count, avg(n.distance) AS mean_distance,
       max(n.distance) AS max_distance, count(*) FILTER (WHERE n.distance > 100) AS far_count
FROM ({_RANKED}) n JOIN towns t ON t.town_id = n.town_id
WHERE n.rank = 1
GROUP BY t.state_code
"""

TOWN_SAMPLE_SQL = f"""
SELECT town_id, {q.draw('sample', 'town_id')} AS u_sample, latitude, longitude
FROM ({_VALID_TOWNS}) v
ORDER BY {q.draw_bits('sample', 'town_id')}, town_id
LIMIT 400
"""

NEAREST_STATION_SAMPLE_DISTANCES_SQL = f"""
WITH smp AS ({TOWN_SAMPLE_SQL})
SELECT town_id, station_name, distance,
       CASE WHEN distance < 25 THEN 'near' WHEN distance < 100 THEN 'mid' ELSE 'far' END AS band
FROM ({q.ranked_pairs('SELECT * FROM smp')}) WHERE rank = 1
"""

TOWN_DRAWS_SQL = f"""
SELECT town_id, {q.draw('sample', 'town_id')} AS u_sample, {q.draw('date', 'town_id')} AS u_date
FROM towns
"""

TOWN_RANDOM_DAYS_SQL = f"""
SELECT town_id, {q.draw('date', 'town_id')} AS u_date, {q.random_day('town_id')} AS day
FROM ({_VALID_TOWNS}) v
"""

TOWN_PLACE_KEYS_SQL = """
WITH k AS (SELECT town_id, name || state_code AS place_key, latitude, longitude FROM towns),
c AS (SELECT place_key, count(*) AS key_count FROM k WHERE place_key IS NOT NULL
      GROUP BY place_key)
SELECT k.town_id, k.place_key, k.latitude, k.longitude, c.key_count
FROM k LEFT JOIN c ON c.place_key = k.place_key
"""

TOWN_COORDINATE_LABELS_SQL = f"""
SELECT town_id, {q.round2('latitude')} AS lat2, {q.round2('longitude')} AS lon2,
       {q.label2('latitude')} || ',' || {q.label2('longitude')} AS label
FROM ({_VALID_TOWNS}) v
"""

LOAD_TOWNS_SQL = """
SELECT town_id, name || state_code AS place_key, latitude, longitude
FROM towns
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

STATION_PROXIMITY_COMPONENTS_SQL = f"""
WITH RECURSIVE s AS ({q.valid_stations()}),
links AS (SELECT a.station_id AS a, b.station_id AS b FROM s a JOIN s b
          ON a.station_id <> b.station_id
          AND {q.miles('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 25),
reach(src, dst) AS (SELECT station_id, station_id FROM s
                    UNION SELECT r.src, l.b FROM reach r JOIN links l ON l.a = r.dst)
SELECT src AS station_id, min(dst) AS component_id, count(DISTINCT dst) AS component_size
FROM reach GROUP BY src
"""
