"""DuckDB expression builders shared by the reference SQL of the jobs.

The reference SQL states each job's result independently of Spark, over the input tables
registered as views under their names; the tests run both and compare.  These helpers spell the
same definitions as the Spark column functions: hashed draws, whole-mile distance, text parsing,
condition rules and record formatting.
"""

from __future__ import annotations


def draw_bits(tag: str, key: str, seed: int = 42) -> str:
    """Unsigned 32-bit integer from the md5 of '<seed>|<tag>|<key>'."""
    return f"('0x' || substr(md5('{seed}|{tag}|' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


def draw(tag: str, key: str, seed: int = 42) -> str:
    return f"({draw_bits(tag, key, seed)} / 4294967296.0::DOUBLE)"


def random_day(key: str, seed: int = 42) -> str:
    return (f"(DATE '2016-01-01' + CAST((({draw_bits('date', key, seed)} * 1000) >> 32) % 365 "
            f"AS INTEGER))")


def miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Whole miles by the law of cosines on a 3959-mile sphere, cosine clamped; null-safe."""
    x = (f"cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon2}) - radians({lon1}))"
         f" + sin(radians({lat1})) * sin(radians({lat2}))")
    return (f"(CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL "
            f"THEN NULL ELSE CAST(floor(3959 * acos(greatest(-1.0, least(1.0, {x})))) AS INTEGER) END)")


def trimmed(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def number_text(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN {t} END)"


def number(x: str) -> str:
    return f"CAST({number_text(x)} AS DOUBLE)"


def decimal(x: str) -> str:
    return f"CAST({number_text(x)} AS DECIMAL(30,12))"


def day(x: str) -> str:
    t = trimmed(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') THEN try_cast(substr({t}, 1, 10) AS DATE) END)")


def yes_no(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN {t} IN ('Yes', 'No') THEN {t} END)"


def compass(x: str) -> str:
    t = trimmed(x)
    points = ", ".join(f"'{p}'" for p in ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S",
                                          "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"))
    return f"(CASE WHEN {t} IN ({points}) THEN {t} END)"


def condition(rain_today: str, rainfall: str, gust: str, pressure: str, humidity: str,
              sunshine: str) -> str:
    return (f"(CASE WHEN {rain_today} = 'Yes' THEN 'Rainy' WHEN {rainfall} > 20 THEN 'Rainy' "
            f"WHEN trunc({gust}) > 50 THEN 'Windy' WHEN {pressure} < 100 THEN 'Windy' "
            f"WHEN {humidity} > 85 THEN 'Humid' WHEN {sunshine} < 5 THEN 'Cloudy' "
            f"WHEN {sunshine} > 5 AND {sunshine} < 10 THEN 'Partial Cloudy' "
            f"WHEN {sunshine} > 10 THEN 'Sunny' ELSE 'Clear Sky' END)")


def raw_condition() -> str:
    """Condition from the raw observation columns."""
    return condition(yes_no("RainToday"), number("Rainfall"), number("WindGustSpeed"),
                     number("Pressure9am"), number("Humidity9am"), number("Sunshine"))


def mean_temperature() -> str:
    lo, hi = decimal("MinTemp"), decimal("MaxTemp")
    return (f"(CASE WHEN {lo} IS NULL OR {hi} IS NULL THEN 20.0::DOUBLE "
            f"ELSE CAST(round(({lo} + {hi}) * 0.5, 1) AS DOUBLE) END)")


def temp_imputed() -> str:
    return f"({decimal('MinTemp')} IS NULL OR {decimal('MaxTemp')} IS NULL)"


def round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(20,12)), 2) AS DOUBLE)"


def label2(x: str) -> str:
    t = (f"regexp_replace(CAST(CAST(round(CAST({x} AS DECIMAL(20,12)), 2) AS DECIMAL(20,2)) "
         f"AS VARCHAR), '0+$', '')")
    return f"(CASE WHEN {t} LIKE '%.' THEN {t} || '0' ELSE {t} END)"


def plain(x: str) -> str:
    t = f"CAST(CAST({x} AS DECIMAL(38,10)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({t}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


def sydney_stamp(d: str) -> str:
    local = f"CAST({d} AS TIMESTAMP)"
    utc = f"timezone('UTC', timezone('Australia/Sydney', {local}))"
    m = f"date_diff('minute', {utc}, {local})"
    return (f"(strftime({d}, '%Y-%m-%d') || 'T00:00:00.000' || "
            f"CASE WHEN {m} < 0 THEN '-' ELSE '+' END || "
            f"lpad(CAST(abs({m}) // 60 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST(abs({m}) % 60 AS VARCHAR), 2, '0'))")


def valid_towns() -> str:
    return ("SELECT * FROM towns WHERE latitude IS NOT NULL AND longitude IS NOT NULL")


def valid_stations() -> str:
    return ("SELECT * FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL")


def ranked_pairs(towns_sql: str) -> str:
    """Every (town, station) pair of the given towns and stations with coordinates, ranked."""
    return (f"SELECT t.town_id, t.latitude, t.longitude, s.station_id, s.station_name, "
            f"{miles('t.latitude', 't.longitude', 's.latitude', 's.longitude')} AS distance, "
            f"CAST(row_number() OVER (PARTITION BY t.town_id ORDER BY "
            f"{miles('t.latitude', 't.longitude', 's.latitude', 's.longitude')}, s.station_name, "
            f"s.station_id) AS INTEGER) AS rank "
            f"FROM ({towns_sql}) t CROSS JOIN ({valid_stations()}) s")
