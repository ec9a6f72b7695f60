"""Analytics over the observation history, per station, month, year or day.

Design notes for scale:

* Every aggregation is keyed by (station, period) and is algebraic (count, sum, min, max,
  min-of-struct), so Spark combines partially on the map side.  A station that holds a third of
  the rows, or re-delivers the same day many times, is reduced before the shuffle.
* Windows are only applied after reducing to one row per (station, day); a partition then holds
  at most one row per calendar day of that station, bounded by the calendar rather than by the
  data volume.
* Sums of readings are taken in DECIMAL, so results do not depend on the order in which
  partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.parsing import (
    parse_compass,
    parse_day,
    parse_decimal,
    parse_number,
    parse_yes_no,
)
from weatherloom.operators.observations import (
    condition_of_parsed,
    distinct_rows,
    parse_measures,
    row_digest,
)
from weatherloom.sources.tables import READING_COLUMNS

NUMERIC_READINGS = tuple(c for c in READING_COLUMNS
                         if c not in ("WindGustDir", "WindDir9am", "WindDir3pm",
                                      "RainToday", "RainTomorrow"))
DIRECTION_READINGS = ("WindGustDir", "WindDir9am", "WindDir3pm")
YES_NO_READINGS = ("RainToday", "RainTomorrow")

# Plausible ranges (inclusive) of the parsed readings; values outside are reported as outliers.
READING_RANGES = (
    ("MinTemp", "min_temp", -30, 55),
    ("MaxTemp", "max_temp", -30, 55),
    ("Rainfall", "rainfall", 0, 800),
    ("Sunshine", "sunshine", 0, 15),
    ("WindGustSpeed", "wind_gust_speed", 0, 250),
    ("Humidity9am", "humidity_9am", 0, 100),
    ("Pressure9am", "pressure_9am", 850, 1100),
)


def _dec_sum_as_double(c) -> F.Column:
    return F.sum(c).cast("double")


def condition_counts_by_month(obs: DataFrame) -> DataFrame:
    """Rows per (location, month, condition label); rows without a valid day are left out."""
    parsed = parse_measures(obs).where(F.col("day").isNotNull())
    return (parsed.select("location", F.trunc("day", "month").alias("month"),
                          condition_of_parsed().alias("condition"))
            .groupBy("location", "month", "condition")
            .agg(F.count(F.lit(1)).alias("day_count")))


def monthly_climate(obs: DataFrame) -> DataFrame:
    """Monthly summary per station over distinct observation rows.

    rows, mean minimum and maximum temperature, rainfall total (0 when none is known), rain days
    and strongest gust.
    """
    rows = distinct_rows(obs, "Location", "Date", "MinTemp", "MaxTemp", "Rainfall", "RainToday",
                         "WindGustSpeed")
    parsed = rows.withColumn("day", parse_day("Date")).where(F.col("day").isNotNull())
    return (parsed.groupBy(F.col("Location").alias("location"),
                           F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(parse_decimal("MinTemp")).cast("double").alias("mean_min_temp"),
                 F.avg(parse_decimal("MaxTemp")).cast("double").alias("mean_max_temp"),
                 F.coalesce(_dec_sum_as_double(parse_decimal("Rainfall")),
                            F.lit(0.0)).alias("total_rainfall"),
                 F.count_if(parse_yes_no("RainToday") == "Yes").alias("rain_days"),
                 F.max(parse_number("WindGustSpeed")).alias("max_gust")))


def annual_rainfall(obs: DataFrame) -> DataFrame:
    """Yearly rainfall per station over distinct rows, with the wettest day (earliest on ties)."""
    parsed = (distinct_rows(obs, "Location", "Date", "Rainfall").withColumn("day", parse_day("Date"))
              .where(F.col("day").isNotNull()))
    rain = parse_number("Rainfall")
    wettest = F.min(F.when(rain.isNotNull(), F.struct((-rain).alias("neg"), F.col("day"))))
    out = (parsed.groupBy(F.col("Location").alias("location"), F.year("day").alias("year"))
           .agg(F.coalesce(_dec_sum_as_double(parse_decimal("Rainfall")),
                           F.lit(0.0)).alias("total_rainfall"),
                F.count_distinct(F.when(rain.isNotNull(), F.col("day"))).alias("reported_days"),
                wettest.alias("_w")))
    return out.select("location", "year", "total_rainfall", "reported_days",
                      F.col("_w.day").alias("wettest_day"),
                      (-F.col("_w.neg")).alias("wettest_rainfall"))


def missing_shares(obs: DataFrame) -> DataFrame:
    """Share of missing values of each of the 21 reading columns per station.

    One pass: a partial aggregate counts the missing values of every column per station, then
    the 21 counts are unpivoted into rows.
    """
    def missing(c: str) -> F.Column:
        if c in DIRECTION_READINGS:
            parsed = parse_compass(c)
        elif c in YES_NO_READINGS:
            parsed = parse_yes_no(c)
        else:
            parsed = parse_number(c)
        return F.count_if(parsed.isNull()).alias(c)

    wide = obs.groupBy(F.col("Location").alias("location")).agg(
        F.count(F.lit(1)).alias("total_rows"), *[missing(c) for c in READING_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in READING_COLUMNS)
    long = wide.selectExpr("location", "total_rows",
                           f"stack({len(READING_COLUMNS)}, {pairs}) as (column_name, missing_rows)")
    return long.select("location", "column_name", "total_rows", "missing_rows",
                       (F.col("missing_rows") / F.col("total_rows")).alias("missing_share"))


def station_days(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (station_id, day) with an observation whose Location is the station's exact name."""
    days = (obs.select(F.col("Location").alias("_loc"), parse_day("Date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    st = stations.select("station_id", F.col("station_name").alias("_loc"))
    return days.join(st, "_loc").select("station_id", "day")


def day_gaps(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: reporting period, reported and missing days, longest run of missing days."""
    sd = station_days(obs, stations)
    w = Window.partitionBy("station_id").orderBy("day")
    gaps = sd.withColumn("_gap", F.date_diff("day", F.lag("day").over(w)) - 1)
    return (gaps.groupBy("station_id")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).cast("int").alias("days_reported"),
                 F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))
            .withColumn("days_in_period",
                        (F.date_diff("last_day", "first_day") + 1).cast("int"))
            .withColumn("days_missing", (F.col("days_in_period") - F.col("days_reported")).cast("int"))
            .select("station_id", "first_day", "last_day", "days_in_period", "days_reported",
                    "days_missing", "longest_gap"))


def key_conflicts(obs: DataFrame) -> DataFrame:
    """Station-days (Location, parsed day) with more than one distinct row.

    Rows are first collapsed to distinct rows with their copy count (partial aggregation), so
    re-deliveries never reach a single task as raw rows.
    """
    counted = (obs.select("Location", parse_day("Date").alias("day"), *row_digest(obs.columns))
               .where(F.col("day").isNotNull())
               .groupBy("Location", "day", "_row_a", "_row_b").agg(F.count(F.lit(1)).alias("_copies")))
    return (counted.groupBy(F.col("Location").alias("location"), "day")
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") > 1))


def longest_dry_spells(obs: DataFrame) -> DataFrame:
    """Per station, the longest run of consecutive dry days (earliest run on ties).

    A day is dry when every row of the (location, day) key has a rainfall of exactly 0; a missing
    or positive rainfall, or a day without rows, ends a run.  Runs are found as islands: for
    consecutive days, day number minus row number is constant.
    """
    parsed = parse_measures(obs).where(F.col("day").isNotNull())
    daily = (parsed.groupBy("location", "day")
             .agg(F.bool_and(F.coalesce(F.col("rainfall") == 0, F.lit(False))).alias("_dry"))
             .where("_dry"))
    w = Window.partitionBy("location").orderBy("day")
    islands = daily.withColumn(
        "_island", F.date_diff("day", F.lit("1970-01-01").cast("date")) - F.row_number().over(w))
    spells = (islands.groupBy("location", "_island")
              .agg(F.count(F.lit(1)).cast("int").alias("spell_days"),
                   F.min("day").alias("spell_start")))
    best = spells.groupBy("location").agg(
        F.min(F.struct((-F.col("spell_days")).alias("neg"), F.col("spell_start"))).alias("_b"))
    return best.select("location", (-F.col("_b.neg")).cast("int").alias("spell_days"),
                       F.col("_b.spell_start").alias("spell_start"))


def rolling_rainfall(obs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day rainfall per station-day over distinct rows.

    Daily rainfall is the largest non-null value among the key's rows; the window is a RANGE
    over calendar day numbers, so days without rows add nothing.
    """
    parsed = (distinct_rows(obs, "Location", "Date", "Rainfall").withColumn("day", parse_day("Date"))
              .where(F.col("day").isNotNull()))
    daily = (parsed.groupBy(F.col("Location").alias("location"), "day")
             .agg(F.max(parse_decimal("Rainfall")).alias("_rain")))
    daynum = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("location").orderBy(daynum).rangeBetween(-(days - 1), 0))
    return daily.select(
        "location", "day",
        F.sum("_rain").over(w).cast("double").alias("rain_7d"),
        F.count("_rain").over(w).cast("int").alias("days_counted"),
    )


def temperature_extremes(obs: DataFrame) -> DataFrame:
    """Hottest and coldest reading per station and year, with the earliest day of each."""
    parsed = parse_measures(obs).where(F.col("day").isNotNull())
    hot = F.min(F.when(F.col("max_temp").isNotNull(),
                       F.struct((-F.col("max_temp")).alias("neg"), F.col("day"))))
    cold = F.min(F.when(F.col("min_temp").isNotNull(),
                        F.struct(F.col("min_temp").alias("v"), F.col("day"))))
    out = (parsed.groupBy("location", F.year("day").alias("year"))
           .agg(hot.alias("_h"), cold.alias("_c"))
           .where(F.col("_h").isNotNull() | F.col("_c").isNotNull()))
    return out.select("location", "year", (-F.col("_h.neg")).alias("max_temp"),
                      F.col("_h.day").alias("max_day"), F.col("_c.v").alias("min_temp"),
                      F.col("_c.day").alias("min_day"))


def hottest_days(obs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hottest station-days; ties ordered by location, then day.

    Each task keeps its own best ``top`` rows (TakeOrderedAndProject), so only ``top`` rows per
    partition ever meet.
    """
    parsed = parse_measures(obs).where(F.col("day").isNotNull() & F.col("max_temp").isNotNull())
    daily = parsed.groupBy("location", "day").agg(F.max("max_temp").alias("max_temp"))
    best = daily.orderBy(F.col("max_temp").desc(), "location", "day").limit(top)
    w = Window.orderBy(F.col("max_temp").desc(), "location", "day")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "location", "day",
                       "max_temp")


def rain_tomorrow_agreement(obs: DataFrame) -> DataFrame:
    """Per station: pairs of rows on consecutive days and how RainTomorrow matches RainToday.

    Instead of joining every row of a day with every row of the next, each (location, day) is
    reduced to counts of Yes / No / unknown, and the pair counts are products of those counts.
    """
    parsed = (distinct_rows(obs, "Location", "Date", "RainToday", "RainTomorrow")
              .select(F.col("Location").alias("location"), parse_day("Date").alias("day"),
                      parse_yes_no("RainToday").alias("today"),
                      parse_yes_no("RainTomorrow").alias("tomorrow"))
              .where(F.col("day").isNotNull()))
    per_day = parsed.groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tomorrow") == "Yes").alias("t_yes"),
        F.count_if(F.col("tomorrow") == "No").alias("t_no"),
        F.count_if(F.col("today") == "Yes").alias("d_yes"),
        F.count_if(F.col("today") == "No").alias("d_no"),
    )
    by_day = Window.partitionBy("location").orderBy("day")
    pairs = (per_day.where(F.col("location").isNotNull())
             .select("location", "day", F.col("n").alias("n_a"), "t_yes", "t_no",
                     *[F.lead(c).over(by_day).alias(name) for c, name in (
                         ("day", "next_day"), ("n", "n_b"), ("d_yes", "d_yes"), ("d_no", "d_no"))])
             .where(F.col("next_day") == F.date_add("day", 1)))
    agree = F.col("t_yes") * F.col("d_yes") + F.col("t_no") * F.col("d_no")
    disagree = F.col("t_yes") * F.col("d_no") + F.col("t_no") * F.col("d_yes")
    out = (pairs.groupBy("location")
           .agg(F.sum(F.col("n_a") * F.col("n_b")).alias("pairs"),
                F.sum(agree).alias("agree"), F.sum(disagree).alias("disagree")))
    return out.withColumn("unknown", F.col("pairs") - F.col("agree") - F.col("disagree"))


def range_outliers(obs: DataFrame, ranges=READING_RANGES) -> DataFrame:
    """One row per observation and parsable reading outside its plausible range, plus a row
    'MinTemp>MaxTemp' where the minimum exceeds the maximum."""
    parsed = parse_measures(obs)
    found = []
    for raw, name, low, high in ranges:
        v = F.col(name)
        found.append(F.when(v.isNotNull() & ((v < low) | (v > high)),
                            F.struct(F.lit(raw).alias("column_name"), v.alias("value"))))
    crossed = F.col("min_temp") > F.col("max_temp")
    found.append(F.when(crossed, F.struct(F.lit("MinTemp>MaxTemp").alias("column_name"),
                                          F.col("min_temp").alias("value"))))
    flagged = F.filter(F.array(*found), lambda x: x.isNotNull())
    return (parsed.select("location", "date_text", F.explode(flagged).alias("_o"))
            .select("location", "date_text", "_o.column_name", "_o.value"))


def climate_normals(loaded: DataFrame, ranges=READING_RANGES) -> DataFrame:
    """Long-term means per station and calendar month, over distinct loaded rows.

    ``loaded`` has station_id, station_name, day, avg_temp and the parsed readings.  Readings
    outside their plausible range count as missing; a mean over nothing is null.
    """
    names = [name for _, name, _, _ in ranges]
    sane = loaded.withColumns({name: F.when(F.col(name).between(low, high), F.col(name))
                               for _, name, low, high in ranges})
    sane = sane.withColumn("avg_temp", F.when(
        F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull(), F.col("avg_temp")))
    names.insert(2, "avg_temp")
    daily = sane.groupBy("station_id", "station_name", "day").agg(
        *[F.sum(n).alias(f"s_{n}") for n in names], *[F.count(n).alias(f"n_{n}") for n in names])
    return (daily.groupBy("station_id", "station_name", F.month("day").alias("month"))
            .agg(F.count_distinct(F.year("day")).cast("int").alias("years"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 *[F.try_divide(F.sum(f"s_{n}"), F.sum(f"n_{n}")).alias(f"mean_{n}")
                   for n in names]))
