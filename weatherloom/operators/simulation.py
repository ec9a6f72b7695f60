"""Made-up weather for days that the history does not reach, each day following from the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.draws import hash_bits


def one_row_per_day(rows: DataFrame, texts: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Of several rows for one station and day, the one whose joined ``texts`` have the smallest MD5.

    The choice combines before the shuffle, so a day delivered many times is no burden.
    """
    digest = F.unhex(F.md5(F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in texts])))
    # The grouping sorts its input, which no longer has the texts then.
    narrow = rows.select("station_id", "day", digest.alias("_digest"), F.struct(*columns).alias("_row"))
    return (narrow.groupBy("station_id", "day").agg(F.min_by("_row", "_digest").alias("row"))
            .select("station_id", "day", "row.*"))


def simulated_days(history: DataFrame, year: int, seed: int = 42) -> DataFrame:
    """Choose for every station and day of ``year`` a day of its history to copy.

    ``history`` has one row per ``station_id`` and ``day``, with its ``condition``.  The candidates are
    the days of the same calendar month that followed a day with the condition just simulated, or all
    days of the month where there are none or the day before was not simulated.  A hashed draw picks one.
    Months without history give no rows.  Returns station_id, day and source_day.

    A station's calendar is folded in one row, which is as long as its history has days.
    """
    by_day = Window.partitionBy("station_id").orderBy("day")
    follows = F.lag("day").over(by_day) == F.date_sub("day", 1)
    before = F.when(follows, F.lag("condition").over(by_day))
    month = F.month("day").cast("string")
    # Every day is a candidate of its month, and also of its month after the condition before it.
    keyed = history.select("station_id", "day", "condition", F.array_compact(F.array(
        month, F.concat(month, F.lit("|"), before))).alias("keys"))
    options = (keyed.select("station_id", "day", "condition", F.explode("keys").alias("key"))
               .groupBy("station_id", "key")
               .agg(F.sort_array(F.collect_list(F.struct("day", "condition"))).alias("days"))
               .groupBy("station_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("key", "days"))).alias("options")))

    def step(state: Column, day: Column) -> Column:
        now = F.month(day).cast("string")
        found = F.coalesce(
            F.try_element_at("options", F.concat(now, F.lit("|"), state["condition"])),
            F.try_element_at("options", now))
        place = hash_bits(seed, "simulate", "station_id", day) % F.size(found)
        taken = F.when(found.isNotNull(), F.get(found, place.cast("int")))
        return F.struct(taken["condition"].alias("condition"), F.concat(state["days"], F.array(
            F.struct(day.alias("day"), taken["day"].alias("source_day")))).alias("days"))

    calendar = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                          F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    start = F.struct(F.lit(None).cast("string").alias("condition"), F.array().cast(
        "array<struct<day:date,source_day:date>>").alias("days"))
    return (options.select("station_id", F.explode(F.aggregate(calendar, start, step)["days"]).alias("d"))
            .select("station_id", "d.day", "d.source_day").where("source_day is not null"))
