"""What stations can tell about each other: lent readings and how well a neighbour stands in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.history import READING_RANGES
from weatherloom.operators.matching import with_coordinates
from weatherloom.operators.spatial import nearest_stations

LENT_READINGS = ("min_temp", "max_temp", "rainfall", "humidity_9am", "pressure_9am")
FIRST_LIST = 8  # neighbours tried first; each further round tries four times as many


def plausible(rows: DataFrame) -> DataFrame:
    """The parsed readings, null where they lie outside their plausible range."""
    return rows.withColumns({name: F.when(F.col(name).between(low, high), F.col(name))
                             for _, name, low, high in READING_RANGES if name in rows.columns})


def ranked_neighbours(stations: DataFrame, k: int) -> DataFrame:
    """The nearest ``k - 1`` or ``k`` other stations of each station with coordinates, ranked.

    Every station is searched with itself among the candidates, so ranks don't depend on ``k``.
    """
    points = stations.select(F.col("station_id").alias("of_id"), "latitude", "longitude")
    return (nearest_stations(with_coordinates(points), stations, k=k, key="of_id", keep_rank=True)
            .where(F.col("of_id") != F.col("station_id"))
            .select("of_id", "rank", F.col("station_id").alias("neighbour_id"), "distance"))


def daily_values(loaded: DataFrame) -> DataFrame:
    """Mean of the plausible values per station and day that has any loaded row."""
    return plausible(loaded).groupBy("station_id", "day").agg(
        *[F.avg(name).alias(name) for name in LENT_READINGS])


def without_gaps(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Every station and day from its first to its last, gaps filled by the nearest lender.

    ``daily`` has the rows of ``daily_values``.  A station lends only its own values.  Cells still
    empty try their next neighbours, in lists four times longer each round, until a lender is found
    or no station has the reading that day; so most cells see a few neighbours, and none sees all.
    """
    located = with_coordinates(stations)
    own = daily.join(located.select("station_id"), "station_id", "left_semi").checkpoint(eager=True)
    spans = own.groupBy("station_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    offered = own.groupBy("day").agg(*[(F.count(r) > 0).alias(f"has_{r}") for r in LENT_READINGS])
    lent_type = "struct<rank:int,distance:int,value:double>"
    cells = (spans.select("station_id", F.explode("days").alias("day"))
             .join(own, ["station_id", "day"], "left").join(offered, "day", "left")
             .withColumns({f"lent_{r}": F.lit(None).cast(lent_type) for r in LENT_READINGS})
             .checkpoint(eager=True))

    def empty(reading: str) -> F.Column:
        return (F.col(reading).isNull() & F.col(f"lent_{reading}").isNull()
                & F.coalesce(F.col(f"has_{reading}"), F.lit(False)))

    any_empty = reduce(lambda a, b: a | b, map(empty, LENT_READINGS))
    done, left, before, k = [cells.where(~any_empty)], cells.where(any_empty), 0, FIRST_LIST
    lenders = own.select(F.col("station_id").alias("neighbour_id"), "day",
                         *[F.col(r).alias(f"of_{r}") for r in LENT_READINGS])
    while not left.isEmpty():
        near = ranked_neighbours(located, k).where(F.col("rank") > before)
        offers = (left.select(F.col("station_id").alias("of_id"), "day",
                              *[empty(r).alias(f"no_{r}") for r in LENT_READINGS])
                  .join(near, "of_id").join(lenders, ["neighbour_id", "day"]))
        best = offers.groupBy(F.col("of_id").alias("station_id"), "day").agg(*[
            F.min(F.when(F.col(f"no_{r}") & F.col(f"of_{r}").isNotNull(),
                         F.struct("rank", "distance", F.col(f"of_{r}").alias("value"))))
            .cast(lent_type).alias(f"new_{r}") for r in LENT_READINGS])
        tried = (left.join(best, ["station_id", "day"], "left")
                 .withColumns({f"lent_{r}": F.coalesce(f"lent_{r}", f"new_{r}")
                               for r in LENT_READINGS})
                 .select(cells.columns).checkpoint(eager=True))
        done.append(tried.where(~any_empty))
        left, before, k = tried.where(any_empty), k, 4 * k
    lent = [F.col(f"lent_{r}") for r in LENT_READINGS]
    return reduce(DataFrame.unionByName, done).select(
        "station_id", "day",
        *[F.coalesce(F.col(r), F.col(f"lent_{r}.value")).alias(r) for r in LENT_READINGS],
        reduce(lambda a, b: a + b, [x.isNotNull().cast("int") for x in lent]).alias("filled"),
        F.greatest(*[x["distance"] for x in lent]).alias("farthest"))


def neighbour_error(loaded: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each station's weather is from that of its nearest other station.

    ``loaded`` has station_id, day, condition, avg_temp, min_temp and max_temp.  All rows of a day
    count against all rows of the neighbour's day, but no pair is formed: equal labels are products
    of counts, and absolute differences come from running counts over the sorted temperatures.
    """
    usable = plausible(loaded)
    # Mean temperatures have one decimal, so tenths are exact.
    tenths = F.when(F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull(),
                    F.round(F.col("avg_temp") * 10).cast("long"))
    counts = (usable.groupBy("station_id", "day", "condition", tenths.alias("tenths"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    nearest = (ranked_neighbours(with_coordinates(stations), 2).groupBy("of_id")
               .agg(F.min(F.struct("rank", "neighbour_id", "distance")).alias("_b"))
               .select(F.col("of_id").alias("station_id"), "_b.neighbour_id", "_b.distance")
               .checkpoint(eager=True))
    nothing = F.lit(0).cast("long")
    ours = counts.join(nearest.select("station_id"), "station_id").select(
        "station_id", "day", "condition", "tenths", F.col("n").alias("a"), nothing.alias("b"))
    theirs = nearest.select("station_id", F.col("neighbour_id").alias("_n")).join(
        counts.withColumnRenamed("station_id", "_n"), "_n").select(
        "station_id", "day", "condition", "tenths", nothing.alias("a"), F.col("n").alias("b"))
    both = ours.unionByName(theirs)
    labels = (both.groupBy("station_id", "day", "condition").agg(F.sum("a").alias("a"),
                                                                 F.sum("b").alias("b"))
              .groupBy("station_id", "day")
              .agg((F.sum("a") * F.sum("b")).alias("pairs"), F.sum(F.col("a") * F.col("b"))
                   .alias("same"))
              .groupBy("station_id").agg(F.sum("pairs").alias("pairs"), F.sum("same").alias("same")))
    day = Window.partitionBy("station_id", "day").orderBy("tenths")
    run = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("station_id", "day")
    steps = (both.where("tenths is not null").groupBy("station_id", "day", "tenths")
             .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
             .select("station_id", "day", F.sum("a").over(run).alias("a"),
                     F.sum("b").over(run).alias("b"), F.sum("a").over(whole).alias("all_a"),
                     F.sum("b").over(whole).alias("all_b"), F.row_number().over(day).alias("at"),
                     (F.lead("tenths").over(day) - F.col("tenths")).alias("gap")))
    # A pair on two sides of a gap differs by that gap.
    apart = F.col("gap") * (F.col("a") * (F.col("all_b") - F.col("b"))
                            + F.col("b") * (F.col("all_a") - F.col("a")))
    temps = steps.groupBy("station_id").agg(
        F.sum(F.when(F.col("at") == 1, F.col("all_a") * F.col("all_b"))).alias("temp_pairs"),
        F.sum(apart).alias("apart"))
    return (nearest.join(labels, "station_id", "left").join(temps, "station_id", "left")
            .select("station_id", "neighbour_id", "distance",
                    F.coalesce("pairs", F.lit(0)).alias("pairs"),
                    F.try_divide("same", "pairs").alias("same_condition"),
                    F.coalesce("temp_pairs", F.lit(0)).alias("temp_pairs"),
                    F.try_divide(F.coalesce("apart", F.lit(0)) / 10, "temp_pairs")
                    .alias("temp_error")))
