"""Late deliveries and corrections applied to the observation history.

A station-day key is (Location as given, parsed day).  For a key with updates, the update with the
latest ``delivered_at`` (then the larger ``update_id``) wins: ``delete`` removes the key, anything
else replaces it with the update's text.  Keys without updates keep their distinct rows.

The winner per key is one aggregation: ``max`` over a struct that starts with the ordering fields,
which Spark combines partially on the map side, so a key updated many times never gathers its
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.parsing import parse_day
from weatherloom.operators.observations import counted_rows
from weatherloom.sources.tables import READING_COLUMNS

MERGED_COLUMNS = ("location", "day") + READING_COLUMNS + ("source",)


def winning_updates(updates: DataFrame) -> DataFrame:
    """One row per station-day key: the winning update (location, day, change, readings,
    delivered_at, update_id)."""
    keyed = (updates.withColumn("day", parse_day("Date")).where(F.col("day").isNotNull()))
    ordered = F.struct(F.col("delivered_at"), F.col("update_id"), F.col("change"),
                       *[F.col(c) for c in READING_COLUMNS])
    win = keyed.groupBy(F.col("Location").alias("location"), "day").agg(F.max(ordered).alias("_w"))
    return win.select("location", "day", F.col("_w.change").alias("change"),
                      *[F.col(f"_w.{c}").alias(c) for c in READING_COLUMNS],
                      F.col("_w.delivered_at").alias("delivered_at"),
                      F.col("_w.update_id").alias("update_id"))


def keyed_history(obs: DataFrame) -> DataFrame:
    """Distinct observation rows with a valid day, keyed as (location, day)."""
    dated = obs.where(parse_day("Date").isNotNull())
    return (counted_rows(dated).withColumn("day", parse_day("Date"))
            .select(F.col("Location").alias("location"), "day", *READING_COLUMNS))


def merge_winners(history: DataFrame, winners: DataFrame) -> DataFrame:
    """History rows of keys without an update, plus the non-delete winners.

    ``history`` holds (location, day, readings...) and ``winners`` the output of
    ``winning_updates`` (or an accumulated table of the same shape).
    """
    kept = (history.join(winners.select("location", "day"), ["location", "day"], "left_anti")
            .select("location", "day", *READING_COLUMNS, F.lit("observation").alias("source")))
    applied = (winners.where(F.col("change") != "delete")
               .select("location", "day", *READING_COLUMNS, F.lit("update").alias("source")))
    return kept.unionByName(applied)


def merge_updates(obs: DataFrame, updates: DataFrame) -> DataFrame:
    """The observation history after applying every update."""
    return merge_winners(keyed_history(obs), winning_updates(updates))


def newer_winners(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two winner tables: per key, the later (delivered_at, update_id) wins.

    Used to fold each micro-batch of a stream into the accumulated winners; folding the same
    rows twice changes nothing.
    """
    cols = ["location", "day", "change", *READING_COLUMNS, "delivered_at", "update_id"]
    both = current.select(*cols).unionByName(incoming.select(*cols))
    ordered = F.struct(F.col("delivered_at"), F.col("update_id"), F.col("change"),
                       *[F.col(c) for c in READING_COLUMNS])
    win = both.groupBy("location", "day").agg(F.max(ordered).alias("_w"))
    return win.select("location", "day", F.col("_w.change").alias("change"),
                      *[F.col(f"_w.{c}").alias(c) for c in READING_COLUMNS],
                      F.col("_w.delivered_at").alias("delivered_at"),
                      F.col("_w.update_id").alias("update_id"))


def history_versions(obs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every row the history ever held with the time it was valid (null: always, or still).

    Each update ends what its station-day holds; of updates delivered at the same moment only the one
    with the largest id counts.
    """
    latest = F.max(F.struct("update_id", "change", *READING_COLUMNS)).alias("_u")
    steps = (updates.withColumn("day", parse_day("Date")).where(F.col("day").isNotNull())
             .groupBy(F.col("Location").alias("location"), "day", "delivered_at").agg(latest))
    later = Window.partitionBy("location", "day").orderBy("delivered_at")
    steps = steps.withColumn("valid_to", F.lead("delivered_at").over(later)).checkpoint(eager=True)
    given = (steps.where(F.col("_u.change") != "delete")
             .select("location", "day", *[F.col(f"_u.{c}").alias(c) for c in READING_COLUMNS],
                     F.lit("update").alias("source"), F.col("delivered_at").alias("valid_from"),
                     "valid_to"))
    ended = steps.groupBy("location", "day").agg(F.min("delivered_at").alias("valid_to"))
    return (keyed_history(obs).withColumn("source", F.lit("observation"))
            .withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
            .join(ended, ["location", "day"], "left").select(given.columns).unionByName(given))


def history_as_of(versions: DataFrame, moment) -> DataFrame:
    """The history as it was known at a moment."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
                          ).select(*MERGED_COLUMNS)
