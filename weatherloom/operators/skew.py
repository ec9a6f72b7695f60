"""Joins that stay spread out when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows, so there are fewer than 1,000.
HOT_SHARE = 0.001


def join_key_values(rows: DataFrame, values: DataFrame, keys: list[str], count: str,
                    spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` with one row of ``values`` per key; null keys match null keys.

    ``values`` also tells in ``count`` how many rows each key has.  The hot keys are fewer than
    ``1 / HOT_SHARE`` and are broadcast.  Their rows then pass the shuffled join under keys of
    their own, dealt out by the hash of ``spread_by``, and only the other rows meet by key.
    """
    names = [c for c in values.columns if c not in keys]
    total = values.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    packed = values.select(*[F.col(k).alias(f"_{k}") for k in keys], count,
                           F.struct(*names).alias("_found"))
    hot = packed.where(F.col(count) > HOT_SHARE * total).drop(count).withColumnRenamed(
        "_found", "_hot")
    # A plain constant here would be folded away, and with it the lanes of the hot rows.
    lane = F.when(F.col(count) > HOT_SHARE * total, -1).otherwise(0)
    cold = packed.withColumn("_lane", lane).drop(count)

    def same(left: DataFrame, right: DataFrame):
        met = F.lit(True)
        for k in keys:
            met = met & left[k].eqNullSafe(right[f"_{k}"])
        return met

    dealt = rows.join(F.broadcast(hot), same(rows, hot), "left").drop(*[f"_{k}" for k in keys])
    dealt = dealt.withColumn("_own", F.when(F.col("_hot").isNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64(*spread_by), F.lit(1 << 20)).cast("int")))
    joined = dealt.join(cold, same(dealt, cold) & (dealt["_own"] == cold["_lane"]), "left")
    found = F.coalesce("_hot", "_found")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[n].alias(n) for n in names])


def join_in_parts(few: DataFrame, many: DataFrame, few_key: str, many_key: str, part_by: str,
                  share: float = 0.01, how: str = "inner") -> DataFrame:
    """Inner or left join in which a key that gives much of the result is cut into parts.

    Such a key gives more than ``share`` of all joined rows.  Its rows of ``many`` are parted by the
    hash of ``part_by``, and its rows of ``few`` are repeated for each part.  There are fewer than
    ``1 / share`` such keys, so their list is broadcast.  In a left join a row may come back without
    a match from one part and with matches from others.
    """
    size = (few.groupBy(F.col(few_key).alias("_key")).agg(F.count(F.lit(1)).alias("_few"))
            .join(many.groupBy(F.col(many_key).alias("_key")).agg(F.count(F.lit(1)).alias("_many")),
                  "_key").select("_key", (F.col("_few") * F.col("_many")).cast("double")
                                 .alias("_rows"))).checkpoint(eager=True)
    most = max(share * (size.agg(F.sum("_rows")).first()[0] or 0), 1.0)
    hot = F.broadcast(size.where(F.col("_rows") > most).select(
        "_key", F.ceil(F.col("_rows") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(part_by), parts).cast("int")
    parted = many.join(hot, F.col(many_key) == F.col("_key"), "left").select(
        *many.columns, part.alias("_part"))
    repeated = few.join(hot, F.col(few_key) == F.col("_key"), "left").select(
        *few.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_of_part"))
    met = (F.col(few_key) == F.col(many_key)) & (F.col("_of_part") == F.col("_part"))
    return repeated.join(parted, met, how).drop("_part", "_of_part")
