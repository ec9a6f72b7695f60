"""Documents whose word shingles overlap: a Jaccard join by vertical partitioning.

A document is the set of its distinct word shingles, held as 64-bit hashes.  Equal sets are one from
the start.  The shingles have one global order, the rarer ones first, and that order is cut into
fragments.

1. Frequencies are counted over all documents in a table of fixed size.  They shape the order only;
   results don't depend on them.
2. Two sets that link must share a shingle among the first few of each.  Sets that do are compared
   by their profiles: whether they hold an even or odd number of shingles of each fragment.  Every
   fragment that differs there stands for a differing shingle, so no link is lost.
3. The sets that remain together are a family.  Inside it, the overlaps are counted fragment by
   fragment and summed per pair, which settles every link exactly.

Only links that connect components are passed on.  A family or key beyond ``PIECE`` is cut into chunks
whose pairs are separate work.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.runs import dealt_pieces, each_run, joined_members
from weatherloom.operators.graph import linked_components
from weatherloom.operators.skew import join_key_values

BUCKET_BITS = 20  # of the frequency table: 4 MB whatever the input
FRAGMENT = 4096  # different shingles counted at once
PIECE = 20_000  # sets compared in one piece of work
PIECE_SHINGLES = 5_000_000
SMALL = 8  # runs up to here are compared all at once
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text with fewer words is one shingle."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(found) < words:
        whole = xxhash.xxh64_intdigest(b" ".join(found), len(found))
        return np.array([whole] if found else [], np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = len(one) - words + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(words):
        mixed = (mixed + one[k:k + count]) * MULTIPLIER
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of different sets fall into each bucket of the hash range."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = set(), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["_text"]:
                hashes = shingle_hashes(text, words)
                own = _set_id(hashes)
                if own not in seen:
                    seen.add(own)
                    np.add.at(total, _buckets(hashes), 1)
        yield pd.DataFrame({"counts": [zlib.compress(total.tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"counts": [zlib.compress(total.tobytes(), 1)]})

    rows = (docs.select("_text").mapInPandas(count, "counts binary").repartition(8)
            .mapInPandas(add, "counts binary").collect())
    return sum((np.frombuffer(zlib.decompress(row["counts"]), np.int64) for row in rows),
               np.zeros(1 << BUCKET_BITS, np.int64))


def profile(hashes: np.ndarray) -> np.ndarray:
    """One bit per fragment of the hash range: whether the set holds an odd number of its shingles.

    Larger sets have more fragments.  Folding a profile in half gives that of fragments twice as wide.
    """
    bits = 1 << max(8, int(len(hashes) // 2).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


class Profiles:
    """Profiles and sizes of many sets, compared pair by pair."""

    def __init__(self, sizes: np.ndarray, profiles: pd.Series, percent: int):
        self.sizes, self.percent = sizes, percent
        self.length = profiles.str.len().to_numpy() // 8
        self.start = np.r_[0, np.cumsum(self.length)[:-1]]
        self.words = np.frombuffer(b"".join(profiles), "<u8")

    def _folded(self, sets: np.ndarray, length: int) -> np.ndarray:
        found = self.words[self.start[sets][:, None] + np.arange(length)]
        long = np.flatnonzero(self.length[sets] == 2 * length)
        found[long] ^= self.words[self.start[sets[long]][:, None] + length + np.arange(length)]
        return found

    def close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """False for the pairs (a[i], b[i]) that can't reach the similarity."""
        size_a, size_b = self.sizes[a], self.sizes[b]
        fits = 100 * np.minimum(size_a, size_b) >= self.percent * np.maximum(size_a, size_b)
        shorter = np.minimum(self.length[a], self.length[b])
        for length in np.unique(shorter[fits]):
            at = np.flatnonzero(fits & (shorter == length))
            for some in np.array_split(at, len(at) // 100_000 + 1):
                apart = np.bitwise_count(self._folded(a[some], length)
                                         ^ self._folded(b[some], length)).sum(axis=1, dtype=int)
                fits[some] = (100 + self.percent) * apart <= (100 - self.percent) * (
                    size_a[some] + size_b[some])
        return fits


class Family:
    """Shingle sets whose overlaps are counted by fragments of the shared shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        member = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held > 1
        place = np.cumsum(shared) - 1
        kept = shared[shingle]
        self.member, self.shingle = member[kept], place[shingle[kept]]
        self.count = int(shared.sum())

    def close(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Which pairs of a row and a column reach the similarity."""
        overlap = np.zeros((len(columns), len(rows)), np.int64)
        row_of = np.full(len(self.sizes), -1)
        row_of[rows] = np.arange(len(rows))
        wanted = np.zeros(len(self.sizes), bool)
        wanted[columns] = True
        column_of = np.zeros(len(self.sizes), np.int64)
        column_of[columns] = np.arange(len(columns))
        for start in range(0, self.count, FRAGMENT):
            inside = (self.shingle >= start) & (self.shingle < start + FRAGMENT)
            member, shingle = self.member[inside], self.shingle[inside] - start
            held = np.zeros((FRAGMENT, len(rows)), np.int32)
            own = row_of[member] >= 0
            held[shingle[own], row_of[member[own]]] = 1
            other = wanted[member]
            member, shingle = member[other], shingle[other]
            if len(member):
                begins = np.flatnonzero(np.r_[True, member[1:] != member[:-1]])
                overlap[column_of[member[begins]]] += np.add.reduceat(held[shingle], begins)
        both = self.sizes[columns][:, None] + self.sizes[rows]
        return ((100 + self.percent) * overlap >= self.percent * both).T


def _candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that keep together all sets which may reach the similarity."""
    keyed = sets.select(F.explode("keys").alias("key"), "set_id")
    beside = Window.partitionBy("key").orderBy("set_id")
    shared = (keyed.withColumn("low", F.lag("set_id").over(beside))
              .withColumn("high", F.lead("set_id").over(beside))
              .where((F.col("low") != F.col("set_id")) | (F.col("high") != F.col("set_id")))
              .select("key", "set_id").distinct().checkpoint(eager=True))
    known = sets.groupBy("set_id").agg(F.first("n_shingles").alias("size"),
                                       F.first("profile").alias("profile"))
    pieces = dealt_pieces(shared.join(known, "set_id").withColumn("one", F.lit(1)), "key", "set_id",
                          "one", PIECE)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in each_run(batches, "key"):
            ids = rows["set_id"].to_numpy()
            compared = Profiles(rows["size"].to_numpy(), rows["profile"], percent)
            counts = np.diff(np.r_[starts, len(rows)])
            end = np.repeat(starts + counts, counts)
            small = np.repeat(counts <= SMALL, counts)
            src, dst = [], []
            for k in range(1, SMALL):
                a = np.flatnonzero(small & (np.arange(len(rows)) + k < end))
                a = a[compared.close(a, a + k)]
                src.append(ids[a])
                dst.append(ids[a + k])
            for start, count in zip(starts[counts > SMALL], counts[counts > SMALL]):

                def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                    a, b = np.repeat(x, len(y)), np.tile(y, len(x))
                    return compared.close(start + a, start + b).reshape(len(x), len(y))

                found = joined_members(count, close)
                linked = np.flatnonzero(found != np.arange(count))
                src.append(ids[start + found[linked]])
                dst.append(ids[start + linked])
            yield pd.DataFrame({"src": np.concatenate(src),
                                "dst": np.concatenate(dst)}).drop_duplicates()

    return pieces.mapInPandas(link, "src long, dst long").distinct().checkpoint(eager=True)


def _roots(docs: DataFrame, sets: DataFrame, families: DataFrame, words: int,
           percent: int) -> DataFrame:
    """``set_id`` and ``root`` of the sets that link with another, one root per component."""
    holders = (sets.join(families, "set_id").groupBy("set_id").agg(F.min("_id").alias("_holder"))
               .select("_holder").distinct())

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_hashes(text, words) for text in batch["_text"]]
            yield pd.DataFrame({"set_id": [_set_id(h) for h in found],
                                "size": [len(h) for h in found],
                                "hashes": [h.tobytes() for h in found]})

    texts = docs.join(holders, F.col("_id").eqNullSafe(F.col("_holder")), "left_semi").select("_text")
    held = (texts.mapInPandas(hashed, "set_id long, size long, hashes binary")
            .join(families, "set_id").dropDuplicates(["set_id"]).checkpoint(eager=True))
    pieces = dealt_pieces(held, "family", "set_id", "size", PIECE_SHINGLES)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in each_run(batches, "family"):
            ids, src, dst = rows["set_id"].to_numpy(), [], []
            cut = []
            for start, end in zip(starts, np.r_[starts[1:], len(rows)]):
                own = [np.frombuffer(h, np.uint64) for h in rows["hashes"].iloc[start:end]]
                found = joined_members(len(own), Family(own, percent).close)
                linked = np.flatnonzero(found != np.arange(len(own)))
                src.append(ids[start + found[linked]])
                dst.append(ids[start + linked])
                cut.append(rows["cut"].to_numpy()[start + linked])
            yield pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst),
                                "cut": np.concatenate(cut)})

    links = pieces.mapInPandas(link, "src long, dst long, cut boolean").checkpoint(eager=True)
    # A family in one piece is settled; the pieces of the others meet through shared members.
    met = linked_components(links.where("cut"))
    return links.where("not cut").selectExpr("dst set_id", "src root").unionByName(
        met.selectExpr("id set_id", "component_id root"))


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` and ``component_id``.

    Two documents link when their shingle sets have a Jaccard similarity of ``percent`` or more, and
    ``component_id`` is the smallest id reachable through links.  Documents without words, null texts
    included, link with nothing and keep their own id.  A row with a null id gets its group's id, or
    null if there is none.  Sets are told apart by 64-bit hashes.  Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    frequency = _frequencies(named, words).astype(np.uint32)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch["_text"]:
                hashes = shingle_hashes(text, words)
                size, own = len(hashes), _set_id(hashes) if len(hashes) else None
                keys = bits = None
                # A set this small can't link with a different one.
                if own not in seen and 100 * size >= percent * (size + 1):
                    seen.add(own)
                    order = np.lexsort((hashes, frequency[_buckets(hashes)]))
                    first = size - -(-percent * size // 100) + 1
                    keys, bits = hashes[order[:first]].view(np.int64), profile(hashes).tobytes()
                rows.append((size, own, keys, bits))
            size, own, keys, bits = zip(*rows) if rows else ((),) * 4
            yield pd.DataFrame({"n_shingles": size, "set_id": pd.array(own, "Int64"),
                                "keys": pd.Series(keys, dtype=object),
                                "profile": pd.Series(bits, dtype=object),
                                "_id": batch["_id"].array})

    schema = named.select(F.lit(0).cast("long").alias("n_shingles"), F.lit(0).cast("long").alias(
        "set_id"), F.array(F.lit(0).cast("long")).alias("keys"), F.lit(b"").alias("profile"), "_id")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.schema)
    sets = named.mapInPandas(describe, fields).checkpoint(eager=True)
    families = linked_components(_candidate_links(sets.where("keys is not null"), percent)).select(
        F.col("id").alias("set_id"), F.col("component_id").alias("family"))
    roots = _roots(named, sets, families, words, percent)
    classes = sets.groupBy("set_id").agg(F.min("_id").alias("low"), F.count(F.lit(1)).alias("rows"))
    groups = classes.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = groups.where("root is not null").groupBy("root").agg(
        F.min("low").alias("component_id"), F.count(F.lit(1)).alias("sets"))
    placed = join_key_values(groups, lowest, ["root"], "sets", ["set_id"]).select(
        "set_id", "rows", "component_id")
    own = sets.select("_id", "n_shingles", "set_id")
    return join_key_values(own, placed, ["set_id"], "rows", ["_id"]).select(
        F.col("_id").alias(id_col), "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
