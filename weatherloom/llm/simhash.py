"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; bit k is set when more than half of the hashed word shingles set it.
Two fingerprints are linked when they differ in at most ``max_bits`` bits, and linked documents
form components.

Search.  The 64 bits are cut into ``max_bits + 2`` blocks.  Fingerprints within the distance agree
in at least two whole blocks, so every fingerprint is sent once per pair of blocks, keyed by their
bits, and no link is lost.  Inside a key the fingerprints are sorted by Gray rank, which puts
similar ones side by side, and a tree is built over them: a node holds the bits that all
fingerprints below it share, less those its parent holds.  A search adds up differences from the
root down and drops a whole group once the sum is beyond the distance.

Copies.  Documents with equal fingerprints are one entry from the start.  A key with very many
fingerprints is cut into chunks, and each pair of chunks is its own piece of work.  A search skips
groups that are already in the component of the fingerprint it looks for, so tight clusters cost
far less than their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.graph import linked_components
from weatherloom.operators.skew import join_key_values

FANOUT = 8


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, shingles are counted as often as
    they occur, and a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k:] for k in range(shingle_words))) if n > 1 or len(
        words) == shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the binary reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of every pair (a[i], b[i]); labels are the smallest member's index."""
    parent = parent.copy()
    while True:
        x, y = parent[a], parent[b]
        differ = x != y
        if not differ.any():
            return parent
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        parent = _roots(parent)


class GrayIndex:
    """Tree over distinct fingerprints in Gray order; levels run from the leaves to the root."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        levels = [(np.full(len(codes), full), self.codes)]  # (shared bits, their values)
        while len(levels[-1][0]) > 1:
            mask, bits = levels[-1]
            starts = np.arange(0, len(mask), FANOUT)
            ones = np.bitwise_and.reduceat(mask & bits, starts)
            zeros = np.bitwise_and.reduceat(mask & ~bits, starts)
            levels.append((ones | zeros, ones))
        for k in range(len(levels) - 1):  # what the parent holds is counted there
            mask, bits = levels[k]
            levels[k] = (mask & ~levels[k + 1][0][np.arange(len(mask)) // FANOUT], bits)
        self.levels = levels

    def links(self, max_bits: int, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Component of each sorted fingerprint as the index of one member."""
        n = len(self.codes)
        comp = np.arange(n)
        for k in range(1, min(n, FANOUT)):  # neighbours in Gray order settle most of a cluster
            near = np.bitwise_count(self.codes[k:] ^ self.codes[:-k]) <= max_bits
            at = np.flatnonzero(near)
            comp = _join(comp, at, at + k)
        for start in range(0, n, block):
            comp = self._search(np.arange(start, min(n, start + block)), comp, max_bits)
        return self.codes, comp

    def _search(self, query: np.ndarray, comp: np.ndarray, max_bits: int) -> np.ndarray:
        low, high = [comp], [comp]  # of each node, to skip groups that are one component
        for _ in self.levels[1:]:
            starts = np.arange(0, len(low[-1]), FANOUT)
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        node = np.zeros(len(query), np.int64)
        apart = np.zeros(len(query), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            mask, bits = self.levels[k]
            if k < len(self.levels) - 1:
                child = node[:, None] * FANOUT + np.arange(FANOUT)
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = child.ravel()
                inside = node < len(mask)
                query, node, apart = query[inside], node[inside], apart[inside]
            apart = apart + np.bitwise_count((self.codes[query] ^ bits[node]) & mask[node])
            own = comp[query]
            go = (apart <= max_bits) & ~((low[k][node] == own) & (high[k][node] == own))
            query, node, apart = query[go], node[go], apart[go]
        return _join(comp, query, node)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole runs of equal keys from batches that arrive sorted by them, many runs at a time."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        rest = batch.iloc[cut:]
        if cut:
            yield batch.iloc[:cut]
    if rest is not None and len(rest):
        yield rest


def fingerprint_links(codes: DataFrame, max_bits: int = 4, chunk: int = 20_000) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``max_bits`` bits into components.

    ``codes`` has the distinct fingerprints in ``fp`` (long).  The links are spanning ones: not
    every close pair is listed, but each such pair is connected through them.
    """
    blocks = max_bits + 2
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for i, j in combinations(range(blocks), 2):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in (i, j))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    pairs = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                      for k, m in enumerate(masks)])
    keyed = codes.select("fp", F.inline(pairs))
    large = (keyed.groupBy("pair", "key").count().where(F.col("count") > chunk)
             .select("pair", "key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    keyed = keyed.join(large, ["pair", "key"], "left").withColumn("chunks", F.coalesce(
        "chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = (keyed.select("fp", "pair", "key", own.alias("own"), other.alias("other"))
             .select("fp", "pair", "key", F.least("own", "other").alias("a"),
                     F.greatest("own", "other").alias("b")))
    keys = ["pair", "key", "a", "b"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in _runs(batches, keys):
            values = runs[keys].to_numpy()
            starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(runs)])
            fp = runs["fp"].to_numpy().astype(np.int64).view(np.uint64)
            src, dst = [], []
            for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
                group = fp[start:start + size]
                if size == 2:
                    if int(group[0] ^ group[1]).bit_count() <= max_bits:
                        src.append(group[:1])
                        dst.append(group[1:])
                    continue
                found, comp = GrayIndex(group).links(max_bits)
                linked = comp != np.arange(size)
                src.append(found[comp[linked]])
                dst.append(found[linked])
            if src:
                yield pd.DataFrame({"src": np.concatenate(src).view(np.int64),
                                    "dst": np.concatenate(dst).view(np.int64)})

    return (tiles.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(search, "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable through links.  Texts without
    words, null ones included, have fingerprint zero and link like any other.  A row with a null id
    gets its group's id, or null if the whole group has none.  Other columns are ignored.
    """

    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in text], np.uint64)
        return pd.Series(found.view(np.int64))

    marked = (docs.select(F.col(id_col).alias("_id"), code(F.col(text_col).cast("string"))
                          .alias("fp")).checkpoint(eager=True))
    codes = marked.groupBy("fp").agg(F.min("_id").alias("low"), F.count("*").alias("copies")).checkpoint(eager=True)
    groups = linked_components(fingerprint_links(codes.select("fp"), max_bits))
    groups = codes.join(groups, codes["fp"] == groups["id"], "left").select(
        "fp", "low", "copies", F.coalesce("component_id", "fp").alias("root")).checkpoint(eager=True)
    lowest = groups.groupBy("root").agg(F.min("low").alias("component_id"), F.count("*").alias("codes"))
    # One group may hold much of all fingerprints, and one fingerprint much of all documents.
    found = join_key_values(groups.select("fp", "copies", "root"), lowest, ["root"], "codes", ["fp"]).select(
        "fp", "copies", "component_id").checkpoint(eager=True)
    return (join_key_values(marked, found, ["fp"], "copies", ["_id"])
            .select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                    .alias("fingerprint"), "component_id"))


def keep_first_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id.

    Different texts that share an id are judged each on its own, and of equal ids in one group the text
    with the smaller hash stays.  Rows with a null id come last in their group.  Exact repeats of the
    row that stays are dropped.
    """
    own = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("hash"))
    found = near_duplicates(docs.select(own.alias("_own"), text_col), "_own", text_col,
                            shingle_words, max_bits)
    first = found.where(F.col("_own").eqNullSafe(F.col("component_id"))).select(
        F.to_json("_own").alias("_first")).distinct()
    return (docs.withColumn("_first", F.to_json(own)).join(first, "_first", "left_semi")
            .dropDuplicates(["_first"]).select(docs.columns))
