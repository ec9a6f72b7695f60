"""Remove passages that an earlier document already holds, byte by byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a document with a
smaller id.  Strings are compared as they are in the input, never across documents.

1. Keys.  Each string of LENGTH bytes has a key, the smallest hash of the shorter strings in it.
   Neighbouring strings mostly share their key, so a text is a list of runs, and equal strings have
   equal keys wherever they occur.  Only keys that occur in several documents matter further on.
2. Segments.  The runs with such keys are cut out, and equal ones are merged.  Where a common
   passage begins or ends, every document adds a segment of its own to the same key.  The segments of
   a key with very many runs are therefore taken apart: each of their strings is a segment by itself,
   with a key made from all its bytes, so no place has to hold them all.
3. Common prefixes.  All segments of a key meet in one place.  Where they differ, so that documents
   share parts of a segment only, their suffixes are sorted, by no more bytes than LENGTH needs,
   with the steps of a Burrows-Wheeler transform from each suffix to the one that is a byte longer.
   Breadth-first backward extension then splits the suffixes into intervals of equal prefixes, of one
   byte, two bytes and so on: a split of one interval is carried on to those a byte longer.  It stops
   at LENGTH: what is still together then is a repeated string, and the smallest document id in an
   interval owns it.
4. The owners go back to the documents, which drop what others own.

Documents are handled in parts of the input (a file or a split of it).  What a part needs to know meets
its packed documents in one task, so nothing that grows with the corpus is broadcast.  Both steps that
read the documents this way deal them out alike, so Spark writes them to disk once.
"""

from __future__ import annotations

import pickle
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
INNER = 16  # bytes of the hashed strings that give a key
RUN = "<qq"  # a number of neighbouring strings and their owner
BATCH = 2_000_000  # bytes of segments sorted at once, unless one key has more
SPLIT_ABOVE = 10_000  # runs of a key in the corpus from which on its strings are settled one by one


def key_runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of strings with the same key; 48-bit keys."""
    n = len(raw)
    if n < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((n - 7,), "<u8", raw, strides=(1,))
    h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    width, span = 1, LENGTH - INNER + 1
    while 2 * width <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    if width < span:
        h = np.minimum(h[:width - span], h[span - width:])
    cut = np.flatnonzero(h[1:] != h[:-1]) + 1
    first = np.r_[0, cut]
    return h[first] >> np.uint64(16), first, np.r_[cut, len(h)] - 1


def string_owners(segments: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each string of LENGTH bytes of each segment, the smallest id of a segment that holds it."""
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    raw = b"".join(segments)
    n = len(raw)
    rank, step = np.ndarray((n,), ">u8", raw + raw[:8], strides=(1,)).astype(np.uint64), 8
    while True:  # sort suffixes by 8, 16 ... bytes, as far as LENGTH needs
        order = np.argsort(rank)
        value = rank[order]
        new = np.cumsum(np.r_[False, value[1:] != value[:-1]])
        if step >= LENGTH or new[-1] == n - 1:
            break
        rank = np.empty(n, np.int64)
        rank[order] = new
        rank = rank * n + np.roll(rank, -step)
        step *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    longer, shorter = place[order - 1], place[(order + 1) % n]  # suffixes with one byte more or less
    first = np.frombuffer(raw, np.uint8)[order]
    border = np.r_[True, first[1:] != first[:-1]]  # where an interval of equal prefixes begins
    follows = np.r_[False, shorter[1:] == shorter[:-1] + 1]  # splits just when the shorter ones do
    fresh, pending = np.flatnonzero(border), np.flatnonzero(~border & ~follows)
    for _ in range(LENGTH - 1):
        interval = np.cumsum(border, dtype=np.int32)
        split = interval[shorter[pending]] != interval[shorter[pending - 1]]
        fresh = longer[fresh]
        fresh = np.r_[fresh[follows[fresh] & ~border[fresh]], pending[split]]
        border[fresh] = True
        pending = pending[~split]
    holder = np.repeat(ids, sizes)
    for k in range(1, LENGTH):  # strings that would run into the next segment
        holder[ends - k] = np.iinfo(ids.dtype).max
    owner = np.empty(n, ids.dtype)
    owner[order] = np.minimum.reduceat(holder[order], np.flatnonzero(border))[np.cumsum(border) - 1]
    return [owner[e - size:e + 1 - LENGTH] for e, size in zip(ends, sizes)]


def _owner_runs(owners: list[np.ndarray]) -> list[tuple[bytes, int]]:
    """Packed (number of strings, owner) runs of each segment, and its smallest owner."""
    every = np.concatenate(owners)
    starts = np.cumsum([0] + [len(o) for o in owners[:-1]])
    border = np.r_[True, every[1:] != every[:-1]]
    border[starts] = True
    at = np.flatnonzero(border)
    runs = np.column_stack((np.diff(np.r_[at, len(every)]), every[at])).astype("<i8").tobytes()
    cuts = [*(16 * np.searchsorted(at, starts)).tolist(), len(runs)]
    return list(zip(map(runs.__getitem__, map(slice, cuts, cuts[1:])),
                    np.minimum.reduceat(every, starts).tolist()))


def _pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64)


def _compressed(docs: DataFrame) -> DataFrame:
    """The same rows with packed texts; a null text is an empty one."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        small = zstandard.ZstdCompressor(level=3)
        for b in batches:
            yield b.assign(text=[small.compress((t or "").encode("utf-8", "replace"))
                                 for t in b["text"]])

    return docs.mapInPandas(pack, "part long, id long, named boolean, text binary")


def _by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, bool, pd.DataFrame]]:
    """Rows by part, with a mark on the first ones of each part."""
    now = None
    for batch in batches:
        for part, rows in batch.groupby("part", sort=False):
            yield part, part != now, rows
            now = part


def _shared_keys(docs: DataFrame, split_above: int) -> DataFrame:
    """For each part its keys that occur in several documents of the corpus, packed.

    ``split`` lists those of them that have more than about ``split_above`` runs in the corpus.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def listed(part: int, found: list[np.ndarray], again: list[np.ndarray]) -> pd.DataFrame:
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        runs = n + np.bincount(np.searchsorted(keys, np.concatenate(again)), minlength=len(keys))
        # One byte a key: the power of two that its runs reach, and whether two documents have it.
        seen = np.ceil(np.log2(runs)).astype(np.uint8) * 2 + (n > 1).astype(np.uint8)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, part, _pack(keys[order[i:j]]), seen[order[i:j]].tobytes())
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        return pd.DataFrame(rows, columns=["bucket", "part", "keys", "seen"])

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, found, again = None, [], []
        for part, new, rows in _by_part(batches):
            if new and found:
                yield listed(now, found, again)
                found, again = [], []
            now = part
            for t in rows["text"]:
                keys = np.sort(key_runs((t or "").encode("utf-8", "replace"))[0])
                fresh = np.ones(len(keys), bool)
                fresh[1:] = keys[1:] != keys[:-1]
                found.append(keys[fresh])
                again.append(keys[~fresh])
        if found:
            yield listed(now, found, again)

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        lists = [_unpack(k) for k in group["keys"]]
        seen = np.frombuffer(b"".join(group["seen"]), np.uint8)
        keys, place, n = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        several = (n > 1) | (np.bincount(place, seen & 1, len(keys)) > 0)
        runs = np.bincount(place, np.ldexp(1.0, (seen >> 1).astype(np.int32)), len(keys))
        split = several & (runs > split_above)
        at = [np.searchsorted(keys, k) for k in lists]
        return pd.DataFrame([(p, _pack(k[several[a]]), _pack(k[split[a]]))
                             for p, k, a in zip(group["part"], lists, at)],
                            columns=["part", "keys", "split"])

    return (docs.select("part", "text")
            .mapInPandas(keys_of, "bucket int, part long, keys binary, seen binary")
            .groupBy("bucket").applyInPandas(shared, "part long, keys binary, split binary"))


def _segments(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Segments whose key is shared, in packed lists of (key, segment, smallest and largest id).

    A key whose segments are taken apart is itself listed with an empty segment.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apart(found: dict[tuple[int, bytes], list[int]], split: set[int]
              ) -> dict[tuple[int, bytes], list[int]]:
        out: dict[tuple[int, bytes], list[int]] = {}
        strings: dict[bytes, list[int]] = {}
        for (key, segment), ends in found.items():
            if key not in split:
                out[key, segment] = ends
                continue
            out[key, b""] = [0, 0]
            for k in range(len(segment) - LENGTH + 1):
                string = segment[k:k + LENGTH]
                known = strings.get(string)
                strings[string] = ends if known is None else [min(known[0], ends[0]),
                                                              max(known[1], ends[1])]
        for string, ends in strings.items():
            out[xxhash.xxh3_64_intdigest(string) >> 16, string] = ends
        return out

    def packed(part: int, found: dict[tuple[int, bytes], list[int]],
               split: set[int]) -> list[tuple[int, int, bytes]]:
        lists: dict[int, list[tuple]] = {}
        for (key, segment), (low, high) in (apart(found, split) if split else found).items():
            lists.setdefault(key % buckets, []).append((key, segment, low, high))
        small = zstandard.ZstdCompressor(level=3)
        return [(b, part, small.compress(pickle.dumps(tuple(zip(*sorted(rows))))))
                for b, rows in lists.items()]

    def cut(texts: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        part, out, found = int(texts["part"].iloc[0]), [], {}
        split = set().union(*(_unpack(k).tolist() for k in lists["split"]))
        known = np.sort(np.concatenate([*map(_unpack, lists["keys"]), [np.uint64(1 << 63)]]))
        large = zstandard.ZstdDecompressor()
        texts = texts[texts["named"]]
        for id_, text in zip(texts["id"].tolist(), texts["text"]):
            raw = large.decompress(text)
            key, first, last = key_runs(raw)
            for i in np.flatnonzero(known[np.searchsorted(known, key)] == key):
                entry = int(key[i]), raw[first[i]:last[i] + LENGTH]
                ends = found.get(entry)
                if ends is None:
                    found[entry] = [id_, id_]
                else:
                    ends[:] = min(ends[0], id_), max(ends[1], id_)
            if len(found) > 500_000:
                out += packed(part, found, split)
                found = {}
        return pd.DataFrame(out + packed(part, found, split), columns=["bucket", "part", "rows"])

    return (docs.groupBy("part").cogroup(keys.groupBy("part"))
            .applyInPandas(cut, "bucket int, part long, rows binary"))


def _pack_owners(found: list[tuple[int, bytes]]) -> bytes:
    """Segments and their owner runs in one piece, column by column."""
    segments, runs = zip(*found)
    sizes = np.array([len(r) for r in runs], "<i8")
    table = np.frombuffer(b"".join(runs), "<i8").reshape(-1, 2)
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(
        (np.array(segments, "<i8").tobytes(), sizes.tobytes(), table.T.tobytes())))


def _unpack_owners(packed: bytes) -> Iterator[tuple[int, bytes]]:
    segments, sizes, table = pickle.loads(zstandard.ZstdDecompressor().decompress(packed))
    runs = np.frombuffer(table, "<i8").reshape(2, -1).T.tobytes()
    sizes = np.frombuffer(sizes, "<i8")
    ends = np.cumsum(sizes)
    return zip(np.frombuffer(segments, "<i8").tolist(),
               map(runs.__getitem__, map(slice, (ends - sizes).tolist(), ends.tolist())))


def _owners(segments: DataFrame) -> DataFrame:
    """For each part its segments of which some document loses strings, with their owners, packed.

    Keys whose segments were taken apart come back as segments without owners.
    """

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        large = zstandard.ZstdDecompressor()
        tables = []
        for part, rows in zip(group["part"], group["rows"]):
            key, segment, low, high = pickle.loads(large.decompress(rows))
            tables.append(pd.DataFrame({"key": key, "segment": segment, "low": low, "high": high,
                                        "part": part}))
        rows = pd.concat(tables, ignore_index=True)
        whole = rows["segment"].str.len() > 0
        out: dict[int, list[tuple[int, bytes]]] = {}
        for part, key in zip(rows["part"][~whole], rows["key"][~whole]):
            out.setdefault(part, []).append((key, b""))
        rows = rows[whole].reset_index(drop=True)
        rows["place"], names = pd.factorize(rows["segment"])
        lowest = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(lowest, rows["place"], rows["low"])
        one = rows.drop_duplicates("place").sort_values("key", kind="stable")
        alone = ~one["key"].duplicated(keep=False).to_numpy()  # no other segment has its strings
        owners: dict[int, tuple[bytes, int]] = {}
        mixed = one[~alone]
        size = mixed["segment"].str.len().cumsum().to_numpy()
        fresh = np.flatnonzero(~mixed["key"].duplicated().to_numpy())  # where keys begin
        start = 0
        while start < len(mixed):
            done = size[start - 1] if start else 0
            later = fresh[(size[fresh - 1] - done > BATCH) & (fresh > start)]
            end = later[0] if len(later) else len(mixed)
            places = mixed["place"].to_numpy()[start:end]
            owners.update(zip(places.tolist(), _owner_runs(string_owners(
                list(names[places]), lowest[places]))))
            start = end
        for place, part, high, low in zip(*(rows[c].tolist() for c in ("place", "part", "high")),
                                          lowest[rows["place"]].tolist()):
            runs, low = owners.get(place) or (
                struct.pack(RUN, len(names[place]) - LENGTH + 1, low), low)
            if low < high:
                out.setdefault(part, []).append(
                    (xxhash.xxh3_64_intdigest(names[place]) - (1 << 63), runs))
        return pd.DataFrame([(part, _pack_owners(found)) for part, found in out.items()],
                            columns=["part", "owners"])

    return segments.groupBy("bucket").applyInPandas(settle, "part long, owners binary")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part: Column | None = None, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Cut every document down to the bytes that no earlier document holds.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept`` (binary).  A null text is empty.  Rows with a null id have no place in
    the order: they stay whole and take nothing from others.  Rows with equal ids leave each other
    alone.  ``part`` names the part of the input a row belongs to, by default the file split it is
    read from; for rows that come from no file, give a key with some 10,000 rows per value, since the
    packed texts of a part are held in memory.
    ``split_above`` changes how the work is dealt out, not the result: text around a passage that
    occurs more often is compared string by string.
    """
    if part is None:
        part = F.xxhash64(F.input_file_name(), F.input_file_block_start())
    # Whole numbers stay exact in pandas only without nulls, so a missing id is 0 and marked.
    id_ = F.col(id_col).cast("long")
    rows = docs.select(F.coalesce(part.cast("long"), F.lit(0)).alias("part"), F.coalesce(id_, F.lit(0)).alias("id"),
                       id_.isNotNull().alias("named"), F.col(text_col).cast("string").alias("text"))
    packed = _compressed(rows)
    owners = _owners(_segments(packed, _shared_keys(rows.where("named"), split_above)))

    def cut(texts: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        known: dict[int, bytes] = {}
        split: set[int] = set()
        for packed_owners in lists["owners"]:
            for segment, found in _unpack_owners(packed_owners):
                if found:
                    known[segment] = found
                else:
                    split.add(segment)
        large = zstandard.ZstdDecompressor()
        out = []
        for id_, named, text in zip(texts["id"], texts["named"], texts["text"]):
            raw = large.decompress(text)
            gone = np.zeros(len(raw) + 1, np.int32)
            if known and named:
                keys, first, last = (x.tolist() for x in key_runs(raw))
                pieces = list(zip(first, last))
                if not split.isdisjoint(keys):
                    pieces = [p for key, (i, j) in zip(keys, pieces) for p in (
                        [(k, k) for k in range(i, j + 1)] if key in split else [(i, j)])]
                for i, j in pieces:
                    found = known.get(xxhash.xxh3_64_intdigest(raw[i:j + LENGTH]) - (1 << 63))
                    if found is not None:
                        for size, owner in struct.iter_unpack(RUN, found):
                            if owner < id_:
                                gone[i] += 1
                                gone[i + size + LENGTH - 1] -= 1
                            i += size
            removed = np.cumsum(gone)[:-1] > 0
            spans = int(np.count_nonzero(removed & ~np.r_[False, removed[:-1]]))
            kept = np.frombuffer(raw, np.uint8)[~removed].tobytes()
            out.append((id_, named, len(raw), int(removed.sum()), spans, kept))
        return pd.DataFrame(out, columns=columns)

    columns = ["id", "named", "n_bytes", "n_removed", "n_spans", "kept"]
    return (packed.groupBy("part").cogroup(owners.groupBy("part"))
            .applyInPandas(cut, "id long, named boolean, n_bytes long, n_removed long, n_spans long, "
                           "kept binary")
            .select(F.when(F.col("named"), F.col("id")).alias(id_col), *columns[2:]))
