"""Language-model scores of documents by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts of up to five bytes, with counts from all training documents.
A byte is coded in its longest context.  If it never followed there, an escape is coded, with a
probability from the number of different bytes seen in that context, and the next shorter context
takes over without the bytes that the longer one has already ruled out.  The probability of a byte
depends on it and the five bytes before only, so it is computed once per distinct string of six
bytes, and a document's score is a sum over its strings.

Beside it stands a smoothed word model as a baseline, whose word counts grow with the corpus.

Nothing that grows is broadcast.  Each part of the input (a file or a split of it) lists its distinct
words and byte strings once.  The lists travel packed, one row per part and bucket: byte strings by the
two bytes before the last, words by hash.  Spark merges them by bucket over the corpus, answers each
list with the values of its entries, and sorts the answers in front of the part's documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.sources.workspace import run_folder

EDGE = 0xFF  # never part of UTF-8: stands before and after each text
ORDER = 5
CHUNK = 6_000_000
DOCS_PER_BUCKET = 5_000  # words of about so many documents are merged at a time
PARTS_PER_TASK = 500  # a bucket with lists from more parts is dealt to several tasks
LISTS = "part long, bucket long, keys binary, counts binary"


def byte_strings(raw: bytes) -> np.ndarray:
    """Every string of six bytes of a text with its edges, as numbers; the last byte is the lowest."""
    b = np.frombuffer(b"\xff" * ORDER + raw + b"\xff", np.uint8)
    out = np.zeros(len(raw) + 1, np.int64)
    for k in range(ORDER + 1):
        out <<= 8
        out |= b[k:len(b) - ORDER + k]
    return out


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, n, len(found))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key, 0 where it is missing; keys are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def log_probabilities(strings: np.ndarray, n: np.ndarray, pairs_n: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each string after the bytes before it.

    ``strings`` are all distinct strings with the same two bytes before the last, and ``n`` their training
    counts, 0 for those met outside the training documents only.  ``pairs_n[a, b]`` counts byte b after a.
    """
    before, bytes_n = int(strings[0] >> 8 & 255), pairs_n.sum(axis=0)
    logp, open_ = np.zeros(len(strings)), np.ones(len(strings), bool)
    above = None  # the strings seen one order higher
    for k in range(ORDER, -1, -1):
        mask = (1 << 8 * (k + 1)) - 1
        here = strings & mask
        if k > 1:
            grams, counts = _sums(here[n > 0], n[n > 0])
        else:
            short = pairs_n[before] if k else bytes_n
            last = np.flatnonzero(short)
            grams, counts = last + (before << 8 if k else 0), short[last].astype(float)
        contexts, total = _sums(grams >> 8, counts)
        different = _sums(grams >> 8, np.ones(len(grams)))[1]
        t = _look_up(contexts, total, here >> 8)
        d = _look_up(contexts, different, here >> 8)
        if above is not None:  # exclusion
            longer = above >> 8
            known, mass = _sums(longer, _look_up(grams, counts, above & mask))
            wanted = (strings & ((1 << 8 * (k + 2)) - 1)) >> 8
            t -= _look_up(known, mass, wanted)
            d -= _look_up(known, _sums(longer, np.ones(len(longer)))[1], wanted)
        own = _look_up(grams, counts, here)
        coded = open_ & (own > 0)
        logp[coded] += np.log10(own[coded] / (t[coded] + d[coded]))
        escaped = open_ & (own == 0) & (d > 0)
        logp[escaped] += np.log10(d[escaped] / (t[escaped] + d[escaped]))
        open_ &= own == 0
        above = grams
    logp[open_] -= np.log10(max(1, 256 - np.count_nonzero(bytes_n)))
    return logp


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest needs, all lowest bytes first."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    planes[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1).T
    return planes.view("<i8").ravel()


def _by_context(strings: np.ndarray) -> np.ndarray:
    """Strings with the two bytes before the last moved to the front, so that sorting groups by them."""
    return (strings >> 8 & 0xFFFF) << 32 | strings >> 24 << 8 | strings & 255


def _in_text_order(bucket: int, rest: np.ndarray) -> np.ndarray:
    return rest >> 8 << 24 | bucket << 8 | rest & 255


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    for batch in batches:
        for part, rows in batch.groupby("part", sort=False):
            yield part, rows


class _Entries:
    """Distinct words and byte strings of one part with their counts in training documents."""

    def __init__(self) -> None:
        self.words, self.held_words = Counter(), Counter()
        self.codes, self.counts = np.zeros(0, np.int64), np.zeros(0)
        self.waiting, self.size = {1: [], 0: []}, 0

    def add(self, raw: bytes, held: bool) -> None:
        (self.held_words if held else self.words).update(raw.split())
        self.waiting[not held].append(byte_strings(raw))
        self.size += len(raw)
        if self.size > CHUNK:
            self.settle()

    def settle(self) -> None:
        for weight, texts in self.waiting.items():
            if texts:
                found, n = np.unique(_by_context(np.concatenate(texts)), return_counts=True)
                self.codes, self.counts = _sums(np.r_[self.codes, found],
                                                np.r_[self.counts, n * weight])
                texts.clear()
        self.size = 0

    def lists(self, part: int, buckets: int) -> pd.DataFrame:
        """One row per bucket: contexts are numbered from 0 up, buckets of words from -1 down."""
        self.settle()
        rows, dealt = [], defaultdict(list)
        for word in self.words.keys() | self.held_words.keys():
            dealt[-1 - crc32(word) % buckets].append(word)
        for bucket, words in dealt.items():
            rows.append((part, bucket, b" ".join(words),
                         pack(np.array([self.words[w] for w in words]))))
        context = self.codes >> 32
        cuts = np.flatnonzero(np.diff(context, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(context)]):
            rows.append((part, context[a], pack(np.diff(self.codes[a:b] & 0xFFFFFFFF, prepend=0)),
                         pack(self.counts[a:b])))
        return pd.DataFrame(rows, columns=["part", "bucket", "keys", "counts"])


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All lists of a bucket, which arrive in a row, summed into one list."""

    def summed() -> None:
        nonlocal codes, counts, size
        codes, counts = _sums(np.concatenate([codes, *(c for c, _ in waiting)]),
                              np.concatenate([counts, *(n for _, n in waiting)]))
        waiting.clear()
        size = 0

    def one() -> pd.DataFrame:
        if now[0] < 0:
            keys, n = b" ".join(words), np.fromiter(words.values(), np.int64, len(words))
        else:
            summed()
            keys, n = pack(np.diff(codes, prepend=0)), counts
        return pd.DataFrame({"part": [now[1]], "bucket": [now[0]], "keys": [keys], "counts": [pack(n)]})

    now = None
    for rows in batches:
        for bucket, part, keys, n in zip(rows["bucket"], rows["part"], rows["keys"], rows["counts"]):
            if now != (bucket, part):
                if now is not None:
                    yield one()
                now, words, waiting, size = (bucket, part), Counter(), [], 0
                codes, counts = np.zeros(0, np.int64), np.zeros(0)
            n = unpack(n)
            if bucket < 0:
                for word, more in zip(keys.split(b" "), n.tolist()):
                    words[word] += more
            else:
                waiting.append((np.cumsum(unpack(keys)), n))
                size += len(n)
                if size > CHUNK:
                    summed()
    if now is not None:
        yield one()


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each merged list: words in all and different ones, or how often each byte ends a string."""
    for rows in batches:
        out = []
        for bucket, keys, n in zip(rows["bucket"], rows["keys"], map(unpack, rows["counts"])):
            if bucket < 0:
                out.append((bucket, int(n.sum()), int((n > 0).sum()), None))
            else:
                last = np.cumsum(unpack(keys)) & 255
                out.append((bucket, None, None, np.bincount(last, n, 256).astype(np.int64)))
        yield pd.DataFrame(out, columns=["bucket", "tokens", "different", "bytes"])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text", part: Column | None = None) -> DataFrame:
    """Score every document with models of the documents that are not held out.

    Returns one row per row of ``docs``: the id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (word model) and
    ``score`` (PPM), both log10 probabilities of the whole text with A-Z in lower case.  Null texts are
    empty ones.  Where ``held_out`` is null the document is used for training.  Other columns are ignored.

    ``part`` names the part of the input a row belongs to.  By default that is the file split the
    row is read from; for rows that come from no file, give a key with some 10,000 rows per value.
    """
    spark = docs.sparkSession
    if part is None:
        part = F.xxhash64(F.input_file_name(), F.input_file_block_start())
    # Whole numbers stay exact in pandas only without nulls, so a missing id is 0 and marked.
    id_ = F.col(id_col).cast("long")
    rows = docs.select(F.coalesce(part.cast("long"), F.lit(0)).alias("part"), F.coalesce(id_, F.lit(0)).alias("id"),
                       id_.isNotNull().alias("named"),
                       F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = run_folder(spark, "byte-ppm")
    everything, ends = rows.agg(F.count("*"), F.count_if(~F.col("held_out"))).first()
    buckets = 64 + everything // DOCS_PER_BUCKET

    def list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, entries = None, None
        for part_, b in _parts(batches):
            if part_ != now:
                if entries is not None:
                    yield entries.lists(now, buckets)
                now, entries = part_, _Entries()
            for text, held in zip(b["text"], b["held_out"]):
                entries.add((text or "").encode("utf-8", "replace").lower(), held)
        if entries is not None:
            yield entries.lists(now, buckets)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def merged(table: DataFrame, share: Column) -> DataFrame:
        return (table.withColumn("part", share).repartition("bucket", "part")
                .sortWithinPartitions("bucket", "part").mapInPandas(_merge, LISTS))

    lists = stored(rows.select("part", "text", "held_out").mapInPandas(list_entries, LISTS), "lists")
    shares = 1 + lists.select("part").distinct().count() // PARTS_PER_TASK
    share = F.pmod(F.xxhash64("part"), F.lit(shares))
    summed = merged(lists, share) if shares > 1 else lists  # first within each share, then over all
    totals = stored(merged(summed, F.lit(0).cast("long")), "totals")

    facts = stored(totals.select("bucket", "keys", "counts").mapInPandas(
        _statistics, "bucket long, tokens long, different long, bytes array<long>"), "facts")
    tokens, distinct = facts.agg(F.coalesce(F.sum("tokens"), F.lit(0)),
                                 F.coalesce(F.sum("different"), F.lit(0))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    pairs_n = np.zeros((256, 256), np.int64)
    pairs = facts.where("bucket >= 0").select((F.col("bucket") % 256).alias("a"), F.posexplode("bytes"))
    for a, b, n in pairs.groupBy("a", "pos").agg(F.sum("col")).collect():  # at most 65,536 rows
        pairs_n[a, b] = n

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Values of the entries of each list; the bucket's totals arrive in front of its lists."""
        for b in batches:
            out = []
            for part_, bucket, total, keys, n in zip(b["part"], b["bucket"], b["total"], b["keys"],
                                                     b["counts"]):
                if total and bucket < 0:
                    table = dict(zip(keys.split(b" "), unpack(n).tolist()))
                elif total:
                    codes = np.cumsum(unpack(keys))
                    strings = _in_text_order(bucket, codes)
                    order = np.argsort(strings)
                    logs = np.empty(len(codes), np.float32)
                    logs[order] = log_probabilities(strings[order], unpack(n)[order].astype(float),
                                                    pairs_n)
                elif bucket < 0:
                    found = [table[w] for w in keys.split(b" ")]
                    out.append((part_, bucket, keys, pack(np.array(found))))
                else:
                    at = np.searchsorted(codes, np.cumsum(unpack(keys)))
                    out.append((part_, bucket, keys, logs[at].tobytes()))
            yield pd.DataFrame(out, columns=["part", "bucket", "keys", "counts"])

    # ``answer`` keeps its table from batch to batch, so the two kinds of row are read in order.
    asked = lists.select("part", "bucket", share.alias("share"), F.lit(False).alias("total"), "keys", "counts")
    known = totals.select("part", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias(
        "share"), F.lit(True).alias("total"), "keys", "counts")
    answers = (known.unionByName(asked).repartition("bucket", "share")
               .sortWithinPartitions("bucket", "share", F.desc("total")).mapInPandas(answer, LISTS))
    scale = np.log10(tokens + 0.5 * (distinct + 1))
    end = np.log10(ends + 0.5) - scale

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for part_, b in _parts(batches):
            if part_ != now:
                now, value, codes, logs = part_, {}, [], []
            texts = b["text"].notna()
            for bucket, keys, found in zip(*(b.loc[~texts, c] for c in ("bucket", "keys", "counts"))):
                if bucket < 0:
                    value.update(zip(keys.split(b" "), np.log10(unpack(found) + 0.5).tolist()))
                else:
                    codes.append(np.cumsum(unpack(keys)) + (int(bucket) << 32))
                    logs.append(np.frombuffer(found, np.float32))
            if not texts.any():
                continue
            if isinstance(codes, list):  # the first documents of the part
                codes, logs = np.concatenate(codes), np.concatenate(logs).astype(float)
                codes, first = np.unique(codes, return_index=True)  # several tasks may have listed the part
                codes, logs = pd.Index(codes), logs[first]
            out = []
            for id_, named, text, held in zip(*(b.loc[texts, c] for c in ("id", "named", "text", "held_out"))):
                raw = text.encode("utf-8", "replace").lower()
                found = raw.split()
                w = np.fromiter(map(value.__getitem__, found), float, len(found))
                seen, n = np.unique(_by_context(byte_strings(raw)), return_counts=True)
                out.append((id_, named, bool(held), len(found) + 1, int((w > -0.2).sum()) + (ends > 0),
                            tokens, float(w.sum() - len(found) * scale + end),
                            float(n @ logs[codes.get_indexer(seen)])))
            yield pd.DataFrame(out, columns=columns)

    columns = ["id", "named", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
               "score"]
    texts = rows.withColumn("text", F.coalesce("text", F.lit("")))
    return (answers.unionByName(texts, allowMissingColumns=True).fillna(0, ["id"])
            .repartition("part").sortWithinPartitions("part", F.asc_nulls_last("bucket"))
            .mapInPandas(score, "id long, named boolean, held_out boolean, n_tokens long, "
                         "n_known long, train_tokens long, base_score double, score double")
            .select(F.when(F.col("named"), F.col("id")).alias(id_col), *columns[2:]))
