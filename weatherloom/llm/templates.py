"""Benchmark questions in training text, also when numbers, names or units were replaced.

Texts are brought to a template: numbers, units after a number and capitalised words inside a
sentence become typed placeholders, all other words are lower-cased and stripped of marks at their
ends.  Windows of five template words are hashed and looked up among those of the benchmark.  A
matching stretch counts as a leak when its windows cover enough of the item and its slots agree:
each value of the item must stand for one value of the text throughout, and the other way round.

Copies are also found by their plain lower-cased words, whatever the template makes of them: items
full of numbers or names, and items or copies in capitals.  An item shorter than a window is looked
up as a whole.  Chinese and Japanese characters count as words, since no spaces part them.

Each document is read once per block of the benchmark, and a block has a fixed number of windows,
so what the tasks hold does not grow with either table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
KEPT_WORDS = 300_000  # words whose form a worker remembers

NUMBER = re.compile(r"[+-]?[0-9][0-9.,:/]*(?:st|nd|rd|th|k|m|kg|g|km|cm|mm|h|s|ml|l)?")
EDGES = re.compile(r"^[^\w]+|[^\w]+$")
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

# Units of measure and money that may follow a number.
UNITS = frozenset(
    "kg g mg km m cm mm l ml h min s ms mph kmh inches inch feet foot miles mile yards pounds "
    "ounces litres liters metres meters grams kilograms kilometres kilometers hours hour minutes "
    "minute seconds second days day weeks week months month years year dollars dollar euros euro "
    "cents percent degrees".split())

NUM, UNIT, NAME = 1, 2, 3  # ids of the placeholders; 0 is a word that no item holds
CAPITAL, STOP, IS_UNIT, IS_NUMBER = 1, 2, 4, 8


class Templates:
    """Word forms and windows of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, int] = {}
        self.items = items
        self.forms = _Forms(None)
        words = [_split(text) for _, text in items]
        for w in words:
            for x in w:
                self.ids.setdefault(_core(x), len(self.ids) + 4)
        self.forms = _Forms(self.ids)
        self.words = [[_core(x) for x in w] for w in words]
        self.sizes = [len(w) for w in words]
        self.short = sorted({n for n in self.sizes if 0 < n < WINDOW})
        found = sorted({(h, i, k) for i, w in enumerate(words) for h, k in zip(
            *(x.tolist() for x in self.windows(w, [len(w)] if 0 < len(w) < WINDOW else [])))})
        self.hashes = np.array([x[0] for x in found], np.uint64)
        self.places = [x[1:] for x in found]

    def __getstate__(self):
        return self.__dict__ | {"forms": None}

    def windows(self, words: list[str], short: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the windows of a text, and of its shorter ones of the given sizes."""
        plain, template = self.codes(words)
        found = [_windows(plain, template)] if len(words) >= WINDOW else []
        for size in short:
            if len(words) >= size:
                at = _known(plain, size)
                found.append((_hashes(plain, at, size), at))
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of a text as it is and as a template; 0 where a word occurs in no item."""
        if self.forms is None:
            self.forms = _Forms(self.ids)
        packed = np.fromiter(map(self.forms.__getitem__, words), np.int64, len(words))
        plain, flags = packed >> 4, packed & 15
        number = flags & IS_NUMBER > 0
        before = np.r_[STOP, flags[:-1]]
        name = (flags & CAPITAL > 0) & (before & STOP == 0)
        unit = (flags & IS_UNIT > 0) & np.r_[False, number[:-1]]
        return plain, np.where(unit, UNIT, np.where(name, NAME, np.where(number, NUM, plain)))

    def leaks(self, text: str | None, min_cover: float) -> list[tuple[int, float, int, int, int]]:
        """(item, covered share, first word, last word, replaced values) of each leaked item."""
        words = _split(text)
        hashes, at = self.windows(words, self.short) if words else ([], [])
        if not len(hashes):
            return []
        low = np.searchsorted(self.hashes, hashes)
        high = np.searchsorted(self.hashes, hashes, side="right")
        hits = defaultdict(list)
        for k in np.flatnonzero(high > low):
            for item, place in self.places[low[k]:high[k]]:
                hits[item].append((int(at[k]), place))
        found = []
        for item, pairs in hits.items():
            if (len(pairs) + WINDOW - 1) < min_cover * self.sizes[item] / WINDOW:
                continue
            best = max((self._cover(item, words, s) for s in _stretches(pairs, self.sizes[item])),
                       default=None)
            if best and best[0] >= min_cover:
                found.append((self.items[item][0], *best))
        return found

    def _cover(self, item: int, words: list[str],
               pairs: list[tuple[int, int]]) -> tuple[float, int, int, int]:
        """Share of the item's words in windows that are equal or agree with the windows before."""
        width = min(WINDOW, self.sizes[item])
        there: dict[str, str] = {}
        back: dict[str, str] = {}
        covered: set[int] = set()
        used = []
        for at, place in pairs:
            slots = [(self.words[item][place + k], _core(words[at + k])) for k in range(width)]
            if (all(a == b for a, b in slots)
                    or all(there.get(a, b) == b and back.get(b, a) == a for a, b in slots)):
                for a, b in slots:
                    there.setdefault(a, b)
                    back.setdefault(b, a)
                covered.update(range(place, place + width))
                used.append(at)
        changed = sum(a != b for a, b in there.items())
        return (len(covered) / self.sizes[item], min(used, default=0),
                max(used, default=0) + width - 1, changed)


class _Forms(dict):
    """Template id and flags of each word met."""

    def __init__(self, ids: dict[str, int] | None):
        super().__init__()
        self.ids = ids or {}

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        core = EDGES.sub("", word)
        number = NUMBER.fullmatch(core) is not None
        flags = (CAPITAL * core[:1].isupper() + STOP * bool(re.search(r"[.!?:]\W*$", word))
                 + IS_UNIT * (core.lower() in UNITS) + IS_NUMBER * number)
        self[word] = found = self.ids.get(core.lower(), 0) << 4 | flags
        return found


def _core(word: str) -> str:
    return EDGES.sub("", word).lower()


def _split(text: str | None) -> list[str]:
    text = text or ""
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def _known(ids: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` known words in a row begin."""
    known, n = ids > 0, len(ids) - size + 1
    whole = known[:n].copy()
    for k in range(1, size):
        whole &= known[k:k + n]
    return np.flatnonzero(whole)


def _hashes(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    h = np.full(len(at), WINDOW - size, np.uint64)
    for k in range(size):
        h = (h ^ ids[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _windows(plain: np.ndarray, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows that hold known words only.

    A window counts as a template if at least two of its words are literal, and as plain words if
    all of them are known.
    """
    at = _known(template, WINDOW)  # few windows of a text get this far; all plain ones are among them
    literal = sum((template[at + k] > NAME).astype(np.int64) for k in range(WINDOW))
    same = sum((plain[at + k] > 0).astype(np.int64) for k in range(WINDOW)) == WINDOW
    alike, exact = at[literal >= 2], at[same & (literal < WINDOW)]
    return (np.r_[_hashes(template, alike, WINDOW), _hashes(plain, exact, WINDOW)],
            np.r_[alike, exact])


def _stretches(pairs: list[tuple[int, int]], size: int) -> Iterator[list[tuple[int, int]]]:
    """Hits cut where the text goes on for more than half the item's length without one."""
    pairs.sort()
    start = 0
    for k in range(1, len(pairs) + 1):
        if k == len(pairs) or pairs[k][0] - pairs[k - 1][0] > size // 2 + WINDOW:
            yield pairs[start:k]
            start = k


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                 min_cover: float = 0.8, block_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    Columns: the document's id, the item's id, ``covered`` (share of the item's words found, at
    least ``min_cover``), ``first_word`` and ``last_word`` of the place in the text, and
    ``changed_values``, how many numbers, names or units differ from the item.  Items of fewer than
    five words match where all their words stand in a row; null texts hold nothing.  Repeated rows of
    ``docs`` are reported once each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    out = f"`{id_col}` long, `{item_col}` long, covered double, first_word long, last_word long, " \
          "changed_values long"
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    rows = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).dropna().distinct()
    found = None
    block: list[tuple[int, str]] = []
    source = rows.toLocalIterator()  # the driver holds one block of items at a time
    while found is None or block:
        block = [tuple(r) for _, r in zip(range(block_items), source)]
        if found is not None and not block:
            break
        shared = spark.sparkContext.broadcast(Templates(block))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame(
                    [(i, *leak) for i, t in zip(b["_id"], b["_text"])
                     for leak in shared.value.leaks(t, min_cover)],
                    columns=[id_col, item_col, "covered", "first_word", "last_word",
                             "changed_values"])

        part = texts.mapInPandas(search, out)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", min_cover: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item; rows with a null id stay."""
    leaks = leaked_items(docs, benchmark, id_col, text_col, min_cover=min_cover)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
