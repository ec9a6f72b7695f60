"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton is built from the merge list, one merge at a time.  It starts with one state that
accepts every symbol.  The merge of ``a`` and ``b`` adds an arc for the new token wherever ``a``
followed by ``b`` was possible, and then takes the arc for ``b`` away from the state after ``a``.
States are named by the token just read: the state after ``ab`` is a copy of the one after ``b`` as
it was at that moment.  So an arc is missing exactly if one of the merges known at the right time
removed it, which ``_removed`` looks up along the parts of both tokens instead of storing millions
of arcs.

A word has exactly one path through the automaton, and its arc labels are the tokens that merging
by priority gives.  ``encode_word`` finds it from left to right.
"""

from __future__ import annotations

import json
import math
import os
import re
import sys
import unicodedata
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</w>"
KEPT_WORDS = 1_000_000  # encoded words that a worker remembers
KEPT_ARCS = 500_000


def _characters(category: str, last: int) -> str:
    """The ranges of the characters up to ``last`` of a general category, for a character class."""
    inside = [unicodedata.category(chr(c))[0] == category for c in range(last + 1)]
    edges = [c for c in range(last + 2)
             if (c > 0 and inside[c - 1]) != (c <= last and inside[c])]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


def word_pattern(last: int = sys.maxunicode) -> re.Pattern[str]:
    """Splits text into contractions, runs of letters, single digits and runs of other marks.

    A pattern for texts without characters beyond ``last`` gives the same words faster.
    """
    letter, number = _characters("L", last), _characters("N", last)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f"[{letter}]+|'(?:s|t|re|ve|m|ll|d)|[{number}]|[^{space}{letter}{number}]+")


def byte_letters() -> list[str]:
    """The printable stand-in of each byte value: itself where printable, else from 256 upward."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class TokenAutomaton:
    """Encoder and decoder for a vocabulary whose words end in ``</w>``."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]],
                 special: dict[str, int] | None = None):
        self.special = special or {}
        self.labels = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left, right, number of its merge
        self.merged: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.tokens = {t: i for t, i in vocab.items() if len(t.removesuffix(END) or t) == 1}
        for k, (a, b) in enumerate(merges):
            left, right, token = vocab[a], vocab[b], vocab[a + b]
            # Without an arc from left to right, no word ever holds the new token.
            if a in self.tokens and b in self.tokens and not self._removed(left, right):
                self.tokens[a + b] = token
                self.parts[token] = (left, right, k)
            self.merged[left, right] = k
        self.reach: dict[str, int] = {}  # longest token by its first three letters
        for t in self.tokens:
            letters = t.removesuffix(END) or t
            self.reach[letters[:3]] = max(len(letters), self.reach.get(letters[:3], 0))

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        return cls(spec["model"]["vocab"], merges, special)

    def _removed(self, state: int, token: int) -> bool:
        """True if the state after one token has no arc for another."""
        until = math.inf
        while True:
            t, known = token, math.inf
            while True:
                k = self.merged.get((state, t))
                if k is not None and k < until and k <= known:
                    return True
                if t not in self.parts:
                    break
                t, _, known = self.parts[t]
            if state not in self.parts:
                return False
            _, state, until = self.parts[state]

    def _open(self, state: int, token: int) -> bool:
        arc = (state, token)
        found = self.arcs.get(arc)
        if found is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            found = self.arcs[arc] = not self._removed(state, token)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one pre-split word, given in byte letters.

        Longer arcs are tried first.  Each beginning of a word has one path, so a place that was
        reached once and led nowhere is never tried again.
        """
        n, tokens, reach = len(word), self.tokens, self.reach
        path: list[int] = []
        ends = [0]
        reached = {0}
        tries = [min(n, reach.get(word[:3], 2))]  # the next end to try from each place on the path
        while ends[-1] < n:
            begin, end = ends[-1], tries[-1]
            while end > begin:
                token = tokens.get(word[begin:end] if end < n else word[begin:] + END)
                if (token is not None and end not in reached
                        and (not path or self._open(path[-1], token))):
                    break
                end -= 1
            tries[-1] = end - 1
            if end > begin:
                path.append(token)
                ends.append(end)
                reached.add(end)
                tries.append(min(n, end + reach.get(word[end:end + 3], 2)))
            else:
                path.pop()
                ends.pop()
                tries.pop()
        return path

    def decode(self, ids: bytes) -> str:
        """Labels of the arcs taken, joined by spaces; ids are 32-bit little-endian."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class TextEncoder:
    """Splits, normalises and encodes whole texts; remembers the words it has met."""

    class _Words(dict):
        def __init__(self, automaton: TokenAutomaton):
            super().__init__()
            self.automaton, self.letters = automaton, byte_letters()

        def __missing__(self, word: str) -> bytes:
            if len(self) >= KEPT_WORDS:
                self.clear()
            spelled = "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
            ids = array("I", self.automaton.encode_word(spelled)).tobytes()
            self[word] = ids
            return ids

    def __init__(self, automaton: TokenAutomaton):
        self.words = self._Words(automaton)
        self.latin, self.any = word_pattern(0xFF), word_pattern()
        self.special = automaton.special
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as 32-bit little-endian numbers; empty for a null text."""
        text = text or ""
        if self.marks and self.marks.search(text):
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special
                            else self._plain(p) for p in self.marks.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # Each letter is lower-cased by itself, so a sigma never takes its final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:
            text.encode("latin-1")
            words = self.latin.findall(text)
        except UnicodeEncodeError:
            words = self.any.findall(text)
        return b"".join(map(self.words.__getitem__, words))


_encoders: dict[int, TextEncoder] = {}


def with_tokens(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, 32-bit little-endian ids) and ``decoded`` to every row.

    ``vocabulary`` is the path of a tokenizer file, read once by the driver; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  A null or empty text has no ids
    and decodes to an empty text.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(TokenAutomaton.from_file(path))

    @F.pandas_udf("token_ids binary, decoded string")
    def tokens(text: pd.Series) -> pd.DataFrame:
        automaton = shared.value
        encoder = _encoders.get(id(automaton))
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[id(automaton)] = TextEncoder(automaton)
        ids = [encoder.encode(t) for t in text]
        return pd.DataFrame({"token_ids": ids, "decoded": [automaton.decode(i) for i in ids]})

    return (docs.withColumn("_tokens", tokens(F.col(text_col).cast("string")))
            .withColumns({"token_ids": F.col("_tokens.token_ids"),
                          "decoded": F.col("_tokens.decoded")}).drop("_tokens"))
