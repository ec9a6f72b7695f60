"""Line-first cleaning of documents with word and repetition statistics.

Every line is judged on its own: by its punctuation, by the marks of navigation bars and by
boilerplate phrases.  Failing lines are removed, and a document that loses too large a share of its
words this way is rejected.  Base checks on length and repetition run on the untouched text.
Everything is built from Spark's own functions and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 8

# Phrases of page furniture, searched without regard to case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "uses cookies", "enable javascript", "powered by", "sign up", "log in", "subscribe to",
    "click here", "read more", "share this", "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; a line fails when it goes beyond one of them."""

    max_symbol_share: float = 0.08  # of a line's characters: marks that prose hardly uses
    max_shout_share: float = 0.06  # of a line's characters: exclamation and question marks
    max_separators: int = 2  # separators of menus and breadcrumbs that stand alone
    unfinished_chars: int = 25  # lines of at most so many characters need a closing mark
    phrase_chars: int = 300  # boilerplate phrases count in lines of at most so many characters
    min_kept_share: float = 0.5  # of a document's words


def _count(text: Column, others: str) -> Column:
    """Characters left when every character of the class ``others`` is taken out."""
    return F.length(F.regexp_replace(text, others, ""))


def line_passes(line: Column, rules: LineRules) -> Column:
    """True where a line reads like prose.

    Conditions are ordered from cheap to dear, so most failing lines are decided early.  Longer
    lines may name a boilerplate phrase: there it is part of the prose.
    """
    chars = F.length(line)
    separators = F.size(F.split(line, r"(?<![^ ])[|>»•·/](?![^ ])")) - 1
    closed = F.substring(F.rtrim(line), -1, 1).isin(*".!?…:;,\"'”’»)")
    phrase = line.rlike("(?i)" + "|".join(BOILERPLATE))
    stutter = line.rlike(r"(?<![^ ])([^ ]++)(?: \1(?![^ ])){3}")
    return ((closed | (chars > rules.unfinished_chars))
            & (_count(line, r"[^#*$%&|<>=_~^{}\\]+") <= chars * rules.max_symbol_share)
            & (_count(line, r"[^!?]+") <= chars * rules.max_shout_share + 1)
            & (separators <= rules.max_separators)
            & ~((chars <= rules.phrase_chars) & phrase)
            & ~stutter)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of eight words that the text holds twice.

    Windows are compared by a 64-bit hash of their words.  Only texts with a repeated window go on
    to the sort that finds where the repeats lie.
    """
    w = WINDOW_WORDS
    docs = docs.withColumn("_windows", F.when(
        F.size("_words") >= w, F.transform("_words", lambda word: F.xxhash64(word))))
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        later = F.slice("_windows", step + 1, F.size("_words"))
        docs = docs.withColumn("_windows", F.zip_with(
            "_windows", later, lambda a, b: F.xxhash64(a, b)))
    docs = docs.withColumn("_windows", F.slice(
        "_windows", 1, F.greatest(F.size("_words") - (w - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def same(s: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", j)["h"] == s["h"], F.lit(False))

    docs = docs.withColumn("_starts", F.array_sort(F.transform(
        F.filter("_sorted", lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["i"])))

    def gain(p: Column, i: Column) -> Column:
        return F.least(F.lit(w), F.coalesce(F.get("_starts", i + 1) - p, F.lit(w)))

    total = F.aggregate(F.transform("_starts", gain), F.lit(0), lambda a, x: a + x)
    return (docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_starts"))


def clean_by_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: LineRules = LineRules()) -> DataFrame:
    """Clean each document line by line and say whether enough of it is left.

    Returns one row per row of ``docs``: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_kept_words``, ``base_failed``, ``kept`` and
    ``clean_text`` (the lines that passed).  A null text counts as empty: no words, rejected.  Other
    columns of ``docs`` are ignored, and repeated rows give repeated results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    d = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    d = d.withColumns({
        "_words": F.array_remove(F.split("_text", f"{SPACE}+"), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))})
    d = _repeated_words(d)
    d = d.withColumn("clean_text", F.array_join(
        F.filter("_lines", lambda s: line_passes(s, rules)), "\n"))
    d = d.select(
        F.col("_id").alias(id_col), F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size(F.array_remove(F.split("clean_text", f"{SPACE}+"), ""))
        .cast("long").alias("n_kept_words"), "clean_text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    enough = F.col("n_kept_words") >= rules.min_kept_share * F.col("n_words")
    return d.withColumns({"base_failed": failed, "kept": ~failed & enough})
