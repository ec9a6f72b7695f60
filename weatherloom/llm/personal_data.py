"""Personal data in text: strict patterns, and boosted trees over wider candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; what they
find is always taken.  Wider patterns then propose many overlapping spans: any long number, any
long code and spelled-out addresses.  Boosted trees judge each proposal by its format and by the
characters around it, and a threshold per kind, calibrated on held-back proposals, selects spans.

There are no hand-made labels.  The trees learn from the words in front of a proposal: is a number
like this introduced as a phone, card or account, or as an order or a date?  Is a code introduced as
a key?  Only numbers that no strict pattern finds count, since only those can be added, and numbers
without such a hint teach nothing.  Everything runs as Spark expressions within each row, so no text
is ever shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.trees import BoostedTrees

# Possessive forms of the strict patterns: the same matches without backtracking.  A match can only
# begin where a run of its characters begins or where the match before it ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "number": r"(?:\G|(?<![0-9]))[(]?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+",
    "code": r"(?:\G|(?<![0-9A-Za-z_+/=-]))[0-9A-Za-z_+/=-]{20,}+",
    "spelled": r"(?i)\b[a-z0-9._-]++ ?[(\[]at[)\]] ?[a-z0-9-]++ ?[(\[]dot[)\]] ?[a-z]{2,8}\b",
}
KINDS = [*STRICT, *WIDE]
# What a text must hold for a pattern to match at all; most texts are done after this quick look.
NEEDED = {"email": "@", "spelled": r"[(\[][Aa][Tt][)\]]", "code": "[0-9A-Za-z_+/=-]{20}"}
KEY_WORDS = r"(?i)(token|secret|password|passwd|api.?key|key|auth|credential)\W{1,4}$"
# What introduces a number that belongs to a person, and one that does not.
_LINK = r"(?:[\s.:#(-]|\b(?:no|nr|num|number|is|us|me|at|on|code)\b)*$"
PERSON_WORDS = (r"(?i)\b(?:tel|telephone|phone|mobile|cell|fax|call|dial|sms|whatsapp|card|visa|mastercard|"
                r"amex|account|acct|iban|ssn|social security|passport)\b" + _LINK)
OTHER_WORDS = (r"(?i)\b(?:isbn|issn|doi|order|invoice|receipt|version|build|serial|model|part|sku|item|"
               r"tracking|patent|ticket|ref|reference|id|pages?|years?|date|total|sum|population|timestamp|"
               r"equals|about)\b" + _LINK + r"|[$\u20ac\u00a3=<>*/^]\s?$")
OTHER_FORMS = r"^(?:[0-9]{1,3}\.[0-9]{6,}|(?:19|20)[0-9]{2}([-. ])[01]?[0-9]\1[0-3]?[0-9]\b.*)$"  # decimals, dates
CONTEXT = 24
FEATURES = ["size", "digits", "letters", "marks", "upper", "brackets", "quoted", "at_end",
            "assigned", "plus", "dots", "is_code"]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as an array of (start, end, kind, value, before), in code points.

    The text between matches comes from splitting at the same pattern, so positions add up.
    """
    gaps, hits = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    span = "struct<start:int,end:int,kind:int,value:string,before:string>"
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{span}>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        found = F.struct(begin.alias("start"), end.alias("end"),
                         F.lit(KINDS.index(kind)).alias("kind"), pair["hit"].alias("value"),
                         F.right(pair["gap"], F.lit(CONTEXT)).alias("before")).cast(span)
        out = F.concat(F.coalesce(state["out"], F.array().cast(f"array<{span}>")), F.array(found))
        return F.struct(end.alias("at"), out.alias("out"))

    pairs = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    found = F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), start, step)["out"]
    possible = text.rlike(NEEDED.get(kind, "[0-9]"))
    return F.when(possible, F.when(F.size(hits) > 0, found)).otherwise(None)


def _valid(span: Column) -> Column:
    """The checks that strict matches must pass."""
    value, kind = span["value"], span["kind"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
    return (F.when(kind == 0, True)
            .when(kind == 1, value.rlike(octets))
            .when(kind == 2, F.length(digits).between(14, 19)
                  & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(10, 15)))


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``strict`` (valid strict matches) and ``wide`` (all proposals) as arrays of spans.

    A null text has none of either.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def all_of(patterns: dict[str, str]) -> Column:
        found = F.array(*[_matches(F.col("_text"), k, p) for k, p in patterns.items()])
        return F.flatten(F.filter(found, lambda spans: spans.isNotNull()))

    return (docs.withColumn("_text", text)
            .withColumns({"strict": F.filter(all_of(STRICT), _valid), "wide": all_of(WIDE)})
            .drop("_text"))


def features(span: Column) -> list[Column]:
    """Format and context of a proposed span, in the order of FEATURES."""
    value, before = span["value"], span["before"]

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(value, others, "")).cast("double")

    def flag(test: Column) -> Column:
        return test.cast("double")

    return [F.length(value).cast("double"), count("[^0-9]"), count("[^A-Za-z]"),
            count("[0-9A-Za-z]"), count("[^A-Z]"), count("[^()]"),
            flag(before.rlike("[\"'`]$")), flag(before.rlike(r"(^|\s)$")),
            flag(before.rlike(r"[=:]\s?[\"']?$")), flag(before.rlike(r"\+$|\+[0-9 ]{1,4}$")), count("[^.]"),
            flag(span["kind"] == KINDS.index("code"))]


def _inside(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def train(docs: DataFrame, text_col: str = "text", precision: float = 0.9) -> SpanModel:
    """Fit the trees and calibrate a threshold for each wide kind on the proposals of all documents.

    The threshold of a kind is the lowest score from which on at least a share ``precision`` of the
    held-back proposals was right, counting those with a hint in front of them that no strict match
    touches.  A kind without such a score is never added.
    """
    # Unlike explode, explode_outer needs no filter in front that would look for the spans twice.
    spans = with_candidates(docs.select(F.col(text_col).alias("text"))).select(
        "strict", F.explode_outer("wide").alias("span"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.kind") + 1)
    before = F.col("span.before")
    number = (F.when(_inside(F.col("span"), F.col("strict")), None)
              .when(F.col("span.value").rlike(OTHER_FORMS) | before.rlike(OTHER_WORDS), False)
              .when(before.rlike(PERSON_WORDS), True))
    right = F.when(kind == "number", number).otherwise(before.rlike(KEY_WORDS))
    rows = spans.select(
        kind.alias("kind"), right.cast("int").alias("label"),
        (F.pmod(F.xxhash64("span.value"), F.lit(4)) == 0).alias("held"),
        *[c.alias(n) for n, c in zip(FEATURES, features(F.col("span")))]).where(
        "kind <> 'spelled' and label is not null").checkpoint(eager=True)
    trees = BoostedTrees.fit(rows.where("not held"), FEATURES, "label")
    scored = (rows.where("held").withColumn("score", F.round(trees.column(
        [F.col(n) for n in FEATURES]), 2)).groupBy("kind", "score")
        .agg(F.sum("label").alias("good"), F.count("*").alias("all")).collect())  # 101 per kind
    thresholds = {"spelled": 0.0}  # its pattern leaves nothing to judge
    for name in ("number", "code"):
        good = total = 0
        for r in sorted((r for r in scored if r["kind"] == name), key=lambda r: -r["score"]):
            good, total = good + r["good"], total + r["all"]
            if good >= precision * total:
                thresholds[name] = r["score"] - 0.005
    return SpanModel(trees, thresholds)


def with_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``strict`` and ``spans``: arrays of (start, end, kind, value, before).

    ``spans`` holds the strict matches and the selected proposals that touch none of them, sorted by
    start and then by kind.  ``kind`` is a place in KINDS, positions are code points, ends exclusive.
    """
    found = with_candidates(docs, text_col)

    def chosen(span: Column) -> Column:
        limit = F.coalesce(*[F.when(span["kind"] == KINDS.index(k), F.lit(float(v)))
                             for k, v in model.thresholds.items()], F.lit(2.0))
        good = (span["kind"] == KINDS.index("spelled")) | (
            model.trees.column(features(span)) >= limit)
        return ~_inside(span, F.col("strict")) & good

    added = F.filter("wide", chosen)
    order = F.transform(F.concat("strict", added), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"]
        .alias("value"), s["before"].alias("before")))
    return found.withColumn("spans", F.array_sort(order)).drop("wide")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in order of start and kind."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"),
        s["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets.

    Where spans overlap, the part that an earlier one has covered is not replaced again.  Null texts
    stay null; other columns are untouched.
    """
    names = F.array(*map(F.lit, KINDS))
    text = F.col("_given")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.concat(F.lit("<"), F.element_at(names, s["kind"] + 1), F.lit(">"))
        new = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(new, F.concat(
            state["out"], gap, mark)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    # The other columns travel in a struct, so none can clash with those added on the way.
    marked = with_personal_data(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias(
        "_given")), model, "_given")
    clean = F.aggregate("spans", start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    redacted = F.when(F.size("spans") > 0, clean).otherwise(text)
    return marked.select(*[redacted.alias(c) if c == text_col else F.col("_row")[c].alias(c)
                           for c in docs.columns])
