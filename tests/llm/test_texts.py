"""Operators on document texts against plain versions of the same rules, on small made-up rows."""

import math
import os
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weatherloom.llm import (
    bpe_automaton,
    byte_ppm,
    jobs,
    line_rules,
    passages,
    personal_data,
    quality_model,
    simhash,
    templates,
)

SCHEMA = "doc_id long, text string, score string, part string"


def sentence(rng, n):
    return " ".join(rng.choice("the of river stone walks under every bright lamp and then it "
                               "turns slowly home again with seven quiet birds".split())
                    for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, junk, ties and odd rows."""
    rng = random.Random(3)
    rows = [(i, "\n".join(sentence(rng, 12) for _ in range(rng.randint(3, 12)))) for i in range(40)]
    rows += [(50 + i, rows[i][1]) for i in range(3)]
    rows += [(60 + i, rows[i][1].replace("river", "canal", 1)) for i in range(3)]
    rows += [(70, None), (71, ""), (72, " \n"), (73, "a"), (None, "no id"), (None, rows[0][1]),
             (74, "é" * 300), (75, "x" * 3000), (0, rows[0][1]), (76, "Menu | Home | About | Help")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in texts], SCHEMA)


def test_line_rules_count_like_plain_code(docs, texts):
    got = Counter(tuple(r)[:6] for r in line_rules.clean_by_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    want = Counter()
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) for j in range(8)
                   if windows[tuple(words[k:k + 8])] > 1}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\f")]
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want


def test_line_rules_reject_menus_and_keep_prose(spark):
    prose = "The river turns slowly home again under every bright lamp.\n" + (
        "Seven quiet birds walk over the stone and wait for the morning light to come back.")
    rows = [(1, prose), (2, "Home | News | About | Help | Login | Contact us\n" * 4)]
    kept = {r["doc_id"]: r["kept"] for r in line_rules.clean_by_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30) if i % 3 else sentence(rng, 30).replace(" ", "### "), i % 3 > 0)
            for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 160] + [(None, 1)],
                                   "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in quality_model.with_score(
        docs, quality_model.train(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == y for i, _, y in rows if i >= 160)


def test_quality_model_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_model.with_score(docs.drop("score"), quality_model.train(docs, none)).collect()
    assert {0 <= r["score"] <= 1 for r in scores} == {True}


def test_simhash_groups_match_all_pairs(docs, texts):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    marks = [(i, simhash.fingerprint(t)) for i, t in texts]
    group = {f: f for _, f in marks}
    for _ in marks:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {}
    for i, f in marks:
        if i is not None:
            lowest[group[f]] = min(i, lowest.get(group[f], i))
    assert Counter(map(tuple, got)) == Counter((i, f"{f:016x}", lowest.get(group[f]))
                                               for i, f in marks)


def test_gray_index_finds_every_cluster():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(
        np.uint64)) for _ in range(40)]))
    found, comp = simhash.GrayIndex(codes).links(4)
    near = np.bitwise_count(found[:, None] ^ found[None]) <= 4
    assert (comp[:, None] == comp[None])[near].all()
    assert len(set(comp.tolist())) == 30


def test_tokens_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["It's 42 <|endoftext|> DON'T!", "aaaaaaa aaa", "ÀÉ ΣΑΣ\x85x", "thththe inginging"]
    extra = docs.sparkSession.createDataFrame([(900 + k, t) for k, t in enumerate(odd)],
                                              "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(extra)
    for r in bpe_automaton.with_tokens(rows, path).collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("split_above", [passages.SPLIT_ABOVE, 4, 0])
def test_passages_match_plain_code(docs, texts, split_above):
    got = Counter((r["doc_id"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in
                  passages.without_repeats(docs, part=F.col("doc_id") % 3,
                                           split_above=split_above).collect())
    first = {}
    for i, text in texts:
        raw = (text or "").encode()
        for k in range(len(raw) - 49 if i is not None else 0):
            first[raw[k:k + 50]] = min(i, first.get(raw[k:k + 50], i))
    want = Counter()
    for i, text in texts:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 49 if i is not None else 0):
            if first[raw[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i, sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)] += 1
    assert got == want


def test_passages_write_the_texts_to_disk_once(docs):
    found = passages.without_repeats(docs, part=F.col("doc_id") % 3)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_edges_of_a_common_passage_do_not_meet_in_one_place(spark):
    rng = random.Random(8)
    common = sentence(rng, 30)
    rows = [(0, i, True, f"{rng.random()} {common} {rng.random()}") for i in range(400)]
    packed = passages._compressed(spark.createDataFrame(
        rows, "part long, id long, named boolean, text string"))
    keys = passages._shared_keys(spark.createDataFrame(
        rows, "part long, id long, named boolean, text string"), 100)
    forms = Counter()
    for r in passages._segments(packed, keys).collect():
        forms.update(pickle.loads(zstandard.ZstdDecompressor().decompress(r["rows"]))[0])
    assert max(forms.values()) <= 100


def _pair_counts(seen, n):
    return np.bincount(seen & 0xFFFF, n, 1 << 16).astype(int).reshape(256, 256)


def test_ppm_probabilities_add_up_to_one():
    seen, n = np.unique(np.concatenate([byte_ppm.byte_strings(t) for t in (
        b"abracadabra", b"abrakadabra abra")]), return_counts=True)
    for context in (b"dabra", b"zabra", b"zzabr", b"zzzza", b"zzzzz"):
        codes = (int.from_bytes(context) << 8) + np.arange(256)
        same = seen[seen >> 8 & 0xFFFF == int.from_bytes(context[-2:])]
        every = np.unique(np.r_[same, codes])
        counts = np.array([n[seen == c].sum() for c in every], float)
        p = 10 ** byte_ppm.log_probabilities(every, counts, _pair_counts(seen, n))
        assert abs(p[np.isin(every, codes)].sum() - 1) < 1e-9


def test_ppm_uses_the_fifth_byte_before():
    seen, n = np.unique(byte_ppm.byte_strings(b"xsame1 ysame2 " * 50), return_counts=True)
    same = seen >> 8 & 0xFFFF == int.from_bytes(b"me")
    p = byte_ppm.log_probabilities(seen[same], n[same].astype(float), _pair_counts(seen, n))
    assert (10 ** p > 0.9).all()


def _plain_ppm(text, counts):
    """Log probability of a text, byte by byte, from counts[context][byte] for contexts of 0 to 5 bytes."""
    padded, score = b"\xff" * 5 + text + b"\xff", 0.0
    for i in range(5, len(padded)):
        ruled_out = set()
        for k in range(5, -1, -1):
            open_ = {b: n for b, n in counts[padded[i - k:i]].items() if b not in ruled_out}
            if padded[i] in open_:
                score += math.log10(open_[padded[i]] / (sum(open_.values()) + len(open_)))
                break
            if open_:
                score += math.log10(len(open_) / (sum(open_.values()) + len(open_)))
            ruled_out |= open_.keys()
        else:
            score -= math.log10(256 - len(ruled_out))
    return score


def test_scores_equal_plain_models(spark, monkeypatch):
    monkeypatch.setattr(byte_ppm, "PARTS_PER_TASK", 2)  # several tasks a bucket
    texts = ["The cat sat on the mat.", "the CAT ate\tthe rat", "", None, "caf\u00e9 \U0001f600 cat", "zebra cat quiz",
             "the cat sat on the hat"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in byte_ppm.score_documents(
        rows, F.col("doc_id") % 7 == 5, part=F.col("doc_id") % 5).collect()}
    raw = [(t or "").lower().encode() for t in texts]
    counts, words = defaultdict(Counter), Counter()
    for i, text in enumerate(raw):
        if i % 7 != 5:
            words.update([*text.split(), None])
            padded = b"\xff" * 5 + text + b"\xff"
            for at in range(5, len(padded)):
                for k in range(6):
                    counts[padded[at - k:at]][padded[at]] += 1
    total = sum(words.values())
    for i, text in enumerate(raw):
        tokens = [*text.split(), None]
        base = sum(math.log10((words[t] + 0.5) / (total + 0.5 * (len(words) + 1))) for t in tokens)
        assert got[i]["score"] == pytest.approx(_plain_ppm(text, counts), rel=1e-5)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (
            len(tokens), sum(t in words for t in tokens), total)


def test_scores_of_odd_rows(docs, texts):
    got = byte_ppm.score_documents(docs, F.col("doc_id") % 5 == 1, part=F.lit(1)).collect()
    assert len(got) == len(texts)
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in got)
    assert all(r["n_known"] == r["n_tokens"] for r in got if not r["held_out"])


def test_personal_data_spans_and_redaction(spark):
    # Invented contact data, no real persons or cards.
    text = "Ask é.b@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111 at 10.0.0.300."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "10.0.0.30", "x")],
                                 "doc_id long, text string, spans string")
    model = personal_data.train(rows)
    found = {r["doc_id"]: r["found"] for r in personal_data.with_personal_data(
        rows.drop("spans"), model).select("doc_id", personal_data.listed(F.col("strict")).alias(
            "found")).collect()}
    assert found == {1: "email:5:24,phone:28:45,card:52:71", 2: "", 3: "", 4: "ip:0:9"}
    clash = rows.selectExpr("*", "1 wide", "'s' strict", "2 _text")
    redacted = personal_data.redact(clash, model)
    assert redacted.drop("text").exceptAll(clash.drop("text")).isEmpty()
    clean = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert clean[1] == "Ask é<email> or <phone>, card <card> at 10.0.0.300."
    assert clean[2] is None and clean[4] == "<ip>"


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Invented contact data, no real persons or cards.
    rows = [(1, "a@mail.example, b@mail.example, c@mail.example"), (2, "10.0.0.1 and +1 (555) 010-9999"),
            (3, "4111 1111 1111 1111, then d@mail.example"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.personal_data_spans(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 3, 0, 0, 0), (2, 0, 1, 0, 1), (3, 1, 0, 1, 0),
                                                   (4, 0, 0, 0, 0)]


def test_national_phone_numbers_are_learned_from_the_words_before(spark):
    # Invented phone and order numbers.
    rng = random.Random(4)

    def phone():
        return f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"

    rows = [(i, f"Please call {phone()} today." if i % 2 else
             f"We sent order {rng.randint(10**11, 10**12 - 1)} today.") for i in range(400)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    new = [(1, f"Ann waits near {phone()} for you."), (2, "It was 123456789012 in all.")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(
        spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert clean == {1: "Ann waits near <number> for you.", 2: new[1][1]}


def test_rare_hints_in_many_documents_are_learned(spark):
    # Invented phone and order numbers among many texts without any.
    rows = [(f"Please call ({200 + 7 * i}) 555-{1000 + 37 * i} today." if i % 2 else
             f"We sent order {10**11 + 7919 * i} today.",) for i in range(80)]
    plain = spark.range(400_000).selectExpr("concat('Nothing to see in row ', id) as text")
    model = personal_data.train(plain.union(spark.createDataFrame(rows, "text string")))
    assert "number" in model.thresholds


def test_leaks_with_new_numbers_and_names(spark):
    item = "If Anna buys 12 apples for 3 dollars, how many apples does Anna get for 9 dollars today?"
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, "Well. If Peter buys 15 apples for 4 euros, how many apples does Peter get for 7 "
                "euros today? Yes."), (2, "Peter buys apples for euros."), (3, None), (4, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = {r["doc_id"]: r["changed_values"] for r in templates.leaked_items(docs, bench).collect()}
    assert set(leaks) == {1, 4} and leaks[1] > 0 and leaks[4] == 0
    assert {r[0] for r in templates.without_leaks(docs, bench).select("doc_id").collect()} == {2, 3}


def test_leaks_of_numbers_capitals_and_short_items(spark):
    items = ["What comes next: 2, 4, 8, 16, 32, 64?", "The Seven Quiet Birds Of The Northern River",
             "which bright lamp turns slowly home again", "Define osmosis briefly", "日本の首都はどこですか"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(i, f"So they asked. {t} Nobody knew.") for i, t in enumerate(items)]
    rows += [(10 + i, f"so they asked {t.upper()} and left") for i, t in enumerate(items)]
    rows += [(21, "the seven quiet birds of the northern river"), (24, "問題。日本の首都はどこですか。東京です。"),
             (30, "What comes next: 3, 9, 27?"), (31, "Define it briefly"), (32, "日本の川")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in templates.leaked_items(docs, bench).collect()}
    assert found == {(k + i, i) for k in (0, 10) for i in range(5)} | {(21, 1), (24, 4)}
