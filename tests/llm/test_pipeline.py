"""The stages from raw documents to token ids, each on small tables of its own."""

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


def test_rejected_documents_go_and_clean_ones_stay(spark, scratch, words):
    good = [(k, words(60)) for k in range(150)]
    bad = [(1000 + k, "$$ buy ## now || " * (5 + k % 7)) for k in range(150)]
    docs = table(spark, good + bad)
    labels = [(k, int(k < 1000), 0) for k, _ in good[:100] + bad[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _ in good}


def test_one_of_each_group_stays_and_shared_ids_lose_nothing(spark, scratch, words):
    a, b, c = words(80), words(80), words(80)
    docs = table(spark, [(5, a), (3, a), (9, a.upper()), (7, b), (7, c), (7, c), (None, b),
                         (None, words(80)), (None, words(80))])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(r for r in rows if r[0] is not None) == sorted([(3, a), (7, b), (7, c)])
    assert len(rows) == 5


def test_leaks_go_and_personal_data_is_replaced(spark, scratch, words):
    item = "If Anna buys 12 apples for 3 dollars, how many apples does Anna get for 9 dollars today?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    clean = words(40)
    docs = table(spark, [(1, f"{words(9)} {item}"), (2, clean), (3, None), (4, "mail a@b.example now")])
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    told = {r["doc_id"]: (r["text"], r["n_chars"]) for r in
            corpus_pipeline.redact_personal_data(spark, kept, scratch).collect()}
    assert told == {2: (clean, len(clean)), 3: (None, None), 4: ("mail <email> now", 16)}


def test_token_ids_are_those_of_the_vocabulary(spark, scratch, words):
    docs = table(spark, [(1, words(20)), (2, ""), (3, None)])
    rows = {r["doc_id"]: r for r in corpus_pipeline.encode(spark, docs, scratch).collect()}
    assert rows[1]["n_tokens"] == len(np.frombuffer(rows[1]["token_ids"], "<u4")) > 20
    assert rows[2]["n_tokens"] == rows[3]["n_tokens"] == 0
