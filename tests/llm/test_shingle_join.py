"""Documents linked by shared shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from weatherloom.llm import runs, shingle_join

SCHEMA = "doc_id long, text string, set_id string, low int"


def plain(docs, words=4, percent=85):
    """Every two sets compared, then the smallest id reachable."""
    sets = []
    for _, text, *_ in docs:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
        w = [x for part in w for x in part.replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = {k: d[0] for k, d in enumerate(docs)}
    changed = True
    while changed:
        changed = False
        for a in range(len(docs)):
            for b in range(a):
                if sets[a] and sets[b] and label[a] != label[b] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((d[0], len(s), label[k]) for k, (d, s) in enumerate(zip(docs, sets)))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for size in (9, 30, 90, 400):
        base = rng.choices(vocabulary, k=size)
        for changes in (0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 5, 8):
            words = list(base)
            for _ in range(changes * max(1, size // 90)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(" ".join(base[: size * 9 // 10]))
    texts += [" ".join(passage + rng.choices(vocabulary, k=20)) for _ in range(12)]
    texts += ["", None, " \n", "one", "ONE", "one two three", "One  two\tthree", "a b c d", "É é a b",
              "é é a b"]
    made = [(k * 3, t, "x", 1) for k, t in enumerate(texts)]
    rng.shuffle(made)
    return made


def test_components_equal_all_pairs(spark, docs):
    found = shingle_join.similar_documents(spark.createDataFrame(docs, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == plain(docs)


def test_large_groups_cut_into_pieces_give_the_same(spark, docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "PIECE", 5)
    monkeypatch.setattr(shingle_join, "PIECE_SHINGLES", 300)
    monkeypatch.setattr(shingle_join, "SMALL", 2)
    monkeypatch.setattr(shingle_join, "FRAGMENT", 50)
    found = shingle_join.similar_documents(spark.createDataFrame(docs, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == plain(docs)


def test_repeated_and_null_ids_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(5, text, "", 1), (5, text, "", 1), (None, text + " x", "", 1), (None, "other", "", 1)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["n_shingles"], r["component_id"] or -1) for r in found) == [
        (1, -1), (37, 5), (37, 5), (38, 5)]
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_profile_never_hides_a_similar_pair():
    rng = np.random.default_rng(1)
    for size in (6, 100, 511, 513, 3000):
        base = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        less = np.sort(base[rng.permutation(len(base))[: -(-85 * len(base) // 100)]])
        import pandas as pd
        pair = shingle_join.Profiles(np.array([len(base), len(less)]), pd.Series(
            [shingle_join.profile(s).tobytes() for s in (base, less)]), 85)
        assert pair.close(np.array([0]), np.array([1]))[0]


def test_members_are_joined_through_chains():
    found = runs.joined_members(300, lambda a, b: np.abs(a[:, None] - b) == 2, block=7)
    assert set(found) == {0, 1} and (found == np.arange(300) % 2).all()
