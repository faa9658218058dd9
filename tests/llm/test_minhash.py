import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealstats.llm import minhash
from mealstats.llm.minhash import (
    connected, dart_signatures, near_duplicate_classes, rows_that_may_match, shingle_weights,
    weighted_jaccard, weighted_shingles, without_near_duplicates,
)
from tests.llm.rows import documents, odd_texts


def _texts():
    """Families of edited copies, and texts of their own."""
    rng, texts = random.Random(5), []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(words))
        texts.append(" ".join(base[: len(base) // 2]))
    texts += [" ".join(f"u{rng.randrange(10**6)}" for _ in range(60)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def _brute_force(texts):
    root = {i: i for i, _ in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    weights = [(i, shingle_weights(t.split())) for i, t in texts]
    for i, a in weights:
        for j, b in weights[:i]:
            if weighted_jaccard(a, b) >= 0.8:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in texts}


def test_classes_match_brute_force(spark):
    texts = _texts()
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == _brute_force(texts)


def test_copies_are_joined_by_their_original(spark):
    """Every copy is edited in a place of its own: like the original, but unlike the other copies."""
    rng = random.Random(11)
    original = [f"w{rng.randrange(10**6)}" for _ in range(205)]
    texts = []
    for i in range(300):
        words = list(original)
        for at in rng.sample(range(5, 200, 6), 4) if i != 150 else []:
            words[at] = f"edit{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    weights = [shingle_weights(t.split()) for _, t in texts]
    assert min(weighted_jaccard(w, weights[150]) for w in weights) >= 0.8
    assert sum(weighted_jaccard(w, weights[0]) >= 0.8 for w in weights) < 30
    assert set(_brute_force(texts).values()) == {0}
    for block_words in (minhash.BLOCK_WORDS, 10_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(minhash, "BLOCK_WORDS", block_words)
            got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
        assert got == dict.fromkeys(range(300), 0)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 60, 500)
    b = np.where(rng.random(500) < 0.03, rng.integers(100, 200, 500), a)
    doc, units = weighted_shingles(np.concatenate([a, b]), np.array([500, 1000]))
    x, y = dart_signatures(doc, units, 2, 4000)
    true = weighted_jaccard(shingle_weights(a.tolist()), shingle_weights(b.tolist()))
    assert abs((x == y).mean() - true) < 0.03


def test_chains_are_one_class(spark):
    links = [(i + 1, i) for i in range(60)] + [(100, 200), (200, 300), (100, 300)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {200: 100, 300: 100}


def test_few_rows_without_a_partner_are_shuffled(spark):
    rows = spark.range(100_000).select("id", F.md5(F.col("id").cast("string")).alias("text_key"))
    keys = rows.where("id % 100 = 7")
    passed = {r.id for r in rows_that_may_match(rows, keys, ["id", "text_key"]).collect()}
    assert passed >= set(range(7, 100_000, 100))
    assert len(passed) < 1_100
    assert rows_that_may_match(rows, keys.limit(0), ["id"]).count() == 0


def test_odd_rows(spark):
    docs = documents(spark, [*odd_texts(), (20, ""), (21, None), (22, "One, two - THREE")])
    docs = docs.withColumns({"class_id": F.lit("x"), "text_key": F.lit(1), "words": F.lit(2)})
    rows = near_duplicate_classes(docs).collect()
    assert len(rows) == docs.count()
    classes = {r.doc_id: r.class_id for r in rows}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 4, None: None, 5: 5, 6: 6, 7: 7, 20: 2, 21: 21, 22: 4}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "21", "3", "4", "5", "6", "7", "None"]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_unlike_texts_under_one_id_stay_apart(spark):
    """Ids that several texts share: every text keeps its own class and its own copies."""
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4)]
    near = [t + " one more" for t in texts]
    rows = [(1, texts[0]), (1, texts[1]), (2, near[0]), (3, near[1]), (3, texts[2]), (4, near[2]), (4, texts[3]), (1, texts[0])]
    docs = documents(spark, rows)
    found = {}
    for r in near_duplicate_classes(docs).collect():
        found.setdefault((r.class_id, r.class_text), []).append(r.doc_id)
    assert sorted(map(sorted, found.values())) == [[1, 1, 2], [1, 3], [3, 4], [4]]
    kept = sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect())
    assert kept == sorted([(1, texts[0]), (1, texts[1]), (3, texts[2]), (4, texts[3])])
