import random

from pyspark.sql import functions as F

from mealstats.llm import benchmarks
from mealstats.llm.benchmarks import benchmark_matches, without_benchmark_items
from mealstats.llm.minhash import shingle_weights, weighted_jaccard
from tests.llm.rows import documents, odd_texts

ITEMS = "item_id bigint, text string"


def _case():
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, words(rng.randrange(8, 60))) for i in range(25)]
    texts = []
    for i in range(80):
        text = words(rng.randrange(5, 200))
        if i % 2:
            item = list(rng.choice(items)[1])
            if i % 4 == 1:
                item[rng.randrange(len(item))] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = item
        texts.append((i, text))
    return texts, items


def _brute_force(texts, items):
    found = set()
    for i, words in texts:
        for j, item in items:
            target = shingle_weights(item)
            if any(weighted_jaccard(shingle_weights(words[s : s + len(item)]), target) >= 0.8
                   for s in range(len(words) - 4)):
                found.add((i, j))
    return found


def test_matches_equal_brute_force(spark, monkeypatch):
    texts, items = _case()
    docs = documents(spark, [(i, " ".join(w)) for i, w in texts])
    bench = spark.createDataFrame([(i, ", ".join(w).upper()) for i, w in items], ITEMS)
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()}
    want = _brute_force(texts, items)
    assert len(want) > 20 and got == want
    monkeypatch.setattr(benchmarks, "WORDS_PER_PASS", 500)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == want


def test_items_with_another_ending_are_found(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [(i, words(40 if i % 2 else 55)) for i in range(80)]
    # Four or five new words at the end, or none: a similarity of 0.8 or a little more.
    texts = [(i, words(20) + item[: -(4 if i % 2 else 5)] + words(30 if i % 4 < 2 else 0)) for i, item in items]
    want = _brute_force(texts, items)
    assert want == {(i, i) for i in range(80)}
    docs = documents(spark, [(i, " ".join(w)) for i, w in texts])
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == want


def test_odd_rows(spark):
    bench = spark.createDataFrame([(1, "no id here"), (2, None), (3, ""), (4, "word " * 12), (None, "a b c d e f g")], ITEMS)
    docs = documents(spark, [*odd_texts(), (40, "x A B-C d e f g y")]).withColumns({"words": F.lit(1), "start": F.lit(2)})
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == {(5, 4), (40, None)}
    kept = without_benchmark_items(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert without_benchmark_items(docs, bench.limit(0)).count() == docs.count()


def test_common_phrase_makes_no_windows_of_its_own(spark, monkeypatch):
    """A phrase that all items and documents share pairs none of them."""
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase = "answer the following question in one short sentence please".split()
    items = [(i, phrase + words(40)) for i in range(60)] + [(60, phrase + words(40))] * 2
    texts = [(i, words(30) + phrase + words(30)) for i in range(100)] + [(100 + i, words(9) + item) for i, item in items[:20]]
    written = {}

    def counted(df, purpose, keep=benchmarks.saved):
        table = keep(df, purpose)
        written[purpose] = table.count()
        return table

    monkeypatch.setattr(benchmarks, "saved", counted)
    docs = documents(spark, [(i, " ".join(w)) for i, w in texts])
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == {(100 + i, i) for i in range(20)}
    assert written["pairs"] == 20 and written["windows"] < len(texts)
