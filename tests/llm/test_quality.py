import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealstats.llm.quality import COUNTS, count_text, judge_quality, learn_rules, rules_from_labels
from tests.llm.rows import documents, odd_texts


def _brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@given(st.text(st.sampled_from("ab é#|\n\t\x0b\x85\xa0")))
def test_counts_match_brute_force(text):
    assert count_text(text)[:5] == _brute_force(text)


def test_counts_of_odd_texts(spark):
    rows = judge_quality(documents(spark, odd_texts()).withColumn("counts", F.lit(1)), []).collect()
    assert sorted(tuple(r.counts)[:5] for r in rows) == sorted(_brute_force(t) for _, t in odd_texts())
    assert all(r.kept for r in rows)
    assert judge_quality(documents(spark, []), []).count() == 0


def test_rules_find_bad_rows_and_spare_good_ones():
    rng = np.random.default_rng(3)
    x = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (x["a"] > 0.9) | ((x["b"] < 0.2) & (x["a"] > 0.5))
    rules = learn_rules(x, bad)
    found = np.zeros(3000, bool)
    for rule in rules:
        found |= np.logical_and.reduce([c.holds(x) for c in rule])
    assert (found & bad).sum() > 0.95 * bad.sum()
    assert (found & ~bad).sum() < 0.02 * bad.sum()
    assert learn_rules(x, np.zeros(3000, bool)) == []


def test_held_out_accuracy(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = read("labels").withColumn("held_out", F.xxhash64("doc_id") % 3 == 0)
    rules = rules_from_labels(read("documents"), labels.where("NOT held_out"))
    judged = judge_quality(read("documents").join(labels.where("held_out"), "doc_id"), rules)
    n = Counter((r.quality, r.kept) for r in judged.select("row.quality", "kept").collect())
    assert n[0, False] >= 0.9 * (n[0, False] + n[0, True])
    assert n[1, True] >= 0.99 * (n[1, False] + n[1, True])


def test_counts_have_names():
    assert len(count_text("x")) == len(COUNTS)
