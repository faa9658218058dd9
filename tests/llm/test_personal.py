import hashlib
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealstats.llm.personal import (
    KINDS, _spans, _tags, _windows, find_personal_data, luhn, pattern_spans, rewritten, tagged_spans, train_tagger,
    with_rewritten,
)
from mealstats.llm.queries import personal_data
from mealstats.llm.tagger import Tagger
from tests.llm.rows import documents, odd_texts

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _plain(text):
    """The patterns as they read, without any shortcut."""
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


@given(st.text(st.sampled_from("a@.b- 0125+(é"), max_size=40))
def test_patterns_match_plain_search(text):
    assert pattern_spans(text) == _plain(text)


def _made_up(rng):
    """A text with invented personal data, and its spans."""
    text, spans = "", []
    for _ in range(rng.randrange(1, 5)):
        text += " ".join("".join(rng.choices("abcdehionrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(3, 14))) + " "
        kind = rng.choice((0, 3))
        value = f"{rng.choice('abc')}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com" if kind == 0 else (
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}")
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + " "
    return text, spans


def test_tagger_finds_held_out_spans():
    rng = random.Random(1)
    cases = [_made_up(rng) for _ in range(500)]
    windows, tags = [], []
    for text, spans in cases[:400]:
        starts, codes = _windows(text)
        padded = np.pad(_tags(len(text), spans), 64)
        windows.append(codes)
        tags.append(padded[64 + starts[:, None] + np.arange(64)])
    tagger = train_tagger(np.concatenate(windows), np.concatenate(tags))
    found = tagged_spans(tagger, [t for t, _ in cases[400:]])
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, cases[400:], strict=True))
    assert right >= 0.9 * sum(len(s) for _, s in cases[400:])
    assert right >= 0.9 * sum(map(len, found))


def test_gradients_match_differences():
    tagger = Tagger(3, hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 130, (6, 5)), rng.integers(0, 3, (6, 5))
    scores, states, (ahead, back) = tagger._scores(x, keep=True)
    _, d_scores, d_next = tagger._crf(scores, y)
    grads = {"next": d_next}
    d_states = d_scores @ tagger.weights["out"].T
    tagger._run_back("forward", x, ahead, d_states[:, :, :4], grads)
    tagger._run_back("backward", x[::-1], back, d_states[::-1, :, 4:], grads)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        loss = []
        for step in (1e-4, -2e-4):
            tagger.weights[name][at] += step
            loss.append(tagger._crf(tagger._scores(x)[0], y)[0])
        tagger.weights[name][at] += 1e-4
        assert abs((loss[0] - loss[1]) / 2e-4 - grad[at]) < 0.02 * abs(grad[at]) + 1e-4, name


def test_tags_describe_spans():
    spans = [(0, 1, 4), (3, 4, 6), (3, 6, 7)]
    assert _spans(_tags(9, spans)) == spans


def test_odd_rows(spark):
    """The addresses and numbers here are made up for the test."""
    texts = [*odd_texts(), (50, "😀 a@b.example 1.2.3.4 " + "1" * 30_000), (51, "x" * 5000 + " +49 30 1234567")]
    docs = documents(spark, texts).withColumns({"patterns": F.lit(1), "found": F.lit(2), "tagged": F.lit(3)})
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in texts:
        assert [(KINDS.index(s.kind), s.start, s.end) for s in rows[i].patterns] == pattern_spans(text or "")
    assert [tuple(s) for s in rows[50].patterns] == [("email", 2, 13), ("ip", 14, 21)]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_counts_and_digest_follow_the_patterns(spark, tmp_path):
    """The addresses and numbers here are made up for the test."""
    texts = [(1, "1.2.3.4 or a@b.example, c@d.example"), (2, "call +49 30 1234567"), (3, None),
             (4, "card 4111 1111 1111 1111")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data(spark, str(tmp_path)).collect()}
    for i, text in texts:
        spans = sorted(_plain(text or ""))
        assert tuple(rows[i][f"n_{k}"] for k in KINDS) == tuple(sum(s[0] == k for s in spans) for k in range(4))
        listed = ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(rows[i].spans.split(","))


def test_tagger_finds_forms_that_the_patterns_miss():
    """Trained on the patterns' own matches; held-out texts have them rewritten, or none at all."""
    rng = random.Random(6)
    cases = [_made_up(rng) for _ in range(500)]
    windows, tags = [], []
    for text, spans in cases[:400]:
        starts, codes = _windows(text)
        windows.append(codes)
        tags.append(np.pad(_tags(len(text), spans), 64)[64 + starts[:, None] + np.arange(64)])
    tagger = train_tagger(*with_rewritten(np.concatenate(windows), np.concatenate(tags), copies=2))
    texts, want, missed = [], [], 0
    for text, spans in cases[400:]:
        kind, start, end = spans[0]
        new = rewritten(kind, text[start:end], rng)
        texts.append(text[:start] + new + " and so on")
        want.append((kind, start, start + len(new)))
        missed += want[-1] not in pattern_spans(texts[-1])
    found = tagged_spans(tagger, texts)
    assert missed > 90 and sum(w in f for w, f in zip(want, found, strict=True)) >= 0.9 * len(want)
    clean = [f"{text[: spans[0][1]]} in 2024 we sold 15 of 300 pieces at 12.50" for text, spans in cases[400:]]
    assert sum(map(bool, tagged_spans(tagger, clean))) <= 5
