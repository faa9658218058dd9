"""Quality rules learned from labelled documents and applied as plain Spark expressions.

Each document gets a handful of counts. From labelled documents, sequential covering learns an
ordered list of threshold conjunctions that find bad ones: a rule grows condition by condition on
one part of the labels, is pruned on the other, and what it covers is set aside before the next
rule. The list becomes one `CASE WHEN` over the counts, so applying it needs no model at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
    "n_marks",
)
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
UPPER = bytes(range(65, 91))
# The share of each count that rules compare with thresholds: (name, count, count it is divided by).
SHARES = (
    ("word_length", "word_chars", "n_words"),
    ("symbol_share", "n_symbols", "word_chars"),
    ("dup_line_share", "n_dup_lines", "n_lines"),
    ("repeat_share", "n_repeat_words", "n_words"),
    ("upper_share", "n_upper", "word_chars"),
    ("mark_share", "n_marks", "word_chars"),
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice in `words`."""
    n = len(words) - 2
    if n < 2 or len(set(zip(words, words[1:], words[2:], strict=False))) == n:
        return 0
    ids: dict[bytes, int] = {}
    w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), np.int64, len(words))
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, window, times = np.unique(
        pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True
    )
    twice = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + n] |= twice
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of COUNTS for one whole text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at space and \t to \r only
    spaces = len(raw) - sum(map(len, words))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    count_of = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words), len(text) - spaces, count_of(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), count_of(UPPER), count_of(MARKS),
    )


@F.arrow_udf(COUNTS_TYPE)
def text_counts(texts: pa.Array) -> pa.Array:
    """The counts of every text as one struct column."""
    rows = np.array([count_text(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], COUNTS)


@dataclass(frozen=True)
class Condition:
    """`feature >= threshold`, or `feature <= threshold` when `above` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        x = features[self.feature]
        return x >= self.threshold if self.above else x <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for c in rule:
        among = among & c.holds(x)
    return among


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, steps: int) -> Rule:
    """Add the condition with the highest information gain until the rule covers no good row."""
    rule: Rule = ()
    while (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            for t in np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, steps))):
                for above in (True, False):
                    c = Condition(name, above, float(t))
                    held = rows & c.holds(x)
                    q, m = (held & bad).sum(), (held & ~bad).sum()
                    g = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0
                    if g > gain:
                        best, gain = c, g
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(x)
    return rule


def learn_rules(
    x: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 3,
    steps: int = 33,
) -> list[Rule]:
    """Rules for bad rows, in the order found.

    A rule is kept if at least `min_precision` of all remaining rows that it covers are bad and
    it covers `min_covered` of them. No labels, or labels of one kind only, give no rules.
    """
    rules: list[Rule] = []
    left, grow = np.ones(len(bad), bool), np.random.default_rng(0).random(len(bad)) < 2 / 3
    while (left & grow & bad).any():
        rule = _grow(x, bad, left & grow, steps)

        def worth(r: Rule, held_out: np.ndarray) -> float:
            held = _covers(r, x, held_out)
            p, n = (held & bad).sum(), (held & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1], left & ~grow) >= worth(rule, left & ~grow):
            rule = rule[:-1]
        held = _covers(rule, x, left)
        found = (held & bad).sum()
        if not rule or found < min_covered or found < min_precision * held.sum():
            break
        rules.append(rule)
        left &= ~held
    return rules


def _features(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {"n_words": counts["n_words"].astype(float)} | {
        name: counts[a] / np.maximum(counts[b], 1) for name, a, b in SHARES
    }


def rules_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labels: int = 20_000,
) -> list[Rule]:
    """Learn rules for documents labelled 0 in `labels`.

    At most `max_labels` labelled documents, chosen by a hash of their id, are used: their ids are
    sent to every task and their counts come to the driver. Rows with a null id or label are
    not used.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("bad"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labels)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "bad", text_counts("text").alias("counts"))
        .select("id", "bad", "counts.*")
        .orderBy("id")
        .limit(max_labels)
        .toPandas()
    )
    counts = {c: rows[c].to_numpy(np.int64) for c in COUNTS}
    return learn_rules(_features(counts), rows["bad"].to_numpy(bool))


def keeps(rules: list[Rule], counts: str) -> Column:
    """True where no rule finds the document bad: the rules as one ordered CASE WHEN.

    `counts` names the column that `text_counts` made.
    """
    parts = {name: (a, b) for name, a, b in SHARES}

    def value(feature: str) -> Column:
        if feature not in parts:
            return F.col(f"{counts}.{feature}").cast("double")
        a, b = parts[feature]
        return F.col(f"{counts}.{a}") / F.greatest(F.col(f"{counts}.{b}"), F.lit(1))

    verdict = None
    for rule in rules:
        held = F.lit(True)
        for c in rule:
            v = value(c.feature)
            held &= v >= c.threshold if c.above else v <= c.threshold
        verdict = F.when(held, False) if verdict is None else verdict.when(held, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge_quality(
    docs: DataFrame, rules: list[Rule], text_col: str = "text"
) -> DataFrame:
    """Every row of `docs` as struct `row`, with its `counts` and the rules' verdict `kept`.

    Null and empty texts have counts of 0 and are judged like any other; repeated rows each get
    the same verdict; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"))
    counted = rows.withColumn("counts", text_counts(F.col("row")[text_col]))
    return counted.withColumn("kept", keeps(rules, "counts"))
