"""Judging URLs by lists of domains and paths held in Bloom filter cascades.

A rule such as `example.com/en/` covers its host, all subdomains and every path below. A URL's few
candidate rules are tested against the lists without a join. A single Bloom filter would let some
unlisted candidates through; here a second filter holds exactly those, found by testing every
candidate that the corpus contains, a third holds what the second gets wrong, and so on until
nothing is wrong. Over that corpus the answer is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.llm.storage import saved

# Chance of a false positive in every level but the first, as a power of 1/2.
LATER_HASHES = 2


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.regexp_extract(_after_scheme(url), r"^([^/?#]*)([^?#]*)", 2)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def candidate_rules(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The rules that would fit: for each shape (n, d) the last n labels of the host and d slashes.

    Each is null where the host or the path is shorter.
    """
    found = []
    for n, d in shapes:
        domain = F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n))
        folders = F.when(F.size(F.split(path, "/")) > d, F.substring_index(path, "/", d))
        found.append(F.concat(domain, folders, F.lit("/")))
    return found


class BloomCascade:
    """Exact membership of `listed` keys among the keys of a corpus.

    `keys` has columns `key` (each once) and `listed`. The filters take about 1.5 bits for each
    listed key and each doubling of unlisted to listed keys, plus a few bits a key; they are sent to
    every task, so the size of the list bounds them, not the size of the corpus.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._levels: list[tuple[DataFrame, int, int]] = []
        counts = {r.listed: r.n for r in keys.groupBy("listed").agg(F.count("*").alias("n")).collect()}
        n, others = counts.get(True, 0), counts.get(False, 0)
        hashes = max(1, math.ceil(math.log2(max(others, 1) / max(n, 1)))) if n else 1
        inside, outside = keys.where("listed"), keys.where("NOT listed")
        while n:
            level, bits = len(self._levels), 64 * math.ceil(n * hashes * 1.4427 / 64)
            at = F.explode(F.array(*(self._place(F.col("key"), level, i, bits) for i in range(hashes))))
            words = (
                inside.select(at.alias("at"))
                .select(F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, int(at % 64))").alias("bits"))
                .union(keys.sparkSession.range(bits // 64).select("id", F.lit(0).cast("long")))
                .groupBy("word").agg(F.bit_or("bits").alias("bits"))
                .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
                .select(F.transform("words", lambda w: w["bits"]).alias("words"))
            )
            self._levels.append((saved(words, "bloom_level"), bits, hashes))
            wrong = saved(outside.where(self._passes(F.col("key"), level)), "false_positives")
            inside, outside, n, hashes = wrong, inside, wrong.count(), LATER_HASHES

    @staticmethod
    def _place(key: Column, level: int, i: int, bits: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))

    def _passes(self, key: Column, level: int) -> Column:
        words, bits, hashes = self._levels[level]
        words, held = words.scalar(), F.lit(True)
        for i in range(hashes):
            at = self._place(key, level, i, bits)
            word = F.get(words, F.floor(at / 64).cast("int"))
            held &= F.call_function("shiftright", word, (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
        return held

    def holds(self, key: Column) -> Column:
        """Whether `key`, one of the corpus's keys, is listed: the first filter to refuse decides."""
        found = F.lit(len(self._levels) % 2 == 1)
        for level in reversed(range(len(self._levels))):
            found = F.when(self._passes(key, level), found).otherwise(F.lit(level % 2 == 1))
        return found


def judge_urls(
    pages: DataFrame, allow: list[str], block: list[str], url_col: str = "url"
) -> DataFrame:
    """`judge_by_rules` with short lists of rules to allow and to block."""
    rows = [*((r, "allow") for r in allow), *((r, "block") for r in block)]
    rules = SparkSession.active().createDataFrame(rows, "rule string, verdict string")
    return judge_by_rules(pages, rules, url_col)


def _checked_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """How many host labels and slashes the rules have, each combination once; ValueError for a bad rule."""
    rule = F.col("rule")
    other = F.coalesce(~F.col("verdict").isin("allow", "block"), F.lit(True))
    found = rules.groupBy("rule").agg((F.count("*") > 1).alias("twice"), F.max(other).alias("other")).select(
        F.size(F.split(F.substring_index(rule, "/", 1), r"\.")).alias("labels"),
        (F.size(F.split(rule, "/")) - 1).alias("slashes"),
        (rule.isNull() | (rule != F.btrim(rule)) | ~rule.endswith("/") | rule.startswith("/")).alias("malformed"),
        "other", "twice",
    ).distinct().collect()
    if any(r.malformed for r in found):
        raise ValueError("a rule is a host, a slash and folders that each end in a slash")
    if any(r.other for r in found):
        raise ValueError("a rule's verdict is `allow` or `block`")
    if any(r.twice for r in found):
        raise ValueError("a rule either allows or blocks")
    return sorted({(r.labels, r.slashes) for r in found}) or [(1, 1)]


def judge_by_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row of `pages` as struct `row`, with `host`, `path`, `rule` and `verdict`.

    `rules` has columns `rule`, written `host/` or `host/folder/`, and `verdict`, allow or block. It can be
    as long as a public block list: it stays distributed, and the filters hold only those of its rules that
    some page meets. The longest rule that fits decides, and a URL that none fits is allowed, with a null
    `rule`. A null URL, or one without `://`, has an empty host and path and is allowed. Repeated pages each
    get their verdict, repeated rules count once, and an empty table gives an empty result.
    """
    rules = saved(rules.select("rule", "verdict").distinct(), "url_rules")
    shapes = _checked_shapes(rules)
    url = F.col("row")[url_col]
    judged = pages.select(F.struct("*").alias("row")).select(
        "row", F.coalesce(host_of(url), F.lit("")).alias("host"), F.coalesce(path_of(url), F.lit("")).alias("path")
    )
    candidates = candidate_rules(F.col("host"), F.col("path"), shapes)
    keys = judged.select(F.explode(F.array(*candidates)).alias("key")).where("key IS NOT NULL")
    corpus = saved(keys.distinct(), "url_keys")

    def cascade(verdict: str) -> BloomCascade:
        listed = rules.where(F.col("verdict") == verdict).select("rule", F.lit(True), F.lit(False))
        keys = corpus.select("key", F.lit(False).alias("listed"), F.lit(True).alias("met")).union(listed)
        keys = keys.groupBy("key").agg(F.max("listed").alias("listed"), F.max("met").alias("met"))
        return BloomCascade(saved(keys.where("met").drop("met"), "url_keys"))

    def longest(rules: BloomCascade) -> Column:
        fits = [F.when(rules.holds(k), F.struct(F.length(k).alias("n"), k.alias("key"))) for k in candidates]
        return F.greatest(*fits, F.lit(None))

    judged = judged.select(
        "row", "host", "path", longest(cascade("allow")).alias("allow"), longest(cascade("block")).alias("block")
    )
    wins = F.col("block.n") > F.coalesce(F.col("allow.n"), F.lit(0))
    return judged.select(
        "row", "host", "path",
        F.when(wins, F.col("block.key")).otherwise(F.col("allow.key")).alias("rule"),
        F.when(wins, "block").otherwise("allow").alias("verdict"),
    )
