"""Finding benchmark items in training documents.

A window that is similar enough to an item lacks few of its five-word shingles, so it has at least one of
the item's rarest. Documents are first matched with items by these alone, which keeps phrases that many
items share from pairing everything with everything. In each pair, the places of all shared shingles say
which item-sized windows of the document to look at. Every such window is compared with the item by the
exact weighted Jaccard similarity of their shingles, so no match depends on an estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealstats.llm.storage import saved
from mealstats.llm.words import words_of

SHINGLE = 5
# Words of benchmark items that are searched for in one pass over the documents; their index, sent to
# every task, takes about 40 bytes a word.
WORDS_PER_PASS = 500_000


def _shingle_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE)))


def _shingle_starts(words: Column) -> Column:
    """One row for each shingle: its place. None for texts of fewer than SHINGLE words."""
    last = F.size(words) - SHINGLE
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def _shingles(words: Column) -> Column:
    """All shingles as an array of texts."""
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - SHINGLE + 1),
        lambda i: F.array_join(F.slice(words, i, F.lit(SHINGLE)), " "),
    )


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Add the weighted Jaccard similarity of the shingles of `words` and `item_words`."""
    none = F.array().cast("array<string>")
    for words, shingles in (("words", "a"), ("item_words", "b")):
        column = F.when(F.size(words) >= SHINGLE, _shingles(F.col(words))).otherwise(none)
        pairs = pairs.withColumn(shingles, column)
    times = lambda s, column: F.size(F.filter(column, lambda x: x == s))
    shared = F.aggregate(
        F.array_intersect("a", "b"), F.lit(0), lambda acc, s: acc + F.least(times(s, "a"), times(s, "b"))
    )
    return pairs.withColumn("shared", shared).withColumn(
        "similarity", F.col("shared") / (F.size("a") + F.size("b") - F.col("shared"))
    )


def _item_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """Every shingle of every item with its place, and whether it is one of those of which a match has one.

    At most a share of 1 - `min_similarity` of an item's shingles is missing from a match. One more than these,
    the shingles that the fewest items have, are `telling`.
    """
    places = items.select(
        "item", F.size("item_words").alias("length"), "item_words", _shingle_starts(F.col("item_words")).alias("at")
    ).select("item", "length", "at", _shingle_hash(F.col("item_words"), F.col("at")).alias("hash"))
    spread = places.groupBy("hash").agg(F.count_distinct("item").alias("in_items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("in_items", "hash", "at"))
    missing = (F.col("length") - SHINGLE + 1) * F.lit(1 - min_similarity)
    return places.join(spread, "hash").withColumn("telling", rank <= F.floor(missing + 1e-9) + 1).drop("in_items")


def _find(docs: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """Matches of `docs` (`id`, `words`) with `items` (`item`, `item_words`)."""
    words = F.col("words")
    # Both sides that are sent to every task are bounded by WORDS_PER_PASS.
    places = saved(_item_shingles(items, min_similarity), "item_shingles")

    def hashed(rows: DataFrame, *columns: str) -> DataFrame:
        placed = rows.select(*columns, _shingle_starts(words).alias("i"))
        return placed.select(*columns, "i", _shingle_hash(words, F.col("i")).alias("hash"))

    telling = F.broadcast(places.where("telling").select("item", "hash").distinct())
    pairs = saved(hashed(docs, "id", "words").join(telling, "hash").select("id", "words", "item").distinct(), "pairs")
    start = F.greatest(F.col("i") - F.col("at"), F.lit(0))
    windows = (
        hashed(pairs, "id", "words", "item").join(F.broadcast(places.drop("telling")), ["item", "hash"])
        .select("id", "item", start.alias("start"), F.slice(words, start + 1, F.col("length")).alias("words"))
        .distinct()
    )
    compared = saved(windows, "windows").join(F.broadcast(items), "item")
    # Written before it is filtered: a filter would be moved below and build shingles again and again.
    compared = with_similarity(compared).select("id", "item", "start", "similarity")
    return saved(compared, "compared_windows").where(F.col("similarity") >= min_similarity)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_similarity: float = 0.8,
) -> DataFrame:
    """One row for each document and benchmark item found in it: their ids, the `start` (in words)
    of the most similar window and its `similarity`.

    Items of fewer than five words are not searched for: they occur in text of any kind. Null and
    empty texts match nothing, a row that repeats an id adds no row of its own, documents with a null
    id are reported under null, and empty tables give an empty result.
    """
    docs = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words")
    )
    items = benchmark.select(
        F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("item_words")
    ).where(F.size("item_words") >= SHINGLE)
    items = saved(items, "items")
    # Items of the same words are searched for once.
    texts = saved(items.select("item_words").distinct().withColumn("item", F.monotonically_increasing_id()), "item_texts")
    total = texts.agg(F.sum(F.size("item_words"))).first()[0] or 0
    passes = max(1, math.ceil(total / WORDS_PER_PASS))
    found = None
    for i in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_words"), F.lit(passes)) == i)
        matches = _find(docs, part, min_similarity)
        found = matches if found is None else found.union(matches)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    named = texts.join(items, "item_words").select("item", "item_id")
    best_windows = found.groupBy("id", "item").agg(best.alias("best")).join(named, "item").dropDuplicates(["id", "item_id"])
    return best_windows.select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_col), "best.start", "best.similarity"
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The rows of `docs` in which no benchmark item was found.

    A document with a null id is kept only if no document with a null id has a match.
    """
    matches = benchmark_matches(docs, benchmark, id_col, **columns)
    leaks = saved(matches.select(F.col(id_col).alias("leak")).distinct(), "leaks")
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["leak"]), "left_anti")
