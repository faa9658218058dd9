"""Hard negatives for contrastive training: vectors of another label that are nearly as close to an anchor
as its positives.

Vectors are searched by inner product in buckets of similar length. Within a piece of a bucket, every
coordinate has a sorted list. An anchor that needs a score of at least s can only meet vectors whose value
in a coordinate lies in a range that follows from s; the ranges of its largest coordinates are cut from the
sorted lists and intersected, and what remains is scored exactly. Where s is too low for narrow ranges,
the whole piece is scored. The least score worth finding comes from a small sample of all vectors, which
speeds up the search but has no influence on its result.

Anchors and pieces meet in blocks of bounded size, and every block reports its best few rows only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealstats.llm.batches import take_ranges
from mealstats.llm.storage import saved

# Vectors of one piece, anchors of one block, and anchors scored at a time.
PIECE_ROWS = 20_000
BLOCK_ANCHORS = 20_000
SCORED_TOGETHER = 128
# Vectors of the sample that tells the least score worth finding.
SAMPLE = 2_000
# Lengths in one bucket differ by a tenth at most.
BUCKET_RATIO = 1.1
# Coordinates of an anchor that are searched, the largest first.
FOCUS = 4
# Scores must fit into 63 bits, so longer vectors take no part.
LONGEST = 2.0**31


@dataclass
class Vectors:
    """Vectors of whole numbers, with a number for each row, an id and a label."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        """From the columns `row`, `id`, `label` and `values`; shorter vectors are filled up with zeros."""
        lists = table["values"].combine_chunks() if isinstance(table, pa.Table) else table["values"]
        counts = np.diff(lists.offsets.to_numpy())
        values = np.zeros((len(lists), width), np.int64)
        at = take_ranges(np.arange(len(lists)) * width, counts)
        values.reshape(-1)[at] = lists.flatten().to_numpy(zero_copy_only=False)
        return cls(*(table[c].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[c].to_numpy()
                     for c in ("row", "id", "label")), values)

    def __len__(self) -> int:
        return len(self.row)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.sqrt((self.values.astype(float) ** 2).sum(axis=1))

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def sorted_coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        """For every coordinate the order of the rows by its value, and the values in that order."""
        order = np.argsort(self.directions.T, axis=1)
        return order, np.take_along_axis(self.directions.T, order, axis=1)


def feasible_ranges(direction: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest value in each coordinate of any direction whose cosine is `least` or more.

    Two directions at an angle t to each other have angles to an axis that differ by t at most.
    """
    own, apart = np.arccos(np.clip(direction, -1, 1)), np.arccos(np.clip(least, -1, 1))
    slack = 1e-7
    return np.cos(np.minimum(np.pi, own + apart)) - slack, np.cos(np.maximum(0, own - apart)) + slack


def _scores(a: np.ndarray, b: np.ndarray, exact_as_float: bool) -> np.ndarray:
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if exact_as_float else a @ b.T


def candidates(piece: Vectors, anchors: Vectors, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs with a score of `least` (one for each anchor) or more: anchors, rows and scores."""
    longest = piece.lengths.max()
    as_float = longest * anchors.lengths.max() < 2**53
    # The cosine that every row needs which reaches the score.
    length = np.where(least > 0, longest, piece.lengths.min()) * anchors.lengths
    reachable = least <= longest * anchors.lengths * (1 + 1e-9) + 1
    cosine = np.where(length > 0, least / np.maximum(length, 1e-300), -1) - 1e-9
    focus = np.argsort(-np.abs(anchors.directions), axis=1)[:, :FOCUS]
    low, high = feasible_ranges(np.take_along_axis(anchors.directions, focus, axis=1), cosine[:, None])
    order, values = piece.sorted_coordinates
    starts, ends = np.empty(focus.shape, np.int64), np.empty(focus.shape, np.int64)
    for coordinate in np.unique(focus):
        which = focus == coordinate
        starts[which] = np.searchsorted(values[coordinate], low[which])
        ends[which] = np.searchsorted(values[coordinate], high[which], "right")
    narrowest = np.argmin(ends - starts, axis=1)
    found = np.take_along_axis(ends - starts, narrowest[:, None], axis=1)[:, 0]
    narrow = found * 4 < len(piece)
    for a in np.flatnonzero(narrow & reachable & (found > 0)):
        n = narrowest[a]
        rows = order[focus[a, n], starts[a, n] : ends[a, n]]
        near = piece.directions[rows[:, None], focus[a]]
        rows = rows[((near >= low[a]) & (near <= high[a])).all(axis=1)]
        scores = _scores(anchors.values[a : a + 1], piece.values[rows], as_float)[0]
        enough = scores >= least[a]
        yield np.full(enough.sum(), a), rows[enough], scores[enough]
    wide = np.flatnonzero(~narrow & reachable)
    for at in range(0, len(wide), SCORED_TOGETHER):
        some = wide[at : at + SCORED_TOGETHER]
        scores = _scores(anchors.values[some], piece.values, as_float)
        a, rows = np.nonzero(scores >= least[some, None])
        yield some[a], rows, scores[a, rows]


@dataclass
class Wanted:
    """What anchors look for: each entry the best `count` rows with a score between `low` and `high`."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool


def best_rows(piece: Vectors, anchors: Vectors, wanted: Wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every entry of `wanted` its best rows of the piece: entries, rows and scores.

    Higher scores come first, then smaller ids. An anchor is not found by itself.
    """
    none = np.zeros(0, np.int64)
    if not len(piece) or not len(wanted.anchor):
        return none, none, none
    by_anchor = np.argsort(wanted.anchor, kind="stable")
    entries = np.bincount(wanted.anchor, minlength=len(anchors))
    first = np.cumsum(entries) - entries
    least = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(least, wanted.anchor, wanted.low)
    best = (none, none, none)
    for anchor, row, score in candidates(piece, anchors, least):
        fits = (piece.label[row] == anchors.label[anchor]) == wanted.same_label
        fits &= piece.row[row] != anchors.row[anchor]
        anchor, row, score = anchor[fits], row[fits], score[fits]
        times = entries[anchor]
        entry = by_anchor[take_ranges(first[anchor], times)]
        row, score = np.repeat(row, times), np.repeat(score, times)
        fits = (score >= wanted.low[entry]) & (score <= wanted.high[entry])
        entry, row, score = entry[fits], row[fits], score[fits]
        order = np.lexsort((piece.row[row], piece.id[row], -score, entry))
        entry, row, score = entry[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(entry, prepend=-1))
        rank = np.arange(len(entry)) - np.repeat(starts, np.diff(starts, append=len(entry)))
        kept = rank < wanted.count
        best = tuple(np.concatenate(x) for x in zip(best, (entry[kept], row[kept], score[kept]), strict=True))
    return best


def _read_wanted(table: pa.Table | pa.RecordBatch, count: int, same_label: bool) -> tuple[Wanted, np.ndarray]:
    """The entries of the column `wanted`, and the `key` of each."""
    lists = table["wanted"].combine_chunks() if isinstance(table, pa.Table) else table["wanted"]
    entries = lists.flatten()
    key, low, high = (c.to_numpy(zero_copy_only=False) for c in entries.flatten())
    anchor = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return Wanted(anchor, low.astype(np.int64), high.astype(np.int64), count, same_label), key


WANTED = "array<struct<key: bigint, low: bigint, high: bigint>>"
VECTORS = "row bigint, id bigint, label bigint, values array<bigint>"


class Index:
    """Prepared vectors in pieces of similar length, and a sample of them."""

    def __init__(self, vectors: DataFrame, scale: int) -> None:
        """`vectors` has `id`, `label` and `vector`. Components times `scale` are rounded down."""
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
        rounded = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
        length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
        bucket = F.floor(F.log(F.col("length") + 1) / math.log(BUCKET_RATIO))
        self.vectors = saved(
            vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
            .select(F.monotonically_increasing_id().alias("row"), "id", F.col("label").cast("bigint").alias("label"),
                    rounded.alias("values"))
            .withColumn("length", length).where(F.col("length") < LONGEST).withColumn("bucket", bucket),
            "vectors",
        )
        # At most a few hundred buckets, however many vectors there are.
        buckets = self.vectors.groupBy("bucket").agg(
            F.count("*").alias("n"), F.max("length").alias("longest"), F.max(F.size("values")).alias("width")
        ).collect()
        self.width = max((b.width for b in buckets), default=0)
        total, self.buckets, pieces = sum(b.n for b in buckets), [], 0
        for b in buckets:
            self.buckets.append((b.bucket, b.longest, pieces, math.ceil(b.n / PIECE_ROWS)))
            pieces += self.buckets[-1][3]
        every = max(1, total // SAMPLE)
        sample = self.vectors.where(F.pmod(F.xxhash64("row"), F.lit(every)) == 0)
        self.sample = sample.select("row", "id", "label", "values").toArrow()

    def _with_least(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Raise the lowest scores of `wanted` to those that the sample alone reaches."""
        sample, width = self.sample, self.width

        def raise_lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Vectors.read(sample, width)
            for batch in batches:
                wanted, key = _read_wanted(batch, count, same_label)
                entry, _, score = best_rows(known, Vectors.read(batch, width), wanted)
                enough = np.bincount(entry, minlength=len(key)) == count
                lowest = wanted.high.copy()
                np.minimum.at(lowest, entry, score)
                low = np.where(enough, lowest, wanted.low)
                entries = pa.StructArray.from_arrays([pa.array(x) for x in (key, low, wanted.high)], ["key", "low", "high"])
                lists = pa.ListArray.from_arrays(batch["wanted"].offsets, entries)
                yield pa.record_batch([*(batch[c] for c in ("row", "id", "label", "values")), lists], [*("row", "id", "label", "values"), "wanted"])

        return anchors.mapInArrow(raise_lowest, f"{VECTORS}, wanted {WANTED}")

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best `count` vectors for every entry of `wanted`: `anchor` and `key`, `found` (the id), `score`, `rank`.

        `anchors` has the columns of VECTORS and `wanted`. `same_label` tells whether the vectors
        found must have the anchor's label or another.
        """
        width = self.width
        prepared = saved(self._with_least(anchors, count, same_label), "anchors")
        blocks = math.ceil(prepared.count() / BLOCK_ANCHORS)
        lists = F.array(*(
            F.struct(F.lit(longest).alias("longest"), F.lit(first).alias("first"), F.lit(pieces).alias("pieces"))
            for _, longest, first, pieces in self.buckets
        ))
        length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
        least = F.array_min(F.transform("wanted", lambda w: w["low"]))
        # An anchor goes only where vectors are long enough for the score that it needs.
        asking = (
            prepared.withColumns({"length": length, "least": least, "bucket": F.explode(lists)})
            .where("least <= length * bucket.longest * 1.000001 + 1")
            .withColumn("piece", F.explode(F.sequence(F.col("bucket.first"), F.col("bucket.first") + F.col("bucket.pieces") - 1)))
            .select("piece", F.pmod(F.xxhash64("row"), F.lit(max(1, blocks))).alias("block"), "row", "id", "label", "values", "wanted")
        )
        places = F.create_map(*(
            F.lit(x) for b, _, first, pieces in self.buckets for x in (b, f"{first} {pieces}")
        ))
        place = F.split(places[F.col("bucket")], " ")
        pieces = self.vectors.select(
            (place[0].cast("bigint") + F.pmod(F.xxhash64("row"), place[1].cast("bigint"))).cast("int").alias("piece"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, blocks) - 1).cast("bigint"))).alias("block"),
            "row", "id", "label", "values",
        )

        def meet(vectors: pa.Table, asking: pa.Table) -> pa.Table:
            piece, anchors = Vectors.read(vectors, width), Vectors.read(asking, width)
            wanted, key = _read_wanted(asking, count, same_label)
            entry, row, score = best_rows(piece, anchors, wanted)
            anchor = anchors.row[wanted.anchor[entry]]
            return pa.table([anchor, key[entry], piece.row[row], piece.id[row], score], ["anchor", "key", "row", "found", "score"])

        met = pieces.groupBy("piece", "block").cogroup(asking.groupBy("piece", "block")).applyInArrow(
            meet, "anchor bigint, key bigint, row bigint, found bigint, score bigint"
        )
        best = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "found", "row")
        ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        return saved(ranked, "best_rows")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its best positives the best negatives.

    `is_anchor` is a condition on the column `id`. Scores are inner products of the vectors with their
    components times `scale` rounded down, so they are whole numbers and exact. An anchor's positives are
    the `positives` other rows of its label with the highest scores. Their negatives have another
    label and a score from share[0] to share[1] percent of the positive's. Equal scores are ordered by id.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`. Rows with a null id, label or vector, with a null or non-finite component, or
    longer than 2**31 after scaling take no part. Shorter vectors count as filled up with zeros; a row
    that repeats an id is a row of its own; an anchor without positives or negatives is absent.
    """
    renamed = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    index = Index(renamed, scale)
    if not index.buckets:
        columns = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
        return vectors.sparkSession.createDataFrame([], columns)
    anchors = index.vectors.where(is_anchor).select("row", "id", "label", "values")
    limit = 2**62

    def entry(key: Column, low: Column, high: Column) -> Column:
        return F.struct(key.cast("bigint").alias("key"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    anything = F.array(entry(F.lit(0), F.lit(-limit), F.lit(limit)))
    close = index.search(anchors.withColumn("wanted", anything), positives, True)
    # No whole number lies between the bounds if the positive's score is below zero.
    asked = (
        close.withColumn("low", F.ceil(F.col("score") * share[0] / F.lit(100).cast("decimal(3,0)")))
        .withColumn("high", F.floor(F.col("score") * share[1] / F.lit(100).cast("decimal(3,0)")))
        .where("low <= high")
        .groupBy(F.col("anchor").alias("row"))
        .agg(F.collect_list(entry(F.col("rank"), F.col("low"), F.col("high"))).alias("wanted"))
    )
    far = index.search(anchors.join(asked, "row").select("row", "id", "label", "values", "wanted"), negatives, False)
    chosen = close.select("anchor", F.col("rank").alias("key"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    ids = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        far.withColumnsRenamed({"found": "negative_id", "score": "negative_score"})
        .join(chosen, ["anchor", "key"]).join(ids, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
