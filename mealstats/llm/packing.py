"""Packing tokenized documents into fixed windows with almost no padding.

Every document is cut into full windows and a rest. How many rests there are of each length is all
that planning needs, and that is at most `window` numbers however large the corpus is. Minimum bin
slack then fills window after window: the longest remaining rest goes in first, and a subset-sum
search over bitsets picks the lengths that come closest to the window's capacity. A mix of lengths
is used again for as long as the counts allow. Spark numbers the rests of each length and gives
each its place by the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealstats.llm.storage import saved

# How GPT-2's vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Rests of one length that one task numbers at a time.
NUMBERED_TOGETHER = 1000


@cache
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@dataclass(frozen=True)
class Mix:
    """A multiset of lengths that share a window, and how many windows are filled so."""

    lengths: tuple[int, ...]
    windows: int


def _fill(counts: Counter[int], room: int) -> list[int]:
    """Lengths from `counts` whose sum is as close to `room` as possible without exceeding it.

    Bit s of a bitset says that sum s can be reached. Each length enters in batches of 1, 2, 4, ...
    copies; the bitset before each batch is kept, to walk back from the best sum.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, batch = min(counts[length], room // length), 1
        while left > 0:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= (reach << (length * batch)) & mask
            left, batch = left - batch, batch * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * batch
            total -= length * batch
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> list[Mix]:
    """Put every rest of `counts` (length to number) into a window of at most `window` tokens."""
    left, plan = Counter({k: n for k, n in counts.items() if n}), []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *_fill(+left, window - longest)]
        left[longest] += 1
        windows = min(left[k] // n for k, n in Counter(lengths).items())
        plan.append(Mix(tuple(lengths), windows))
        left -= Counter({k: n * windows for k, n in Counter(lengths).items()})
    return plan


def cut_documents(
    docs: DataFrame, ranks_file: str, window: int = 1024, id_col: str = "doc_id",
    text_col: str = "text", end_id: int = 0,
) -> DataFrame:
    """The pieces of every document: full windows, then the rest.

    A document's tokens are those of its whole text (none for null) and `end_id`. Returns the id,
    `start` (tokens before the piece), `length`, `ids_crc32` over the ids as little-endian 32-bit
    numbers, `doc_tokens`, and `ids`.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for doc, text in zip(part["id"], part["text"].to_pylist(), strict=True):
                    ids = np.array(
                        [*encoding.encode(text or "", allowed_special="all"), end_id], "<u4"
                    )
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece))
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([
                    pa.array([x.as_py() for x in columns[0]], batch["id"].type),
                    *(pa.array(c, pa.int64()) for c in columns[1:5]),
                    pa.array([x.astype(np.int32) for x in columns[5]], pa.list_(pa.int32())),
                ], ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        pieces,
        f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>",
    )


def place_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (`id`, `start`, `length` and further columns).

    No sequence is longer than `window`; offsets in a sequence leave no gap. Equal lengths are
    numbered in groups of about NUMBERED_TOGETHER pieces, so a length that many documents share
    is spread over many tasks.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, first = [], 0
    taken: Counter[int] = Counter()
    for mix in plan_windows(counts, window):
        offset = 0
        for length, copies in Counter(mix.lengths).items():
            end = taken[length] + copies * mix.windows
            places.append((length, taken[length], end, copies, first, offset))
            taken[length], offset = end, offset + copies * length
        first += mix.windows
    # At most a few mixes for each of the `window` lengths, whatever the number of pieces.
    places = spark.createDataFrame(
        places, "length long, from long, until long, copies long, first long, shift long"
    )
    groups = spark.createDataFrame(
        [(k, n // NUMBERED_TOGETHER + 1) for k, n in counts.items()], "length long, groups long"
    )
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("id", "start"), "groups")
    )
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "group").orderBy("id", "start")
    numbered = (
        grouped.withColumn("number", F.row_number().over(within) - 1)
        .join(earlier, ["length", "group"])
        .withColumn("number", F.col("number") + F.col("earlier"))
    )
    nth = F.col("number") - F.col("from")
    return (
        numbered.join(F.broadcast(places), "length")
        .where("number >= from AND number < until")
        .select(
            *pieces.columns,
            (F.col("first") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
            (F.col("shift") + nth % F.col("copies") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    window: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Cut `docs` into pieces and give each its sequence and offset.

    `ranks_file` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. Returns
    the pieces of `cut_documents` (with their token ids if `with_ids`), `sequence_id` and `offset`.

    A null or empty text is one piece holding the end token, repeated rows are all packed, a
    text longer than the window fills windows of its own, and an empty table gives an empty result.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_documents(docs, ranks_file, window, id_col, text_col)
    pieces = saved(pieces if with_ids else pieces.drop("ids"), "pieces")
    return place_pieces(pieces, window).withColumnRenamed("id", id_col)
