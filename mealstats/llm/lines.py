"""Removing passages that repeat across documents.

A document's lines are grouped into chunks whose borders depend on the content only: a rolling hash
over the last lines chooses them, so a passage falls into the same chunks wherever it stands and
whatever lines come before it. A line that is as long as a passage is a chunk of its own. Chunks
found more than once are compared byte by byte with their first occurrence and removed elsewhere.

Longer passages are found wherever they start and end, also inside lines (`passages.py`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealstats.llm.batches import slices_by_bytes
from mealstats.llm.passages import anchors, shared_ranges
from mealstats.llm.storage import saved

WINDOW = 2
# One in so many lines can end a chunk; a chunk has two lines at least.
BORDER_EVERY = 3
# A line of so many words is a passage, and a chunk of its own.
PASSAGE_WORDS = 25
# Chunks with fewer words are headings, dates and the like, which repeat by nature.
MIN_WORDS = 10
SLICE_BYTES = 4 << 20


def _chunks(lines: list[bytes]) -> list[tuple[int, int]]:
    """The chunks of a text as ranges of lines (end exclusive)."""
    chunks, start, hashes = [], 0, []
    for i, line in enumerate(lines):
        if len(line) > 2 * PASSAGE_WORDS and len(line.split()) >= PASSAGE_WORDS:
            chunks += [(start, i), (i, i + 1)] if start < i else [(i, i + 1)]
            start, hashes = i + 1, []
            continue
        hashes = [*hashes[1 - WINDOW :], xxhash.xxh3_64_intdigest(line)]
        rolling = 0
        for h in hashes:
            rolling = (rolling * 0x9E3779B97F4A7C15 + h) & (2**64 - 1)
        if i > start and len(hashes) == WINDOW and (rolling >> 32) % BORDER_EVERY == 0:
            chunks.append((start, i + 1))
            start = i + 1
    return [*chunks, (start, len(lines))] if start < len(lines) else chunks


def chunk_lines(text: str) -> list[tuple[int, int]]:
    """The chunks of a text as ranges of lines (end exclusive)."""
    return _chunks(text.encode().split(b"\n"))


def _removable(data: bytes) -> Iterator[tuple[int, int]]:
    """The chunks that may be removed, as places and sizes in bytes: several lines with at least MIN_WORDS
    words, or a long one."""
    lines = data.split(b"\n")
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    for first, last in _chunks(lines):
        start, end = starts[first], starts[last] - 1
        if len(data[start:end].split()) >= (MIN_WORDS if last - first > 1 else PASSAGE_WORDS):
            yield start, end - start


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's chunks and anchors: `at` and `size` in bytes (0 for an anchor), and the `key` of what is there."""
    for batch in batches:
        for part in slices_by_bytes(batch, "text", SLICE_BYTES):
            rows, at, size, key = ([] for _ in range(4))
            for row, text in enumerate(part["text"].to_pylist()):
                data = text.encode()
                chunks = list(_removable(data))
                places, keys = anchors(np.frombuffer(data, np.uint8))
                rows.append(np.full(len(chunks) + len(places), row))
                at += [np.array([start for start, _ in chunks], np.int64), places]
                size += [np.array([n for _, n in chunks], np.int64), np.zeros(len(places), np.int64)]
                hashes = [xxhash.xxh3_64_intdigest(data[start : start + n]) for start, n in chunks]
                key += [np.array(hashes, np.uint64).view(np.int64), keys]
            if rows:
                taken = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(x)) for x in (at, size, key)]
                yield pa.record_batch(
                    [part["id"].take(taken), part["text_hash"].take(taken), *columns], ["id", "text_hash", "at", "size", "key"]
                )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of characters of a text that the original has too, for each pair of them."""
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            text, other = (batch[c][i].as_py().encode() for c in ("text", "original_text"))
            places = [(p["at"], p["original_at"], p["size"]) for p in batch["places"][i].as_py()]
            ranges = {(x, x + n) for x, y, n in places if n and text[x : x + n] == other[y : y + n]}
            data = np.frombuffer(text, np.uint8)
            if anchored := [(x, y) for x, y, n in places if not n]:
                ranges |= set(shared_ranges(data, np.frombuffer(other, np.uint8), anchored))
            # Bytes that do not start a character do not count.
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            found.append([{"start": int(characters[a]), "end": int(characters[b])} for a, b in sorted(ranges)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch(
            [batch["id"], batch["text_hash"], batch["original"], pa.array(found, kind)], ["id", "text_hash", "original", "ranges"]
        )


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What to remove from every text that repeats others: `id` and `text_hash`, and as `removed` the `start` and
    `end` in characters and `original`, the id of the document that keeps the passage.

    The occurrence with the smallest id, and there the first, is the one that stays. One pass over the texts
    finds the places of chunks and anchors; only texts that share some are looked at again.
    """
    text = F.col(text_col)
    docs = docs.where(F.col(id_col).isNotNull() & text.isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    kind = docs.schema["id"].dataType.simpleString()
    places = saved(
        docs.mapInArrow(_places, f"id {kind}, text_hash bigint, at bigint, size bigint, key bigint"), "places"
    )
    # What repeats grows with the corpus, so none of these joins is forced to be a broadcast join.
    # Written first, so that a key with very many places can be split when it is joined.
    repeated = saved(
        places.groupBy("key", "size").agg(F.count("*").alias("times")).where("times > 1").drop("times"), "repeated_keys"
    )
    shared = saved(places.join(repeated.hint("merge"), ["key", "size"]), "shared_places")
    first = saved(shared.groupBy("key", "size").agg(F.min(F.struct("id", "text_hash", "at")).alias("first")), "first_places")
    same_text = (F.col("id") == F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    # A chunk may also repeat within its own text.
    elsewhere = ~same_text | ((F.col("size") > 0) & (F.col("at") != F.col("first.at")))
    pairs = saved(
        shared.join(first.hint("merge"), ["key", "size"]).where(elsewhere)
        .groupBy("id", "text_hash", F.col("first.id").alias("original"), F.col("first.text_hash").alias("original_hash"))
        .agg(F.collect_set(F.struct("at", F.col("first.at").alias("original_at"), "size")).alias("places")),
        "text_pairs",
    )
    involved = pairs.select("id", "text_hash").union(pairs.select("original", "original_hash")).distinct()
    texts = saved(
        docs.join(involved.hint("merge"), ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]), "shared_texts"
    )
    compared = (
        pairs.join(texts.hint("merge"), ["id", "text_hash"])
        .join(texts.toDF("original", "original_hash", "original_text").hint("merge"), ["original", "original_hash"])
        .select("id", "text_hash", "text", "original", "original_text", "places")
        .mapInArrow(_compare, f"id {kind}, text_hash bigint, original {kind}, ranges array<struct<start: bigint, end: bigint>>")
    )
    ranges = F.transform("ranges", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), F.col("original")))
    return (
        compared.where(F.size("ranges") > 0).groupBy("id", "text_hash")
        .agg(F.array_sort(F.flatten(F.collect_list(ranges))).alias("removed"))
    )


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without sorted ranges of characters. Where whole lines go, so do their line ends."""
    joined: list[list[int]] = []
    for start, end in ranges:
        if joined and (start <= joined[-1][1] or text[joined[-1][1] : start].isspace()):
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    kept, at = [], 0
    for start, end in joined:
        if (start == 0 or text[start - 1] == "\n") and text[end : end + 1] in ("", "\n"):
            start, end = (start, end + 1) if end < len(text) else (max(start - 1, 0), end)
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


@F.arrow_udf(T.StringType())
def _without_removed(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        out.append(without_ranges(text, [(r["start"], r["end"]) for r in ranges]) if ranges else text)
    return pa.array(out, pa.string())


def without_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of `docs` as struct `row`, its `text` without repeated chunks and passages, and the
    `removed` ranges of characters (null if none), which may overlap.

    A text that consists of repeated passages becomes empty. Null texts and documents with a null id
    stay as they are; rows that repeat an id are treated as one document; an empty table gives an
    empty result.
    """
    removed = saved(repeated_ranges(docs, id_col, text_col), "removed_ranges")
    text = F.col("row")[text_col]
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return rows.join(removed.hint("merge"), ["id", "text_hash"], "left").select(
        "row",
        F.when(F.col("removed").isNull(), text).otherwise(_without_removed(text, "removed")).alias("text"),
        "removed",
    )
