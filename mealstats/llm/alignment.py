"""Aligning the tokens that two tokenizers make of the same texts.

Both cut the same bytes, so where tokens of both end, the text falls into groups: the smallest
stretches that both cover with whole tokens. Finding them means merging two sorted lists of token ends.
The merge is cut along its diagonals by binary search into pieces of equal work, however long single
texts are; a piece numbers the groups it closes, and the numbers before it are added afterwards.

How many documents link an id of one vocabulary with an id of the other is counted over the corpus.
Every block of documents asks for the counts of its own distinct pairs only, so neither a task nor
the driver ever holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.llm.batches import slices_by_bytes, take_ranges
from mealstats.llm.packing import load_encoding
from mealstats.llm.storage import saved

# Steps of the merge in one piece.
PIECE = 1 << 16
# Bytes of text that are aligned together and share one list of pairs.
BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """How texts become ids, and the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


@cache
def byte_level(ranks_file: str) -> Vocabulary:
    """A byte-level vocabulary; texts get a leading space."""
    encoding = load_encoding(ranks_file)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return Vocabulary(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], tokens)


@cache
def sentence_pieces(model_file: str) -> Vocabulary:
    """A SentencePiece vocabulary with byte fallback, which adds the leading space itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays is cut into pieces of `piece` steps.

    Cut k lies after `i[k]` elements of `a` and `j[k]` of `b`, with i + j = k * piece; of equal
    elements, that of `a` comes first. All cuts are found by binary search along their diagonals.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        further = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_] = np.where(further, middle + 1, low[open_])
        high[open_] = np.where(further, high[open_], middle)
    return low, diagonal - low


def groups_of(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from the rising ends of both tokenizers' tokens."""
    groups_a, groups_b, closed = np.empty(len(a), np.int64), np.empty(len(b), np.int64), 0
    i, j = merge_path(a, b, piece)
    for a_from, a_to, b_from, b_to in zip(i, i[1:], j, j[1:], strict=False):
        ends_a, ends_b = a[a_from:a_to], b[b_from:b_to]
        # An end that both have may be cut in two: its half in `a` is then the last of the piece before.
        near = a[max(a_from - 1, 0) : a_to]
        at = np.searchsorted(near, ends_b)
        shared = ends_b[near[np.minimum(at, len(near) - 1)] == ends_b] if len(near) else ends_b[:0]
        groups_a[a_from:a_to] = closed + np.searchsorted(shared, ends_a)
        groups_b[b_from:b_to] = closed + np.searchsorted(shared, ends_b)
        closed += len(shared)
    return groups_a, groups_b


def _counted(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of every group, in order of the groups, and how often each occurs in it."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, times


def linked_pairs(
    group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, doc_of_group: np.ndarray, sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every document's distinct linked pairs: the document, the pair a * sizes[1] + b, its links."""
    group_a, a, times_a = _counted(group_a, a, sizes[0])
    group_b, b, times_b = _counted(group_b, b, sizes[1])
    in_group = np.bincount(group_b, minlength=len(doc_of_group))
    first = np.cumsum(in_group) - in_group
    partners = in_group[group_a]
    other = take_ranges(first[group_a], partners)
    keys = np.repeat(doc_of_group[group_a] * sizes[0] + a, partners) * sizes[1] + b[other]
    links = np.repeat(times_a, partners) * times_b[other]
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], links[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    pairs = sizes[0] * sizes[1]
    return keys[new] // pairs, keys[new] % pairs, np.add.reduceat(links, new) if len(new) else links


@cache
def _numerals(size: int, within: str, last: str) -> np.ndarray:
    """Every id as text with the sign that follows it inside a group and at its end."""
    return np.array([f"{i}{sign}".encode() for i in range(size) for sign in (within, last)], object)


def _digests(
    group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, ends: np.ndarray, sizes: tuple[int, int]
) -> list[str]:
    """SHA-256 of every document's groups, written as `a1,a2|b1;a3|b2,b3`."""
    groups = int(group_a[-1]) + 1 if len(a) else 0
    upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (group_a, group_b))
    signs = np.empty(len(a) + len(b), object)
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    before_b = np.append(0, upto_b)[group_a]
    signs[np.arange(len(a)) + before_b] = _numerals(sizes[0], ",", "|")[a * 2 + last_a]
    signs[np.arange(len(b)) + upto_a[group_b]] = _numerals(sizes[1], ",", ";")[b * 2 + last_b]
    starts = np.append(0, ends[:-1])
    return [
        hashlib.sha256(b"".join(signs[s:e].tolist())[:-1]).hexdigest() if s < e else ""
        for s, e in zip(starts, ends, strict=True)
    ]


def _tokens(texts: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The ids of every text; none where their bytes are not those of the text after a space."""
    found = vocabulary.encode(texts)
    return [
        ids if text and b"".join([vocabulary.tokens[i] for i in ids]) == b" " + text.encode() else []
        for text, ids in zip(texts, found, strict=True)
    ]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each list has."""
    counts = np.array([len(x) for x in lists], np.int64)
    return np.fromiter((i for x in lists for i in x), np.int64, counts.sum()), counts


def align_texts(texts: list[str], one: Vocabulary, other: Vocabulary) -> dict[str, np.ndarray | list[str]]:
    """Figures of every text, and the distinct pairs linked in each (`pair_docs`, `pairs`, `pair_links`)."""
    lists_a, lists_b = _tokens(texts, one), _tokens(texts, other)
    both = [(x, y) if x and y else ([], []) for x, y in zip(lists_a, lists_b, strict=True)]
    a, n_a = _flat([x for x, _ in both])
    b, n_b = _flat([y for _, y in both])
    sizes = (len(one.tokens), len(other.tokens))
    # Texts follow one another, so the end of each is an end in both lists and closes a group.
    ends = [
        np.cumsum(np.array([len(t) for t in v.tokens], np.int64)[ids]) for v, ids in ((one, a), (other, b))
    ]
    group_a, group_b = groups_of(*ends)
    doc_of_token = np.repeat(np.arange(len(texts)), n_a)
    doc_of_group = doc_of_token[np.flatnonzero(np.diff(group_a, prepend=-1))]
    in_group = [np.bincount(g, minlength=len(doc_of_group)) for g in (group_a, group_b)]
    docs, pairs, links = linked_pairs(group_a, a, group_b, b, doc_of_group, sizes)
    return {
        "n_a": n_a, "n_b": n_b,
        "n_groups": np.bincount(doc_of_group, minlength=len(texts)),
        "n_links": np.bincount(doc_of_group, in_group[0] * in_group[1], len(texts)).astype(np.int64),
        "groups_sha256": _digests(group_a, a, group_b, b, np.cumsum(n_a + n_b), sizes),
        "pair_docs": docs, "pairs": pairs, "pair_links": links,
    }


FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), "<i4")


def _aligned_blocks(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """One row per block of documents: their figures, the block's distinct pairs and in how many of
    its documents each is linked, and the links of every document as places in the list of pairs."""
    kind = docs.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_level(ranks_file), sentence_pieces(model_file)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BLOCK_BYTES):
                found = align_texts([t or "" for t in part["text"].to_pylist()], one, other)
                pairs, at, times = np.unique(found["pairs"], return_inverse=True, return_counts=True)
                figures = pa.StructArray.from_arrays(
                    [part["id"], *(pa.array(found[c], pa.int64()) for c in FIGURES), pa.array(found["groups_sha256"], pa.string()),
                     pa.array(np.bincount(found["pair_docs"], minlength=part.num_rows), pa.int64())],
                    ["id", *FIGURES, "groups_sha256", "n_pairs"],
                )
                # A document's places rise, so the steps between them are small numbers.
                steps = np.diff(at, prepend=0)
                yield pa.record_batch([
                    pa.array([block], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(figures)], pa.int32()), figures),
                    pa.array([pairs], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64())),
                    pa.array([_packed(steps)], pa.binary()), pa.array([_packed(found["pair_links"])], pa.binary()),
                ], ["block", "docs", "pairs", "in_docs", "steps", "links"])
                block += 1

    figures = f"id: {kind}, " + ", ".join(f"{c}: bigint" for c in FIGURES) + ", groups_sha256: string, n_pairs: bigint"
    return docs.mapInArrow(
        align, f"block bigint, docs array<struct<{figures}>>, pairs array<bigint>, in_docs array<bigint>, steps binary, links binary"
    )


def _scored(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links."""
    docs = blocks["docs"].combine_chunks().flatten()
    columns = dict(zip([f.name for f in docs.type], docs.flatten(), strict=True))
    n_pairs = columns.pop("n_pairs").to_numpy()
    total = int(n_pairs.sum())
    at = np.cumsum(_unpacked(blocks["steps"][0].as_py(), total))
    links = _unpacked(blocks["links"][0].as_py(), total).astype(np.int64)
    count, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, bool)
    count[counts["at"].to_numpy()] = counts["count"].to_numpy()
    best[counts["at"].to_numpy()] = counts["best"].to_numpy()
    ends = np.cumsum(n_pairs)
    sums = []
    for values in (links * best[at], links * count[at]):
        upto = np.append(0, np.cumsum(values))
        sums.append(upto[ends] - upto[ends - n_pairs])
    return pa.table([*columns.values(), *map(pa.array, sums)], [*columns, "n_best", "count_sum"])


def align_tokenizers(
    docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) align in every text.

    The files default to byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names. Returns one row per row of `docs`: its id, the tokens `n_a` and `n_b`, `n_groups`,
    `groups_sha256` over the ids of all groups, `n_links` (pairs of an A and a B token in one group),
    `n_best` (links whose pair of ids is linked in as many documents as any pair of its A id) and
    `count_sum`, the sum of these numbers of documents over the links.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and an empty digest.
    Special tokens' strings are ordinary text. Rows that repeat count as documents of their own; an
    empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks_file = ranks_file or os.path.join(folder, "byte_bpe_50k.tiktoken")
    model_file = model_file or os.path.join(folder, "piece_bpe_32k.model")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = saved(_aligned_blocks(rows, ranks_file, model_file), "aligned_blocks")
    size_b = len(sentence_pieces(model_file).tokens)
    counts = saved(
        blocks.select(F.inline(F.arrays_zip("pairs", "in_docs"))).groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("in_docs").alias("count")).withColumn("a", F.expr(f"pair div {size_b}")),
        "pair_counts",
    )
    # One row for each A id, at most as many as the vocabulary has.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(judged, "pair").select("asking", "at", "count", "best")
    kind = rows.schema["id"].dataType.simpleString()
    figures = ", ".join(f"{c} bigint" for c in FIGURES)
    return (
        blocks.select("block", "docs", "steps", "links").groupBy("block").cogroup(answers.groupBy("asking"))
        .applyInArrow(_scored, f"id {kind}, {figures}, groups_sha256 string, n_best bigint, count_sum bigint")
        .withColumnRenamed("id", id_col)
    )
