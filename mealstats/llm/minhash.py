"""Near-duplicate classes by DartMinHash signatures, banded joins and exact verification.

A document is a weighted set: its five-word shingles, each weighted by how often it occurs. Darts
are thrown by hash at every unit of weight; each lands on one signature coordinate after some
time. The earliest dart on a coordinate is its value, so two documents agree on a coordinate with
a probability equal to their weighted Jaccard similarity. Only darts before a time limit are
thrown, which makes a signature cheap whatever the size of the document.

Documents that agree on a whole band of coordinates are candidates. In each such bucket everyone is
first compared with one leader, by exact similarity, which joins most classes at little cost. Where a
bucket still holds documents of several classes, these are compared with all others of the bucket.
Links spread the smallest id through each class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealstats.llm.storage import saved
from mealstats.llm.words import words_of

SHINGLE = 5
BANDS, ROWS = 30, 5
COORDINATES = BANDS * ROWS
# Buckets with more words are compared in blocks of about so many.
BLOCK_WORDS = 500_000
# Size of the filters that keep rows without a partner out of a shuffle.
FILTER_BITS = 2**25


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents and hashes of all units of weight, from hashed words and documents' ends.

    A document of fewer than SHINGLE words has one shingle of all its words, an empty one none.
    The n-th copy of a shingle in a document is a unit of its own.
    """
    counts = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), counts)
    at, stop = np.arange(len(words)), np.repeat(ends, counts)
    first = at == stop - np.repeat(counts, counts)
    keep = np.flatnonzero(first | (at + SHINGLE <= stop))
    doc, stop, units = doc[keep], stop[keep], np.zeros(len(keep), np.uint64)
    padded = np.append(words.view(np.uint64), np.zeros(SHINGLE, np.uint64))
    for i in range(SHINGLE):
        units = _mix(units + np.where(keep + i < stop, padded[keep + i], np.uint64(i)))
    order = np.lexsort((units, doc))
    doc, units = doc[order], units[order]
    new = np.append(True, (units[1:] != units[:-1]) | (doc[1:] != doc[:-1]))[: len(units)]
    start = np.maximum.accumulate(np.where(new, np.arange(len(units)), 0))
    copy = (np.arange(len(units)) - start).astype(np.uint64)
    return doc, _mix(units + copy * np.uint64(0x9E3779B97F4A7C15))


def dart_signatures(doc: np.ndarray, units: np.ndarray, docs: int, k: int = COORDINATES) -> np.ndarray:
    """For every document the time of the earliest dart on each of `k` coordinates.

    Darts fall on a unit of weight one after the other, `k` per unit of time on average. The time
    limit is set so that few coordinates stay empty; documents with an empty one get twice the time.
    """
    best = np.full(docs * k, np.inf)
    weight = np.bincount(doc, minlength=docs)
    limit = (math.log(k) + 3) / np.maximum(weight, 1)
    while len(doc):
        d, u, time, stop = doc, units, np.zeros(len(doc)), limit[doc]
        while len(d):
            u = _mix(u + np.uint64(0xD1342543DE82EF95))
            time = time - np.log(((u >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / k
            thrown = time <= stop
            d, u, time, stop = d[thrown], u[thrown], time[thrown], stop[thrown]
            np.minimum.at(best, d * k + (_mix(u) % np.uint64(k)).astype(np.int64), time)
        empty = np.isinf(best.reshape(docs, k)).any(axis=1)
        again = empty[doc]
        doc, units, limit = doc[again], units[again], limit * 2
    # Coarser than a double, so that the last bit of a logarithm makes no difference.
    return np.where(np.isinf(best), 0, best * 2**36).astype(np.uint64).reshape(docs, k)


def _fold(values: np.ndarray, seed: int) -> np.ndarray:
    """One hash for each row of a matrix."""
    key = np.full(len(values), seed, np.uint64)
    for column in values.T:
        key = _mix(key + column)
    return key


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words and the band keys for rows of hashed words, beside the id and key of the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            words = part["words"]
            offsets = words.offsets.to_numpy()
            flat = words.flatten().to_numpy().astype(np.int64, copy=False)
            doc, units = weighted_shingles(flat, offsets[1:] - offsets[0])
            signature = dart_signatures(doc, units, len(part))
            bands = np.stack(
                [_fold(signature[:, b * ROWS : (b + 1) * ROWS], b) for b in range(BANDS)], axis=1
            )
            lists = pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()
            )
            size = pa.array(np.diff(offsets), pa.int64())
            yield pa.record_batch([part["id"], part["text_key"], size, lists], ["id", "text_key", "size", "keys"])


def shingle_weights(words: list[str]) -> Counter:
    """Every shingle of a word list and how often it occurs."""
    if len(words) < SHINGLE:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[i:] for i in range(SHINGLE)), strict=False))


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """Shared weight over united weight; 0 if both are empty."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    united = sum(a.values()) + sum(b.values()) - shared
    return shared / united if united else 0.0


def _similar(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader_id, leader = None, Counter()
        for batch in batches:
            keep = []
            for i, (a, b) in enumerate(zip(batch["leader"].to_pylist(), batch["member"].to_pylist(), strict=True)):
                if a != leader_id:
                    leader_id, leader = a, shingle_weights(batch["leader_words"][i].as_py().split(" "))
                member = shingle_weights(batch["words"][i].as_py().split(" "))
                keep.append(a != b and weighted_jaccard(leader, member) >= similarity)
            yield batch.select(["member", "leader"]).filter(pa.array(keep, pa.bool_()))

    return compare


def rows_that_may_match(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns `on` occur in `keys`, and few others.

    Every key sets one bit of a filter, which is broadcast. A join with `keys` that starts from these rows
    gives the same result and shuffles fewer. The filter does not grow beyond FILTER_BITS: with very many keys more
    rows pass.
    """
    bit = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    marks = (
        keys.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("mark"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("marks"))
    )
    marked = rows.withColumn("bit", bit).join(F.broadcast(marks), F.expr("bit div 64 = mark"))
    return marked.where("getbit(marks, int(bit % 64)) = 1").select(*rows.columns)


def _members(buckets: DataFrame) -> DataFrame:
    """The texts of every bucket that several share, with its `leader`, the smallest id in it, and its size."""
    leaders = saved(
        buckets.groupBy("band", "bucket")
        .agg(F.min("text_id").alias("leader"), F.min_by("size", "text_id").alias("leader_size"),
             F.max("text_id").alias("last"))
        .where("leader < last")
        .drop("last"),
        "leaders",
    )
    shared = rows_that_may_match(buckets, leaders, ["band", "bucket"])
    return saved(shared.join(leaders, ["band", "bucket"]), "members")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """The distinct pairs (member, leader) of texts that share a bucket, with their sizes in words."""
    pairs = members.where("text_id != leader").withColumnRenamed("text_id", "member")
    return saved(pairs.select("member", "leader", "size", "leader_size").distinct(), "pairs")


def _candidate_texts(texts: DataFrame, numbers: DataFrame, pairs: DataFrame) -> DataFrame:
    """(text_id, words) once for every text of `pairs`, which are all that share a bucket with another."""
    involved = pairs.select(F.col("member").alias("text_id")).union(pairs.select("leader")).distinct()
    involved = saved(involved.join(numbers, "text_id"), "involved")
    wanted = rows_that_may_match(texts, involved, ["id", "text_key"]).select(
        "id", "text_key", F.array_join(words_of(F.col("text")), " ").alias("words")
    )
    # The join has dealt the rows by id and text, so repeated ones go without another shuffle.
    once = wanted.join(involved, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    return saved(once.select("text_id", "words"), "candidate_texts")


def _leader_links(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` whose texts are similar; texts of too unlike a length are not fetched."""
    own, other = (F.greatest(F.col(c) - SHINGLE + 1, F.lit(1)) for c in ("size", "leader_size"))
    compared = (
        pairs.where(F.least(own, other) / F.greatest(own, other) >= similarity)
        .select("member", "leader")
        .join(words.withColumnRenamed("text_id", "member"), "member")
        .join(words.toDF("leader", "leader_words"), "leader")
        .mapInArrow(_similar(similarity), "member bigint, leader bigint")
    )
    return saved(compared, "links")


def links_between_classes(
    ids: np.ndarray, roots: np.ndarray, words: np.ndarray, ends: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Links that join all classes (`roots`) with similar texts, from numbered words and texts' ends.

    No text may be empty. Texts of one class are not compared, nor are those of the largest class
    with each other; the most typical text comes first, as it is likely to join many.
    """
    doc, units = weighted_shingles(words, ends)
    weight = np.bincount(doc, minlength=len(ends))
    # By weight, the texts that can be similar to one are neighbours.
    order = np.argsort(weight, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    by_rank = np.argsort(rank[doc], kind="stable")
    ids, weight = ids[order], weight[order]
    root = np.unique(roots[order], return_inverse=True)[1]
    _, unit, times = np.unique(units[by_rank], return_inverse=True, return_counts=True)
    edges = np.append(0, np.cumsum(weight))
    typical = np.add.reduceat(times[unit], edges[:-1]) / weight
    links, present = [], np.zeros(len(times), np.int64)
    largest = -1
    for x in np.argsort(-typical, kind="stable"):
        if root[x] == largest:
            continue
        # One more on both sides, so that rounding leaves nobody out.
        low = np.searchsorted(weight, weight[x] * similarity - 1)
        high = np.searchsorted(weight, weight[x] / similarity + 1, "right")
        if (root[low:high] != root[x]).any():
            own = unit[edges[x] : edges[x + 1]]
            present[own] = 1
            shared = np.add.reduceat(present[unit[edges[low] : edges[high]]], edges[low:high] - edges[low])
            present[own] = 0
            alike = shared / (weight[low:high] + weight[x] - shared) >= similarity
            near = low + np.flatnonzero(alike & (root[low:high] != root[x]))
            joined, first = np.unique(root[near], return_index=True)
            links += [(int(ids[x]), int(ids[y])) for y in near[first]]
            root[np.isin(root, joined)] = root[x]
        largest = np.bincount(root).argmax()
    return links


def _class_links(candidates: DataFrame, members: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links between similar texts that share a bucket but not yet a class.

    A bucket of two texts has nothing left to compare once both have met as leader and member, and of
    buckets that hold the same texts one is enough. Large buckets are cut into blocks, and every two
    blocks meet in one group.
    """
    rooted = saved(
        members.select("band", "bucket", "text_id", "size")
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id")),
        "rooted_members",
    )
    mixed = (
        rooted.groupBy("band", "bucket")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("size").alias("total"),
             F.count("*").alias("texts"), *(F.bit_xor(F.xxhash64("text_id", F.lit(i))).alias(f"set{i}") for i in (0, 1)))
        .where("low < high AND texts > 2")
        .dropDuplicates(["texts", "set0", "set1"])
        .select("band", "bucket", F.ceil(F.col("total") / BLOCK_WORDS).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    grouped = saved(
        rooted.join(saved(mixed, "mixed_buckets"), ["band", "bucket"])
        .select("band", "bucket", "text_id", "root", "blocks", own.alias("own"), other.alias("other"))
        .where("own != other OR blocks = 1")
        .select("band", "bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                "text_id", "root"),
        "mixed_members",
    )
    involved = candidates.join(grouped.select("text_id").distinct(), "text_id", "left_semi")
    words = saved(involved, "mixed_texts")

    def link(group: pa.Table) -> pa.Table:
        lists = pc.split_pattern(group["words"].combine_chunks(), " ")
        offsets = lists.offsets.to_numpy()
        numbers = lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        found = links_between_classes(
            group["text_id"].to_numpy(), group["root"].to_numpy(), numbers, offsets[1:] - offsets[0], similarity
        )
        columns = [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)]
        return pa.table(columns, ["member", "leader"])

    compared = grouped.join(words, "text_id").groupBy("band", "bucket", "a", "b")
    return saved(compared.applyInArrow(link, "member bigint, leader bigint"), "class_links")


def _linked_texts(texts: DataFrame, hashed: DataFrame, numbers: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for every text that is similar to another: the smallest number of its class."""
    signatures = hashed.mapInArrow(
        _signatures, f"id {hashed.schema['id'].dataType.simpleString()}, text_key string, size bigint, keys array<bigint>"
    )
    signatures = signatures.join(numbers, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    buckets = signatures.select("text_id", "size", F.posexplode("keys").alias("band", "bucket"))
    members = _members(saved(buckets, "buckets"))
    pairs = _leader_pairs(members)
    candidates = _candidate_texts(texts, numbers, pairs)
    roots = connected(_leader_links(pairs, candidates, similarity))
    more = _class_links(candidates, members, roots, similarity)
    return roots if more.isEmpty() else connected(roots.union(more))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (two id columns): the smallest id that it reaches.

    Two steps alternate until nothing changes: every node first points its larger neighbours,
    then its smaller ones, at the smallest of them. No node's neighbours are ever gathered.
    """
    edges, before = saved(links.toDF("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        for larger in (True, False):
            if larger:
                both = edges.union(edges.select("b", "a")).toDF("node", "near")
            else:
                both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
            least = saved(
                both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least")), "least"
            )
            turned = both.join(least, "node")
            if larger:
                turned = turned.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
            else:
                turned = turned.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
                    least.select("node", "least")
                )
            edges = saved(turned.where("a != b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state


def _text_key(text: Column) -> Column:
    """What tells texts apart, also under one id; null for null."""
    return F.when(text.isNotNull(), F.md5(text.cast("binary")))


def _document_classes(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """One row per document: `id`, `text_key`, `copies` and its class, named by the smallest id in it
    (`class_id`) and the text under that id (`class_text`)."""
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), _text_key(text).alias("text_key"))
    known = keyed.where("text IS NOT NULL AND id IS NOT NULL")
    hashed = known.select(
        "id", "text_key", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words")
    ).where(F.size("words") > 0)
    groups = saved(
        keyed.where("text IS NOT NULL").groupBy("text_key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("text_id", F.monotonically_increasing_id()),
        "texts",
    )
    numbers = groups.where("id IS NOT NULL").select("id", "text_key", "text_id")
    roots = _linked_texts(known, hashed, numbers, similarity)
    rooted = groups.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id")
    )
    leads = rooted.groupBy("root").agg(F.min(F.struct("id", "text_key")).alias("lead"))
    classes = saved(
        rooted.join(leads, "root").select(
            "text_key", F.col("lead.id").alias("class_id"), F.col("lead.text_key").alias("class_text"), "copies"
        ),
        "classes",
    )
    return keyed.drop("text").join(classes, "text_key", "left").select(
        "id", "text_key", F.coalesce("class_id", "id").alias("class_id"), "class_text",
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row per document: its id, `class_id`, `copies` (the documents with its very text) and `class_text`.

    `class_id` is the smallest id in the class. Documents are linked if their texts are equal or
    the weighted Jaccard similarity of their shingles is at least `similarity`; classes are the
    connected groups. Equal texts are compared once. A null text is like no other, blank texts
    are alike only if equal, documents with a null id form classes only with others of their text,
    repeated rows are repeated in the result, and an empty table gives an empty result. Where one id has
    several texts, classes may share a `class_id`; `class_text`, a digest of the text under it, differs.
    """
    found = _document_classes(docs, id_col, text_col, similarity)
    return found.select(F.col("id").alias(id_col), "class_id", "copies", "class_text")


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The rows of `docs` without near duplicates: of each class the text with the smallest id.

    Rows with a null id are all kept; of rows that repeat both id and text, one is kept. Unlike texts under
    one id all stay.
    """
    key = F.coalesce("text_key", F.lit("none"))
    classes = saved(
        _document_classes(docs, id_col, text_col, similarity).where("id IS NOT NULL")
        .select("id", key.alias("key"), ((F.col("id") == F.col("class_id")) & F.col("text_key").eqNullSafe(F.col("class_text"))).alias("leads")),
        "document_classes",
    )
    times = classes.groupBy("id", "key").agg(F.count("*").alias("times"), F.max("leads").alias("leads"))
    others = saved(times.where("times > 1 OR NOT leads").toDF("other_id", "other_key", "times", "leads"), "not_single")
    own_key = F.coalesce(_text_key(docs[text_col]), F.lit("none"))

    def same(side: DataFrame) -> Column:
        return (docs[id_col] == side["other_id"]) & (own_key == side["other_key"])

    repeated = others.where("leads")
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(others, same(others), "left_anti").union(once)
