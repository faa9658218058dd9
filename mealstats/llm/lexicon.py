"""Encoding and decoding whole texts with a byte-pair vocabulary that marks word ends.

Most of a corpus is the same words again and again. The most frequent ones are compiled, with their token
ids, into a minimal acyclic automaton: words share their beginnings and their endings, and the numbers
along a word's path add up to its place in the list of ids. Tasks map the compiled file into memory and
look up all distinct words of a slice at once. Words that it lacks are merged pair by pair, as the
vocabulary says, many words at a time.
"""

from __future__ import annotations

import io
import json
import os
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.llm.batches import slices_by_bytes, take_ranges
from mealstats.llm.storage import saved
from mealstats.plans.storage import hadoop_fs, new_work_dir

# Words in the automaton at most, and their longest length in bytes. Others are merged where they occur.
LEXICON_WORDS = 50_000
LONGEST_WORD = 64
# Bytes of text whose distinct words are looked up together.
SLICE_BYTES = 4 << 20
# White space beyond ASCII, in which it is bytes 9 to 13 and 32.
WIDE_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _byte_signs() -> list[str]:
    """The sign that byte-level vocabularies write for every byte: itself if it is visible, else one after U+00FF."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Merges:
    """The vocabulary and merges of a tokenizer file, and the merging of many words at once."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            told = json.load(f)
        steps = [n["type"] for n in told["normalizer"]["normalizers"]]
        split, bytes_ = told["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or (split["type"], bytes_["type"]) != ("Split", "ByteLevel"):
            raise ValueError(f"{file}: texts are prepared in a way that is not known here")
        self.split = regex.compile(split["pattern"]["Regex"])
        model, self.specials = told["model"], {t["content"]: t["id"] for t in told["added_tokens"]}
        vocabulary = model["vocab"]
        names = {i: t for t, i in [*vocabulary.items(), *self.specials.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        end = model["end_of_word_suffix"] or ""
        # Ids of single bytes inside a word and at its end.
        self.inside, self.last = (np.array([vocabulary[sign + after] for sign in _byte_signs()]) for after in ("", end))
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = np.array([vocabulary[a + b] for a, b in pairs])
        if len(np.unique(made)) < len(made):
            raise ValueError(f"{file}: two merges make the same token, so their order within a word matters")
        keys = np.array([vocabulary[a] * len(self.tokens) + vocabulary[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys, self.made = keys[self.order], made

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each sign at `at` with the next one; the number of merges if there is none."""
        none = len(self.keys)
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at] * len(self.tokens) + ids[after]
        place = np.minimum(np.searchsorted(self.keys, pairs), none - 1)
        known = (self.keys[place] == pairs) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.order[place], none)

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the signs of all words, in each the pair of the lowest rank first.

        `word` is the rising number of the word that each sign belongs to. A merge never makes a pair of
        a lower rank, as every token has one merge of its own, so all places of a pair merge together.
        """
        none, done = len(self.keys), [(word[:0], ids[:0])]
        rank = self._ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            going = lowest < none
            done.append((word[~going], ids[~going]))
            ids, word, rank, lowest = ids[going], word[going], rank[going], lowest[going]
            places = np.flatnonzero(rank == lowest)
            # Of the same sign in a row, every second place starts a pair.
            first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            run = np.repeat(places[first], np.diff(first, append=len(places)))
            places = places[(places - run) % 2 == 0]
            ids[places] = self.made[rank[places]]
            keep = np.ones(len(ids), bool)
            keep[places + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            changed = places - np.arange(len(places))
            for at in (changed, np.maximum(changed - 1, 0)):
                rank[at] = self._ranks(ids, word, at)
        words, found = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return found[order], words[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has. No word may contain white space."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A capital sigma always becomes the same small one, also at the end of a word.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        parts = [self.split.findall(w) for w in plain.split("\n")]
        counts = [len(p) for p in parts]
        for i in [i for i, w in enumerate(words) if w in self.specials]:
            parts[i], counts[i] = ["-"], 1
        encoded = [p.encode() for some in parts for p in some]
        signs = np.frombuffer(b"".join(encoded), np.uint8)
        lengths = np.array([len(p) for p in encoded], np.int64)
        ends = np.cumsum(lengths)
        ids = self.inside[signs]
        ids[ends - 1] = self.last[signs[ends - 1]]
        ids, part = self.merge(ids, np.repeat(np.arange(len(encoded)), lengths))
        word = np.repeat(np.arange(len(words)), counts)[part]
        for i in [i for i, w in enumerate(words) if w in self.specials]:
            ids[np.searchsorted(word, i)] = self.specials[words[i]]
        return ids, np.bincount(word, minlength=len(words))


@cache
def load_merges(file: str) -> Merges:
    """The merges of a file, read once in every process."""
    return Merges(file)


def compile_lexicon(words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The minimal automaton of sorted distinct words with their ids, as one array of numbers.

    States are closed from the end of each word and shared if they have the same future. An arc carries the
    number of words that come before those behind it, so a path adds up to its word's place.
    """
    states: dict[tuple, int] = {}
    path: list[tuple[int, dict[int, int]]] = [(0, {})]
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            path[-1][1][last[len(path) - 1]] = states.setdefault((final, *arcs.items()), len(states))

    for word in words:
        close(len(os.path.commonprefix([word, last])))
        path += [(0, {}) for _ in word[len(path) - 1 :]]
        path[-1] = (1, path[-1][1])
        last = word
    close(0)
    root = states.setdefault((path[0][0], *path[0][1].items()), len(states))
    reached, arcs = np.zeros(len(states), np.int64), []
    for state, (final, *out) in enumerate(states):
        reached[state] = final
        for byte, target in out:
            arcs.append((state * 256 + byte, target, reached[state]))
            reached[state] += reached[target]
    finals = [final for final, *_ in states]
    arcs = np.array(arcs, np.int64).reshape(-1, 3)
    head = [root, len(finals), len(arcs), len(words)]
    return np.concatenate([head, finals, *arcs.T, np.append(0, np.cumsum(counts)), ids]).astype(np.int64)


class Lexicon:
    """A compiled lexicon, looked up for many words at once."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.root, states, arcs, words = (int(n) for n in numbers[:4])
        ends = np.cumsum([4, states, arcs, arcs, arcs, words + 1])
        self.finals, self.keys, self.targets, self.skips, self.offsets = (
            numbers[a:b] for a, b in zip(ends, ends[1:], strict=False)
        )
        self.ids = numbers[ends[-1] :]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The place of every word (bytes of `data` between offsets) in the lexicon, or -1."""
        found = np.full(len(offsets) - 1, -1, np.int64)
        word, at, ends = np.arange(len(found)), offsets[:-1].astype(np.int64), offsets[1:]
        state, place = np.full(len(word), self.root), np.zeros(len(word), np.int64)
        while len(word):
            ended = at == ends[word]
            hit = ended & (self.finals[state] == 1)
            found[word[hit]] = place[hit]
            word, at, state, place = (x[~ended] for x in (word, at, state, place))
            if not len(word) or not len(self.keys):
                break
            keys = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            on = self.keys[arc] == keys
            word, at, arc = word[on], at[on] + 1, arc[on]
            state, place = self.targets[arc], place[on] + self.skips[arc]
        return found


@cache
def load_lexicon(file: str) -> Lexicon:
    """A compiled lexicon, mapped into memory from its file."""
    return Lexicon(np.load(file, mmap_mode="r"))


def _parts(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the bytes of an array of strings or byte strings with 32-bit offsets."""
    offsets = np.frombuffer(array.buffers()[1] or b"\0" * 4, np.int32)[array.offset : array.offset + len(array) + 1]
    return offsets, np.frombuffer(array.buffers()[2] or b"", np.uint8)


def split_words(texts: pa.Array, specials: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words every text has, and all words in a row. White space and special tokens end a word."""
    texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), WIDE_SPACES, " ")
    for special in specials:
        texts = pc.replace_substring(texts, special, f" {special} ")
    offsets, data = _parts(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    space = _IS_SPACE[data]
    starts = np.append(True, space[:-1])[: len(data)]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts & ~space)
    before = np.cumsum(~space)
    edges = np.append(before[starts] - 1, before[-1] if len(before) else 0).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[~space])]
    )
    return np.diff(np.searchsorted(starts, offsets)), words.dictionary_encode()


def _encode(texts: pa.Array, merges: Merges, lexicon: Lexicon) -> pa.ListArray:
    """The ids of every text."""
    in_text, words = split_words(texts, list(merges.specials))
    distinct = words.dictionary
    offsets, data = _parts(distinct)
    place = lexicon.find(data, offsets)
    unseen = np.flatnonzero(place < 0)
    merged, counts = merges.encode_words([w.decode() for w in distinct.take(pa.array(unseen)).to_pylist()])
    ids = np.concatenate([lexicon.ids, merged])
    starts, sizes = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    seen = np.flatnonzero(place >= 0)
    starts[seen] = lexicon.offsets[place[seen]]
    sizes[seen] = lexicon.offsets[place[seen] + 1] - starts[seen]
    starts[unseen], sizes[unseen] = len(lexicon.ids) + np.cumsum(counts) - counts, counts
    word = words.indices.to_numpy()
    upto = np.append(0, np.cumsum(sizes[word]))[np.append(0, np.cumsum(in_text))]
    flat = ids[take_ranges(starts[word], sizes[word])]
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(flat, pa.int32()))


def frequent_words(docs: DataFrame, specials: list[str], text_col: str = "text") -> list[bytes]:
    """The most frequent words of all texts, LEXICON_WORDS at most, in order of their bytes.

    Words are counted over the whole table. Equally frequent words are taken or left together, so that
    the driver gets no more than it keeps.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                _, words = split_words(part["text"], specials)
                times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                short = pc.less_equal(pc.binary_length(words.dictionary), LONGEST_WORD)
                yield pa.record_batch([words.dictionary, pa.array(times, pa.int64())], ["word", "times"]).filter(short)

    counts = saved(
        docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, times bigint")
        .groupBy("word").agg(F.sum("times").alias("times")),
        "word_counts",
    )
    level = F.floor(F.log2("times") * 16)
    total, lowest = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > LEXICON_WORDS:
            break
        lowest = row.level
    if lowest is None:
        return []
    return sorted(bytes(r.word) for r in counts.where(level >= lowest).select("word").collect())


def share_lexicon(spark: SparkSession, numbers: np.ndarray) -> str:
    """Store a compiled lexicon in the shared work folder and hand it to all executors; returns its name."""
    name, file = f"lexicon-{uuid.uuid4().hex}.npy", io.BytesIO()
    np.save(file, numbers)
    path = f"{new_work_dir(spark, 'llm/lexicon')}/{name}"
    fs, target = hadoop_fs(spark, path)
    stream = fs.create(target)
    stream.write(file.getvalue())
    stream.close()
    spark.sparkContext.addFile(fs.makeQualified(target).toString())
    return name


def _file(merges_file: str | None) -> str:
    return merges_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _decode(ids: pa.ListArray, merges: Merges) -> pa.Array:
    """The tokens of every list with a space between them."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    tokens = merges.tokens.take(ids.flatten())
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " ")


def encode_texts(
    docs: DataFrame, merges_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Every row's id and its `ids`, the tokens of its whole text; if `with_decoded`, also the text that they
    stand for (see `decode_texts`) as `decoded`.

    `merges_file` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names. The strings of
    its special tokens become those tokens. Null, empty and blank texts have no tokens, repeated rows
    are repeated in the result, and an empty table gives an empty result.
    """
    merges_file = _file(merges_file)
    merges = load_merges(merges_file)
    words = frequent_words(docs, list(merges.specials), text_col)
    name = share_lexicon(docs.sparkSession, compile_lexicon(words, *merges.encode_words([w.decode() for w in words])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, lexicon = load_merges(merges_file), load_lexicon(SparkFiles.get(name))
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                ids = _encode(part["text"], merges, lexicon)
                texts = [_decode(ids, merges)] if with_decoded else []
                yield pa.record_batch([part["id"], ids, *texts], ["id", "ids", "decoded"][: 2 + with_decoded])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * with_decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, merges_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Every row's id and `decoded`, the text that its `ids` stand for: the tokens with a space between them.

    Null ids give null, and no ids an empty text.
    """
    merges_file = _file(merges_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([part["id"], _decode(part["ids"], load_merges(merges_file))], ["id", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, decoded string"
    return rows.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
