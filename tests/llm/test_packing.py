import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealstats.llm.packing import load_encoding, pack_documents, plan_windows
from tests.llm.rows import documents, odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_plan_places_every_length_once(counts):
    used = defaultdict(int)
    for mix in plan_windows(counts, 64):
        assert sum(mix.lengths) <= 64 and mix.windows > 0
        for n in mix.lengths:
            used[n] += mix.windows
    assert used == counts


def test_plan_fills_windows():
    rng = np.random.default_rng(1)
    counts = dict(zip(*np.unique(rng.integers(1, 1025, 5000), return_counts=True), strict=True))
    counts = {int(k): int(v) for k, v in counts.items()}
    windows = sum(m.windows for m in plan_windows(counts, 1024))
    assert sum(k * v for k, v in counts.items()) > 0.995 * 1024 * windows


def test_tokens_equal_those_of_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    encoding = load_encoding(f"{FOLDER}/byte_bpe_50k.tiktoken")
    texts = [t or "" for _, t in odd_texts()] + [
        "It's we'll  two  spaces\n\n x\t", "a<|endoftext|>b", "¿Qué? Straße 12345 ###!!!", " " * 5000 + "x",
    ]
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_cover_documents_and_sequences_have_no_gap(spark):
    texts = odd_texts() + [(100 + i, "some words " * (i % 37)) for i in range(300)]
    docs = documents(spark, texts).withColumns({"length": F.lit("x"), "offset": F.lit("y"), "start": F.lit(0)})
    rows = pack_documents(docs, window=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts if i != 4)
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 4:
            whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    joined = []
    for parts in whole.values():
        parts.sort()
        ids = [i for _, part, _ in parts for i in part]
        assert [p[0] for p in parts] == list(range(0, len(ids), 64))
        assert {p[2] for p in parts} == {len(ids)}
        joined.append(ids)
    assert sorted(joined) == want
    assert sum(r.doc_id == 4 for r in rows) == 2
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) > 0.98 * 64 * len(sequences)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0
