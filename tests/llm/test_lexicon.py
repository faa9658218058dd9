import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealstats.llm import lexicon
from mealstats.llm.lexicon import Lexicon, compile_lexicon, decode_texts, encode_texts, load_merges
from tests.llm.rows import documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=6), max_size=60), st.lists(st.binary(min_size=1, max_size=6), max_size=30))
def test_lexicon_finds_its_words_only(words, others):
    words = sorted(words)
    ids = np.arange(len(words) * 2)
    compiled = Lexicon(compile_lexicon(words, ids, np.full(len(words), 2)))
    asked = [*words, *others]
    found = compiled.find(np.frombuffer(b"".join(asked), np.uint8), np.append(0, np.cumsum([len(w) for w in asked])).astype(int))
    assert found.tolist() == [words.index(w) if w in words else -1 for w in asked]
    assert [compiled.ids[compiled.offsets[i]] for i in range(len(words))] == [2 * i for i in range(len(words))]


def test_endings_are_shared():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump") for b in (b"ing", b"ed", b"s"))
    # The start, three states inside "jump", three that "walk" and "talk" share, and five from the stems on.
    assert compile_lexicon(words, np.arange(9), np.ones(9, int))[1] == 1 + 3 + 3 + 5


ODD = [
    "Café naïve ΑΣ ΣΑΣ İstanbul ﬁ Å K", "it's we'll THEY'RE o'clock 'S", "12345 ½ ² ٣٤", "a<|endoftext|>b <|startoftext|>",
    "<|ENDOFTEXT|> <|endoftext|", " wide　spaces\x85here\x1cnot\x0bhere", "é ́x", "日本語 😀😀😀 👩‍👩‍👧", "x" * 5000,
    "ab" * 999, "...!!!???", "\x00\x01", "a b", "ǅ ǆ", "한국어 한국어", "=" * 777,
]


def _want(texts):
    tokenizer = Tokenizer.from_file(FILE)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(i, tokenizer.decode(i, skip_special_tokens=False)) for i in ids]


@pytest.mark.parametrize("words", [0, 20, 50_000])
def test_ids_and_texts_equal_those_of_the_tokenizer(spark, monkeypatch, words):
    monkeypatch.setattr(lexicon, "LEXICON_WORDS", words)
    monkeypatch.setattr(lexicon, "SLICE_BYTES", 2000)
    rng = random.Random(1)
    known = ["the", "The", "Unbelievable,", "thorre", "ndernt.", "été", "(x)", "e-mail", "Straße", *ODD]
    texts = [*ODD, None, "", *(rng.choice([" ", "\n", " \t"]).join(rng.choices(known, k=rng.randrange(30))) for _ in range(60))]
    docs = documents(spark, list(enumerate(texts))).repartition(3).withColumns({"id": F.lit("x"), "ids": F.lit(1)})
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_texts(docs, with_decoded=True).collect()}
    want = _want(texts)
    for i, text in enumerate(texts):
        assert got[i] == want[i], text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Z", "C"]), min_size=1, max_size=12), min_size=1, max_size=8))
def test_any_words_are_merged_exactly(words):
    ids, counts = load_merges(FILE).encode_words(words)
    assert len(counts) == len(words)
    assert ids.tolist() == _want([" ".join(words)])[0][0]


def test_stored_ids_are_decoded(spark):
    stored = spark.createDataFrame([(1, [320, 49407]), (2, []), (3, None)], "doc_id bigint, ids array<int>")
    tokenizer = Tokenizer.from_file(FILE)
    want = {1: tokenizer.decode([320, 49407], skip_special_tokens=False), 2: "", 3: None}
    assert {r.doc_id: r.decoded for r in decode_texts(stored).collect()} == want


def test_odd_rows(spark):
    got = encode_texts(documents(spark, odd_texts())).collect()
    assert sorted((str(r.doc_id), len(r.ids)) for r in got) == sorted(
        (str(i), len(ids)) for (i, _), (ids, _) in zip(odd_texts(), _want([t for _, t in odd_texts()]), strict=True)
    )
    assert encode_texts(documents(spark, [])).count() == 0
