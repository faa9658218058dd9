import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealstats.llm import alignment
from mealstats.llm.alignment import align_tokenizers, groups_of, merge_path
from tests.llm.rows import documents, odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_cuts_divide_the_merge_evenly():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        i, j = merge_path(a, b, 7)
        for x, y in zip(i, j, strict=True):
            assert Counter(side for _, side in merged[: x + y]) == Counter({0: int(x), 1: int(y)})


@pytest.mark.parametrize("piece", [1, 2, 5, 1000])
def test_groups_do_not_depend_on_the_pieces(piece):
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = (np.append(np.unique(rng.integers(1, 80, 40)), 80) for _ in range(2))
        shared = sorted(set(a) & set(b))
        want = [[sum(s < end for s in shared) for end in ends] for ends in (a, b)]
        assert [g.tolist() for g in groups_of(a, b, piece)] == want


def _vocabularies():
    """Both tokenizers by other ways than the library's: ids and bytes of a text."""
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    # The signs that byte-level vocabularies write for bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)
    }
    byte_of = lambda piece: bytes([int(piece[3:5], 16)])
    return (
        lambda text: [(i, bytes(signs[c] for c in tokenizer.id_to_token(i)))
                      for i in tokenizer.encode(" " + text, add_special_tokens=False).ids],
        lambda text: [(i, byte_of(model.id_to_piece(i)) if model.is_byte(i) else
                       model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)],
    )


def _brute_force(texts):
    """The expected figures of every text, pair by pair."""
    encode_a, encode_b = _vocabularies()
    rows, in_docs = [], Counter()
    for text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if any(b"".join(x for _, x in side) != b" " + (text or "").encode() for side in (a, b)):
            a, b = [], []
        groups, i, j = [], 0, 0
        while i < len(a):
            part, ends = ([], []), [0, 0]
            while not ends[0] or ends[0] != ends[1]:
                side = 0 if ends[0] <= ends[1] else 1
                token = (a, b)[side][(i, j)[side]]
                i, j = i + (side == 0), j + (side == 1)
                part[side].append(token[0])
                ends[side] += len(token[1])
            groups.append(part)
        links = [(x, y) for p, q in groups for x in p for y in q]
        in_docs.update(set(links))
        told = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(told.encode()).hexdigest() if a else ""))
    highest = defaultdict(int)
    for (x, _), n in in_docs.items():
        highest[x] = max(highest[x], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(in_docs[p] == highest[p[0]] for p in links),
         sum(in_docs[p] for p in links), told)
        for n_a, n_b, n_groups, links, told in rows
    ]


def test_figures_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "Theth", "naïve", "straße", "12345", "日本語", "😀😀", "x=y;", "\t", "\n\n", "  ", "ing", "unaligned"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(120)]
    texts += ["a <|endoftext|> b <s> c", "under▁line", "<0x41>", " lead", "trail ", "é", "=" * 500, " x"]
    texts += [None, "", " ", texts[0], texts[0]]
    docs = documents(spark, list(enumerate(texts))).repartition(3)
    docs = docs.withColumns({"block": F.lit("x"), "pairs": F.lit(1), "id": F.lit(2)})
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    got = {r.doc_id: r for r in align_tokenizers(docs).collect()}
    assert len(got) == len(texts)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for i, want in enumerate(_brute_force(texts)):
        assert tuple(got[i][c] for c in columns) == want, texts[i]


def test_odd_rows(spark):
    rows = align_tokenizers(documents(spark, odd_texts())).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in odd_texts())
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].n_a == by_id[2].n_links == 0 and by_id[2].groups_sha256 == ""
    assert by_id[5].n_groups >= 30_000 and by_id[6].n_links > 0
    assert align_tokenizers(documents(spark, [])).count() == 0
