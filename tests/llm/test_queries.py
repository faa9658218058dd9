"""What the jobs over a folder of tables return, column by column, against plain Python on small made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mealstats.llm import queries
from tests.llm.rows import documents, odd_texts

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [
    "Released under the MIT License. See the GNU General Public License, the MIT-license and CC BY 4.0",
    "apache license apache license", "mit  licenses", "one line\none line\n\nother\none line", "a b c a b c d",
    "# * $ % & | < > é 😀", " ".join(f"w{i}" for i in range(60)), "x y z " * 40, " ", "same text", "same text",
]
DOCUMENTS = [(i, t) for i, t in odd_texts() if i is not None][:3] + [(5, "word " * 3000)] + list(enumerate(TEXTS, 100))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i, _ in DOCUMENTS]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(PAGES, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _by_id(frame):
    rows = frame.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, tables):
    rows, slots = _by_id(queries.document_shards(spark, tables)), defaultdict(list)
    for i, text in DOCUMENTS:
        r, data = rows[i], (text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 8 and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licenses(spark, tables):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rows = _by_id(queries.document_licenses(spark, tables))
    for i, text in DOCUMENTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        r, starts = rows[i], [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        labels = [x for x in r.labels.split(",") if x]
        assert labels == sorted(set(labels)) and {x for _, x in places} <= set(labels) and 0 <= r.score <= 1


LONG = "<p>é</p>" * 200
URLS = ["http://example.com/en/a", "https://WWW.Example.com/en/?q", "http://a.www.example.com/en/x", "http://example.com/e",
        "http://shop.net/es/", "http://net/fr/#x", "http://shop.net/de/", "no host", "http://xcom/", "ftp://b.org?x://c.com/", None]
PAGES = [(i, u, h) for i, (u, h) in enumerate(zip(URLS, [LONG, LONG, None, "", "short", "short", LONG + "x", LONG, " ", "é", "z" * 1000], strict=True))]


def test_archives(spark, tables):
    rows = _by_id(queries.page_archive_records(spark, tables))
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    for i, data in payloads.items():
        first = max(j for j, other in payloads.items() if other == data)
        again = len(data) >= 1000 and first != i
        r = rows[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))


def test_urls(spark, tables):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    rows = _by_id(queries.url_verdicts(spark, tables))
    for i, url, _ in PAGES:
        _, found, rest = (url or "").partition("://")
        host = re.split(r"[/?#]", rest)[0] if found else ""
        path = re.split(r"[?#]", rest[len(host) :])[0] if found else ""
        host = host.translate(SMALL)
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == rules[rule] if rule else rows[i].verdict in ("allow", "block")


def test_packing(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tables).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in DOCUMENTS:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            own = np.array(ids[at : at + r.length], "<u4")
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(own.tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_quality(spark, tables):
    rows = _by_id(queries.document_quality(spark, tables))
    for i, text in DOCUMENTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({at + k for at, w in enumerate(windows) if w in often for k in range(3)})
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (r.base_failed and r.kept)
