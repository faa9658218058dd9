"""Finding licence texts and licence statements in documents.

Licence templates are indexed by word and position. A document is scanned for each template's
rarest words (those with the highest IDF over the corpus); an occurrence of such a word says where
in the document the template would start, and occurrences that agree on the start are one
candidate. A candidate counts if the template's mandatory key phrases stand at their places and
enough of its other words do. In longer wordings a place may be a few words off, so that inserted
or missing words do not hide them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many words a longer wording may have gained or lost before any of its words.
SLIP = 3
# On UTF-8 bytes: ASCII letters and digits, and everything outside ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Template:
    """A licence wording. `keys` are phrases of `text` that must all be there, word for word."""

    label: str
    text: str
    keys: tuple[str, ...]
    statement: bool = False


# Short statements that name a licence; each is its own key phrase.
STATEMENTS = tuple(
    Template(label, phrase, (phrase,), True)
    for phrase, label in (
        ("gnu general public license", "gpl"),
        ("apache license", "apache"),
        ("cc by", "cc-by"),
        ("mit license", "mit"),
    )
)
# Opening sentences and common statements of public licences, with the phrases that tell them apart.
WORDINGS = (
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software and associated documentation files", ("free of charge to any person",)),
    Template("apache-text", "licensed under the apache license version 2 0 the license you may not use "
             "this file except in compliance with the license",
             ("apache license version 2 0", "except in compliance with the license")),
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under "
             "the terms of the gnu general public license as published by the free software foundation",
             ("gnu general public license as published by",)),
    Template("lgpl", "gnu lesser general public license", ("gnu lesser general public license",)),
    Template("agpl", "gnu affero general public license", ("gnu affero general public license",)),
    Template("gpl-3.0", "gnu general public license version 3", ("gnu general public license version 3",)),
    Template("apache-2.0", "apache license version 2 0", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license v 2 0",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
             "without fee is hereby granted provided that the above copyright notice and this permission "
             "notice appear in all copies", ("for any purpose with or without fee",)),
    Template("zlib", "permission is granted to anyone to use this software for any purpose including "
             "commercial applications and to alter it and redistribute it freely subject to the following "
             "restrictions", ("permission is granted to anyone to use this software",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
    Template("epl-2.0", "this program and the accompanying materials are made available under the terms of "
             "the eclipse public license 2 0", ("eclipse public license 2 0",)),
    Template("bsl-1.0", "distributed under the boost software license version 1 0",
             ("boost software license version 1 0",)),
    Template("cc-by-nc", "cc by nc", ("cc by nc",)),
    Template("cc-by-sa", "cc by sa", ("cc by sa",)),
    Template("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)
TEMPLATES = STATEMENTS + WORDINGS


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text given in UTF-8, with A to Z in lower case; none for null."""
    return WORD.findall(text.lower()) if text else []


def word_frequencies(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> tuple[int, Counter]:
    """The number of documents, and of those holding each word of `vocabulary`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found[None] += batch.num_rows
            for text in batch["text"].to_pylist():
                found.update(vocabulary.intersection(words_of(text)))
        rows = [{"word": w, "docs": n} for w, n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("word", pa.binary()), ("docs", pa.int64())]))

    rows = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = rows.mapInArrow(count, "word binary, docs bigint").groupBy("word").agg(F.sum("docs"))
    found = Counter({None if w is None else bytes(w): n for w, n in counts.collect()})
    return found.pop(None, 0), found


class PositionalIndex:
    """Postings (template, position) of the `rare` highest-IDF words of every template."""

    def __init__(self, templates: tuple[Template, ...], docs: int, frequency: Counter, rare: int) -> None:
        self.templates = templates
        self.words = [words_of(t.text.encode()) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.keys: list[list[tuple[int, list[bytes]]]] = []
        self.slips = []
        for k, words in enumerate(self.words):
            idf = {w: math.log((docs + 1) / (frequency[w] + 1)) for w in words}
            needed, keys = set(), []
            for phrase in map(str.encode, templates[k].keys):
                key = words_of(phrase)
                at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
                needed.update(range(at, at + len(key)))
                keys.append((at, key))
            self.keys.append(keys)
            self.slips.append(SLIP if len(needed) < len(words) else 0)
            # Key words come first: a match holds all of them, so none can be missed.
            order = sorted({words[i] for i in needed}, key=lambda w: (-idf[w], w))
            for w in order[:rare]:
                self.postings[w] += [(k, i) for i, x in enumerate(words) if x == w]

    def matches(self, words: list[bytes], min_share: float) -> Iterator[tuple[int, int, float]]:
        """(template, start, share of its words in place) for each match, by template and start.

        Of starts so close that they see the same words, the one with the largest share counts.
        """
        starts = {
            (k, i - at)
            for i, w in enumerate(words) if w in self.postings
            for k, at in self.postings[w]
        }
        best = None
        for k, start in sorted(starts):
            share = self._share(k, words, start)
            if not share or share < min_share:
                continue
            if best and best[0] == k and start - best[1] <= 2 * self.slips[k]:
                best = max(best, (k, start, share), key=lambda m: m[2])
                continue
            if best:
                yield best
            best = k, start, share
        if best:
            yield best

    def _share(self, k: int, words: list[bytes], start: int) -> float:
        """The share of template `k`'s words that stand near their places; 0 if a key phrase does not."""
        slip, template = self.slips[k], self.words[k]
        for at, key in self.keys[k]:
            places = range(max(0, start + at - slip), start + at + slip + 1)
            if not any(words[p : p + len(key)] == key for p in places):
                return 0.0
        near = (words[max(0, start + i - slip) : max(0, start + i + slip + 1)] for i in range(len(template)))
        return sum(w in there for w, there in zip(template, near, strict=True)) / len(template)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[Template, ...] = TEMPLATES,
    rare: int = 3,
    min_share: float = 0.6,
) -> DataFrame:
    """One row per document: id, `n_words` and `matches`, an array of (label, statement, start, share).

    `start` counts words from 0 (below 0 where a wording's beginning is cut off). Null and empty
    texts have no words and no matches, repeated rows each get their own result, and an empty
    table gives an empty result.
    """
    vocabulary = {w for t in templates for w in words_of(t.text.encode())}
    index = PositionalIndex(templates, *word_frequencies(docs, text_col, vocabulary), rare)
    match = pa.struct([("label", pa.string()), ("statement", pa.bool_()), ("start", pa.int64()),
                       ("share", pa.float64())])

    @F.arrow_udf(
        "struct<n_words:bigint,matches:array<struct<label:string,statement:boolean,start:bigint,share:double>>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in texts.to_pylist():
            words = words_of(text)
            counts.append(len(words))
            found.append([
                {"label": templates[k].label, "statement": templates[k].statement, "start": start,
                 "share": share}
                for k, start, share in index.matches(words, min_share)
            ])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(found, pa.list_(match))], ["n_words", "matches"]
        )

    rows = docs.select(F.col(id_col), scan(F.col(text_col).cast("binary")).alias("found"))
    return rows.select(id_col, "found.n_words", "found.matches")
