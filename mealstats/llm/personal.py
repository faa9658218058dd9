"""Finding personal data: emails, IP addresses, card and phone numbers.

Patterns find the well-formed cases. A character-level bidirectional LSTM with a CRF, trained on
labelled spans, adds those written in other ways: numbers without `+` or with other signs between their
digits, addresses with "at" and "dot" spelled out. It learns them from the patterns' own matches, rewritten in
such ways. It reads overlapping windows; every character takes its tag from the window in which it is most
central, and spans are read off the whole document. Personal data of these kinds holds a digit, an `@` or the
letters "dot", so windows without any of these hold none.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealstats.llm.tagger import PAD, Tagger, encode

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end (exclusive)
WINDOW, STRIDE = 64, 32

_SIGN = re.compile(r"[0-9@]|dot", re.IGNORECASE)
_SPELLED = re.compile(r"\w\W*(?:@|\bat\b)\W*\w.*(?:\.|\bdot\b)\W*\w", re.IGNORECASE | re.DOTALL)
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    other = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(other)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then by place; matches of one kind do not overlap."""
    if not _SIGN.search(text):
        return []
    found = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for kind, pattern, low, high in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that hold a digit, `@` or "dot", and their characters.

    Windows begin half a stride before the text, so that every character is central in one.
    """
    codes = encode(text)
    small = np.append(codes | 32, [0, 0])
    dot = (small[:-2] == ord("d")) & (small[1:-1] == ord("o")) & (small[2:] == ord("t"))
    signs = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64) | dot)
    last = (signs + STRIDE // 2) // STRIDE
    numbers = np.unique(np.concatenate([last - i for i in range(WINDOW // STRIDE)]))
    starts = numbers[numbers >= 0] * STRIDE - STRIDE // 2
    padded = np.full(len(codes) + 2 * WINDOW, PAD, np.int16)
    padded[WINDOW : WINDOW + len(codes)] = codes
    return starts, padded[WINDOW + starts[:, None] + np.arange(WINDOW)]


def _tags(size: int, spans: list[Span]) -> np.ndarray:
    """Tag 0 outside of spans, 1 + 2 * kind at the start of one and the next number inside."""
    tags = np.zeros(size, np.int8)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _spans(tags: np.ndarray) -> list[Span]:
    """The spans that a document's tags describe."""
    kind, starts = (tags + 1) // 2, tags % 2 == 1
    borders = np.flatnonzero((kind[1:] != kind[:-1]) | starts[1:]) + 1
    edges = [0, *borders.tolist(), len(tags)]
    return [(int(kind[a]) - 1, a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b and kind[a]]


def labelled_windows(docs: DataFrame, text_col: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most `limit` different windows with tags from `pattern_spans`, up to half of them with a span.

    Windows are dealt to slots by a hash of their text, and the one with the smallest hash
    stays in each; tasks do so on their own first, so that the choice does not depend on them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[int, bytes, bytes]] = {}
        for batch in batches:
            for text in batch["text"].to_pylist():
                if not _SIGN.search(text):
                    continue
                starts, windows = _windows(text)
                tags = np.zeros(len(text) + 2 * WINDOW, np.int8)
                tags[WINDOW : WINDOW + len(text)] = _tags(len(text), pattern_spans(text))
                for start, window in zip(starts, windows, strict=True):
                    codes = window.astype("<i2").tobytes()
                    own = tags[WINDOW + start : 2 * WINDOW + start]
                    order, slot = divmod(xxhash.xxh3_64_intdigest(codes) >> 1, max(1, limit // 2))
                    slot = 2 * slot + bool(own.any())
                    if slot not in best or order <= best[slot][0]:
                        row = (order, codes, own.tobytes())
                        best[slot] = min(row, best.get(slot, row))
        order, codes, own = zip(*best.values(), strict=True) if best else ((), (), ())
        yield pa.record_batch(
            [pa.array(best, pa.int64()), pa.array(order, pa.int64()), pa.array(codes, pa.binary()),
             pa.array(own, pa.binary())],
            ["slot", "order", "codes", "tags"],
        )

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = texts.mapInArrow(cut, "slot bigint, order bigint, codes binary, tags binary")
    chosen = rows.groupBy("slot").agg(F.min(F.struct("order", "codes", "tags")).alias("best"))
    found = sorted(chosen.select("best.*").collect())
    codes = np.frombuffer(b"".join(bytes(r.codes) for r in found), "<i2").reshape(-1, WINDOW)
    return codes, np.frombuffer(b"".join(bytes(r.tags) for r in found), np.int8).reshape(-1, WINDOW)


def rewritten(kind: int, text: str, rng: random.Random) -> str:
    """Personal data as people write it to be read by people only, or without thinking of patterns."""
    if kind == 0:
        name, host = text.split("@", 1)
        left, right = rng.choice(["  ", "()", "[]", "{}"])
        around = rng.choice(["", " "]) if left != " " else ""
        sign = lambda word: f"{around}{left}{word}{right}{around}"
        return rng.choice([f"{name} @ {host}", name + sign("at") + host.replace(".", sign("dot"))])
    if kind == 1:
        return text.replace(".", rng.choice(["[.]", " . ", "(.)", " dot "]))
    digits = _NO_DIGIT.sub("", text)
    if kind == 2:
        return rng.choice([".", "/", "_", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    parts, rest = [rng.choice(["", "0", "00"]) + digits[: rng.randrange(1, 4)]], digits[3:]
    while rest:
        size = rng.randrange(2, 5) if len(rest) > 5 else len(rest)
        parts, rest = [*parts, rest[:size]], rest[size:]
    return rng.choice([" ", "-", ".", "/"]).join(parts)


def with_rewritten(windows: np.ndarray, tags: np.ndarray, copies: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The windows, and for each span that lies inside one `copies` windows in which it is rewritten."""
    rng, codes, labels = random.Random(0), [windows], [tags]
    for window, own in zip(windows, tags, strict=True):
        for kind, start, end in _spans(own) if own.any() else []:
            if start == 0 or end == WINDOW:
                continue
            text = "".join(map(chr, window[start:end]))
            for _ in range(copies):
                new = encode(rewritten(kind, text, rng))
                # What does not fit goes at the side that has more.
                first = max(0, min(start, start + len(new) + (WINDOW - end) - WINDOW))
                line = np.concatenate([window[first:start], new, window[end:], np.full(WINDOW, PAD, window.dtype)])
                told = np.concatenate([own[first:start], _tags(len(new), [(kind, 0, len(new))]), own[end:], np.zeros(WINDOW, own.dtype)])
                codes.append(line[None, :WINDOW])
                labels.append(told[None, :WINDOW])
    return np.concatenate(codes), np.concatenate(labels)


def train_tagger(windows: np.ndarray, tags: np.ndarray, epochs: int = 8) -> Tagger:
    """A tagger fitted to labelled windows."""
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.train(windows, tags, epochs)
    return tagger


def _plausible(span: Span, text: str) -> bool:
    """Whether a span that the tagger found is not cut out of a longer number and can be real."""
    kind, start, end = span
    if text[max(start - 1, 0) : start].isdecimal() or text[end : end + 1].isdecimal():
        return False
    inside = text[start:end]
    digits = _NO_DIGIT.sub("", inside)
    if kind == 0:
        return bool(_SPELLED.search(inside))
    if kind == 1:
        parts = re.findall(r"[0-9]{1,9}", inside)
        return len(parts) == 4 and all(int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 8 <= len(digits) <= 15


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in whole texts."""
    parts = [_windows(t) if _SIGN.search(t) else None for t in texts]
    codes = [p[1] for p in parts if p]
    if not codes:
        return [[] for _ in texts]
    codes = np.concatenate(codes)
    decoded = np.concatenate([tagger.decode(codes[i : i + 2048]) for i in range(0, len(codes), 2048)])
    middle, out, at = slice(STRIDE // 2, STRIDE // 2 + STRIDE), [], 0
    for text, part in zip(texts, parts, strict=True):
        if not part:
            out.append([])
            continue
        starts = part[0] + STRIDE // 2
        tags = np.zeros(len(text) + WINDOW, np.int8)
        tags[starts[:, None] + np.arange(STRIDE)] = decoded[at : at + len(starts), middle]
        at += len(starts)
        found = []
        for kind, start, end in _spans(tags[: len(text)]):
            inside = text[start:end]
            start, end = start + len(inside) - len(inside.lstrip()), end - len(inside) + len(inside.rstrip())
            if _plausible((kind, start, end), text):
                found.append((kind, start, end))
        out.append(found)
    return out


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
]))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_windows: int = 2000
) -> DataFrame:
    """One row per document: its id, `patterns` and `tagged`, arrays of (kind, start, end).

    Places count code points. `tagged` has what only the tagger finds, none of it overlapping
    `patterns`. The tagger is trained on at most `training_windows` windows of `docs`. Null and empty
    texts have no spans, repeated rows each get theirs, and an empty table gives an empty result.
    """
    windows, tags = labelled_windows(docs, text_col, training_windows)
    tagger = train_tagger(*with_rewritten(windows, tags)) if tags.any() else None
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(T.StructType([T.StructField("patterns", SPANS), T.StructField("tagged", SPANS)]))
    def find(column: pa.Array) -> pa.Array:
        patterns, added = [], []
        for at in range(0, len(column), 500):
            texts = [t or "" for t in column.slice(at, 500).to_pylist()]
            sure = [pattern_spans(t) for t in texts]
            more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
            for known, spans in zip(sure, more, strict=True):
                taken = sorted((start, end) for _, start, end in known)
                free = [s for s in spans if not _overlaps(taken, s)]
                patterns.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in known])
                added.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(free)])
        return pa.StructArray.from_arrays([pa.array(patterns, kind), pa.array(added, kind)], ["patterns", "tagged"])

    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(
        id_col, "found.patterns", "found.tagged"
    )


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    return any(a < span[2] and span[1] < b for a, b in taken)
