"""Writing and reading WARC archives compressed record by record with Zstandard.

An archive file starts with a skippable frame that holds the compression dictionary. Every record
then is one Zstandard frame, so a reader can decode, check or skip records one at a time. Files
are written by Spark's text writer, which commits whole files only: each frame is a row and the
row separator is an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.llm.storage import saved

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame: magic number 0x184D2A50 and length 0, little-endian.
SEPARATOR = "P*M\x18\0\0\0\0"
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
# High halves of record ids, for pages with an id and without one.
WITH_ID, WITHOUT_ID = 0x70616765, 0x6E756C6C
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = (
    "page_id bigint, target_uri string, record_type string, payload_bytes bigint,"
    " payload_digest string, refers_to bigint, payload binary"
)


class BadArchive(ValueError):
    """An archive that breaks the format: the message names the byte offset of the frame."""


def _record_id(page_id: int | None) -> str:
    high, low = (WITHOUT_ID, 0) if page_id is None else (WITH_ID, page_id & (2**64 - 1))
    return f"<urn:uuid:{UUID(int=high << 64 | low)}>"


def _page_id(record_id: str) -> int | None:
    value = UUID(record_id.removeprefix("<urn:uuid:").removesuffix(">")).int
    low = value & (2**64 - 1)
    return None if value >> 64 == WITHOUT_ID else low - (low >> 63 << 64)


def make_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None
) -> bytes:
    """One response record, or a revisit record without payload if `refers_to` is given.

    The HTTP header of either kind states the length of the full payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        safe = "".join(f"%{ord(c):02X}" if ord(c) < 33 else c for c in url)
        headers.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; ValueError if its headers, lengths or digest are wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"unknown version {version[:20]!r}")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    kind, length = fields["warc-type"], int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content length {length} does not fit a record of {len(rest) - 4} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    http_fields = dict(x.lower().split(b":", 1) for x in http.split(b"\r\n")[1:])
    size = int(http_fields[b"content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("the payload does not match its length or digest")
    refers_to = fields.get("warc-refers-to")
    return {
        "page_id": _page_id(fields["warc-record-id"]), "target_uri": fields.get("warc-target-uri"),
        "record_type": kind, "payload_bytes": size, "payload_digest": digest,
        "refers_to": None if refers_to is None else _page_id(refers_to),
        "payload": payload if kind == "response" else None,
    }


def read_records(archive: bytes) -> Iterator[dict]:
    """Decode the records of one archive file, one frame after the other."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise BadArchive(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC:
                if at:
                    raise BadArchive(f"dictionary at byte {at} instead of the start")
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size]))
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        start, parts = at, []
        try:
            while not decoder.eof and at < len(view):
                parts.append(decoder.decompress(view[at : at + 16384]))
                at = min(at + 16384, len(view)) - len(decoder.unused_data)
            if not decoder.eof:
                raise ValueError("the frame is cut off")
            yield parse_record(b"".join(parts))
        except (ValueError, KeyError, zstandard.ZstdError) as e:
            raise BadArchive(f"frame at byte {start}: {e}") from e


def _dictionary(pages: DataFrame, html_col: str, sample: int, size: int) -> bytes:
    """A dictionary trained on at most `sample` pages of at most 64 KB, or made of their text."""
    text = F.col(html_col)
    rows = pages.select(text.alias("html")).where(F.octet_length("html").between(1, 65536))
    payloads = [r.html.encode("utf-8", "surrogatepass") for r in rows.limit(sample).collect()]
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too similar pages to train on
        return (b"".join(payloads) + make_record(0, "", b"", "", None))[-size:]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1000,
    dictionary_sample: int = 500,
    dictionary_bytes: int = 32768,
) -> None:
    """Write one record per page to archive files under `folder`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the largest id
    is a response and the others are revisits of it. A null payload is empty, a null url gives no
    target URI, a page without an id never is revisited, and an empty table gives no records.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    newest = saved(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies"))
        .where("copies > 1 AND newest IS NOT NULL")
        .drop("copies"),
        "repeated_payloads",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    rows = rows.join(newest, "digest", "left").withColumn("refers_to", refers).drop("newest")
    dictionary = _dictionary(pages, html_col, dictionary_sample, dictionary_bytes)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True
        )
        out = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for row in zip(*(batch[c] for c in columns), strict=True):
                out.append(compressor.compress(make_record(*(v.as_py() for v in row))))
            yield pa.record_batch([pa.array(out, pa.binary())], ["frame"])
            out = []
        if out:
            yield pa.record_batch([pa.array(out, pa.binary())], ["frame"])

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    (
        rows.select(*columns)
        .mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record under `folder` back, checking headers, lengths and payload digests.

    Revisit records have the length and digest of the full payload but a null `payload`; without
    `payloads` it is null everywhere. A file that breaks the format fails the read.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        held = 0
        for batch in batches:
            for archive in batch["content"]:
                for record in read_records(archive.as_buffer()):
                    if not payloads:
                        record["payload"] = None
                    found.append(record)
                    held += 200 + len(record["payload"] or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ])
    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(records, RECORD_COLUMNS)
