import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from mealstats.llm import warc

PAGES = "page_id bigint, url string, html string"


def _read(spark, folder):
    return sorted(warc.read_archives(spark, folder).collect(), key=lambda r: (r.page_id is None, r.page_id))


def test_round_trip_with_revisits(spark, tmp_path):
    long, other = "é" * 600, "b" * 999
    pages = [(i, f"http://a/{i}", f"<p>{i}</p>" * i) for i in range(60)]
    pages += [(100, None, long), (101, "http://x/\r\ny z", long), (102, "u", long), (103, "", other),
              (104, "u", other), (105, "u", None), (-7, "u", ""), (None, "u", long)]
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), folder)
    got = {r.page_id: r for r in _read(spark, folder)}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page_id != 102
        assert (r.record_type, r.refers_to) == (("revisit", 102) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert got[101].target_uri == "http://x/%0D%0Ay%20z"
    for file in (tmp_path / "warc").glob("part-*"):
        assert file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"


def test_empty_table_and_clashing_columns(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "h" * 2000)] * 3, PAGES).withColumn("digest", F.lit("x"))
    warc.write_archives(pages, str(tmp_path / "a"))
    assert [r.record_type for r in _read(spark, str(tmp_path / "a"))] == ["response"] * 3
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_broken_archives_are_refused():
    """The records here are corrupted on purpose."""
    good = warc.make_record(1, "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None)
    pack = zstandard.ZstdCompressor().compress
    assert [r["payload"] for r in warc.read_records(pack(good) + pack(good))] == [b"abc"] * 2
    for bad in (pack(good.replace(b"abc", b"abd")), pack(good[:-1]), pack(good)[:-3],
                pack(good.replace(b"WARC/1.1", b"WARC/9.9")), b"junk", b"junk and more junk"):
        with pytest.raises(warc.BadArchive):
            list(warc.read_records(pack(good) + bad))
