from collections import defaultdict

from pyspark.sql import functions as F

from mealstats.llm.sharding import shard_of, write_shuffled_shards
from tests.llm.rows import documents, odd_texts


def _shards(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append((r.slot, r.row.doc_id, r.row.text))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in found.items()}


def test_every_row_gets_one_gapless_slot_in_random_order(spark, tmp_path):
    texts = [(i, f"text {i} " * (i % 9)) for i in range(800)]
    docs = documents(spark, texts)
    out = write_shuffled_shards(docs, str(tmp_path / "a"), 4, bucket_bytes=2000).collect()
    assert sorted((r.row.doc_id, r.row.text) for r in out) == sorted(texts)
    shards = _shards(out)
    assert set(shards) == {0, 1, 2, 3}
    for rows in shards.values():
        assert [r[0] for r in rows] == list(range(len(rows)))
        ids = [r[1] for r in rows]
        rising = sum(a < b for a, b in zip(ids, ids[1:], strict=False))
        assert 0.3 < rising / len(ids) < 0.7
    again = write_shuffled_shards(
        docs.repartition(7), str(tmp_path / "b"), 4, bucket_bytes=2000
    ).collect()
    assert _shards(again) == shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).select(shard_of(F.col("id"), 8).alias("a"), shard_of(F.col("id"), 9).alias("b"))
    moved = [r for r in rows.collect() if r.a != r.b]
    assert {r.b for r in moved} == {8}
    assert 400 < len(moved) < 720


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    docs = documents(spark, odd_texts()).withColumns({"shard": F.lit("s"), "slot": F.lit(1), "row": F.lit(2)})
    out = write_shuffled_shards(docs, str(tmp_path / "a"), 2).collect()
    assert len(out) == len(odd_texts())
    assert {r.row.shard for r in out} == {"s"}
    assert write_shuffled_shards(docs.limit(0), str(tmp_path / "b"), 2).count() == 0
