"""Shuffling a corpus into training shards in two passes over storage.

Pass one scatters every record by a seeded hash into buckets small enough for one task's memory.
Pass two shuffles each bucket with Fisher-Yates and writes it, so the whole shard ends up in a
random order although no task ever holds more than one bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bucket counts above this are joined by a shuffle instead of being sent to every task.
BROADCAST_MAX_BUCKETS = 100_000


def shard_of(key: Column, shards: int) -> Column:
    """The shard of `key` among `shards`: the one for which the hash of (key, shard) is highest.

    With one shard more, a key either stays or moves into the new shard. A null key has a shard
    like any other value.
    """
    best = F.greatest if shards > 1 else (lambda c: c)
    scores = [F.struct(F.xxhash64(key, F.lit(s)).alias("score"), F.lit(s).alias("shard"))
              for s in range(shards)]
    return best(*scores)["shard"]


def write_shuffled_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write `docs` to `folder` as `shards` shuffled Parquet shards and return the written rows.

    The result has the input row as struct `row` (so no column name can clash), its `shard`
    and its `slot`, the gapless place from 0 in the shard's shuffled order. `bucket_bytes` is the
    text held by one task at a time. The id and the shard count alone decide the shard.

    Null ids share one shard, a null text is an empty record, repeated rows are all kept, and an
    empty table gives empty shards. Copies of one row fall into one bucket.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.select(
        F.struct("*").alias("row"),
        shard_of(F.col(id_col), shards).alias("shard"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("scatter"),
    ).withColumn("bucket", F.pmod("scatter", F.lit(buckets)))

    def shuffle_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        # A fixed order first: a task that runs again after a lost executor shuffles alike.
        order = np.argsort(rows["scatter"].to_numpy(), kind="stable")
        rng = np.random.default_rng([seed, key[0].as_py(), key[1].as_py()])
        rows = rows.take(order[rng.permutation(len(order))])
        return rows.drop_columns("scatter").append_column(
            "place", pa.array(np.arange(len(order), dtype=np.int64))
        )

    schema = T.StructType(
        [f for f in scattered.schema if f.name != "scatter"] + [T.StructField("place", T.LongType())]
    )
    # As many tasks as buckets, so that what one task reads does not grow with the corpus.
    (
        scattered.repartition(shards * buckets, "shard", "bucket")
        .groupBy("shard", "bucket")
        .applyInArrow(shuffle_bucket, schema)
        .sortWithinPartitions("shard", "bucket", "place")
        .write.partitionBy("shard")
        .parquet(folder)
    )
    return read_shards(spark, folder, schema, shards * buckets)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType, buckets: int) -> DataFrame:
    """The rows under `folder` with their slot: rows of earlier buckets plus the place in its own."""
    rows = spark.read.schema(schema).parquet(folder)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")
    )
    if buckets <= BROADCAST_MAX_BUCKETS:
        starts = F.broadcast(starts)
    return rows.join(starts, ["shard", "bucket"]).select(
        "row", "shard", (F.col("first") + F.col("place")).alias("slot")
    )
