"""From raw documents to packed training sequences, stage by stage.

`run(spark, tables_dir)` reads `documents`, `labels` and `benchmark` under `tables_dir`. Every stage
takes what the one before has kept, and is written to storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.llm.benchmarks import without_benchmark_items
from mealstats.llm.lines import without_repeated_chunks
from mealstats.llm.minhash import without_near_duplicates
from mealstats.llm.packing import pack_documents
from mealstats.llm.quality import judge_quality, rules_from_labels
from mealstats.llm.storage import saved


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the rules learned from `labels` find bad."""
    rules = rules_from_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge_quality(docs, rules).where("kept").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; `n_chars` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return without_repeated_chunks(docs).select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of `benchmark`."""
    return without_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents, with their token ids, into sequences of 1,024 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", drop_bad_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
