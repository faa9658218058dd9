"""Landing raw files into tables, and merging keyed batches, so that reruns change nothing.

Two kinds of table are kept as plain Parquet folders:

* Appended fact tables (purchases, order lines). Each source file lands in a partition of its
  own, named by a hash of the file's path, and the write replaces only the partitions it
  produces. Loading a file again rewrites its partition with the same rows, so a rerun adds
  nothing, and a failed run leaves earlier partitions as they were.
* Keyed tables (members, runner assignments). A merge reads the current version, replaces the
  rows whose key appears in the batch, adds the new keys, and writes the result as the next
  version folder; readers take the newest version whose write completed. A failed merge leaves
  the current version untouched and re-applying a batch yields the same rows.

Every file is checked against the declared schema before anything is written; a file whose
columns differ is refused.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealstats.plans.storage import exists, hadoop_fs, list_dirs
from mealstats.sources.tables import SchemaMismatch, check_schema

SOURCE_COL = "source_file"
FOOTER_CHECK_THREADS = 16
VERSION_PREFIX = "version="


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """`path` itself if it is a file, else the Parquet files in the folder and its sub-folders."""
    fs, hpath = hadoop_fs(spark, path)
    if fs.getFileStatus(hpath).isFile():
        return [path]
    found, listed = [], fs.listFiles(hpath, True)
    while listed.hasNext():
        file = listed.next().getPath().toString()
        inside = file.rpartition(hpath.getName())[2].split("/")
        # Names that begin with "_" or "." are those of unfinished or auxiliary files.
        if file.endswith(".parquet") and not any(part[:1] in ("_", ".") for part in inside):
            found.append(file)
    return sorted(found)


def refused_files(spark: SparkSession, files: Sequence[str], schema: T.StructType) -> dict[str, str]:
    """The files whose own columns are not exactly those of `schema`, and what is wrong with each."""

    def problem(f: str) -> str | None:
        try:
            check_schema(spark.read.parquet(f).schema, schema, f)
        except SchemaMismatch as exc:
            return str(exc)
        return None

    # Footer reads are small and I/O bound, so many files are checked at once.
    with ThreadPoolExecutor(max_workers=FOOTER_CHECK_THREADS) as pool:
        return {f: p for f, p in zip(files, pool.map(problem, files)) if p is not None}


@dataclass(frozen=True)
class LandingResult:
    table: DataFrame
    loaded: list[str]
    rejected: dict[str, str]


def land_files(
    spark: SparkSession,
    files: Sequence[str],
    table_dir: str,
    schema: T.StructType,
) -> LandingResult:
    """Land Parquet `files` into the table at `table_dir`, one partition per file.

    Files whose columns do not match `schema` are refused and reported; the others are read
    with the declared schema, values untouched, and written in one job that overwrites only the
    partitions of the files being loaded.
    """
    rejected = refused_files(spark, files, schema)
    good = [f for f in files if f not in rejected]
    if good:
        # The partition is named by a hash of the path each row was read from.
        path_hash = F.substring(F.sha1(F.col("_metadata.file_path")), 1, 20)
        batch = spark.read.schema(schema).parquet(*good).withColumn(SOURCE_COL, path_hash)
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_COL)
            .parquet(table_dir)
        )
    return LandingResult(read_landed(spark, table_dir, schema), good, rejected)


def read_landed(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The landed table with exactly its declared columns (empty if nothing landed yet)."""
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).select(*[F.col(f.name).cast(f.dataType) for f in schema])


# ---------------------------------------------------------------------------------------------
# Keyed tables


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    done = []
    for name in list_dirs(spark, table_dir):
        if name.startswith(VERSION_PREFIX) and exists(
            spark, f"{table_dir}/{name}/_SUCCESS"
        ):
            done.append(int(name[len(VERSION_PREFIX):]))
    return sorted(done)


def read_keyed(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The newest completed version of a keyed table (empty if none)."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{VERSION_PREFIX}{versions[-1]:08d}")


@dataclass(frozen=True)
class MergeResult:
    table: DataFrame
    version: int
    refused_null_keys: int


def merge_keyed(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    key: str,
    schema: T.StructType,
) -> MergeResult:
    """Merge `batch` into the keyed table at `table_dir`: replace rows by `key`, insert new keys.

    Rows with a null key are refused (counted, not merged). When a batch holds one key twice,
    the row that is greatest over its other columns (nulls lowest) wins, so the outcome never
    depends on how the batch was partitioned.
    """
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    refused = batch.where(F.col(key).isNull()).count()
    rows = batch.where(F.col(key).isNotNull())
    others = [f.name for f in schema if f.name != key]
    if others:
        best = F.max(F.struct(*others)).alias("__row")
        rows = rows.groupBy(key).agg(best).select(key, *[f"__row.{c}" for c in others])
    else:
        rows = rows.distinct()
    current = read_keyed(spark, table_dir, schema)
    merged = current.join(rows.select(key), key, "left_anti").unionByName(rows)
    versions = _versions(spark, table_dir)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/{VERSION_PREFIX}{version:08d}")
    return MergeResult(read_keyed(spark, table_dir, schema), version, refused)
