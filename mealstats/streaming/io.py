"""Stream sources and restartable result tables.

Sources are Parquet folders read with the declared schema; each new file is picked up once and
the offsets live in the query's checkpoint, so a restarted query continues where it stopped.

Results of running aggregations are kept as a table of per-batch updates (for append-only
streams such as stream-stream joins, per-batch summaries that add up): every micro-batch
writes the rows its aggregation changed (update output mode, so each row carries the key's
running total) into a folder named by the batch id. Replaying a batch after a failure rewrites
the same folder with the same rows, so nothing is lost or counted twice. The current result is
the newest row of each key; a periodic snapshot of it bounds how many batches a reader scans. Append-only results go to Spark's file sink, whose commit log gives
the same exactly-once guarantee.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mealstats.plans.storage import exists, hadoop_fs, list_dirs
from mealstats.sources.schemas import SCHEMAS
from mealstats.sources.tables import table_path

BATCH_COL = "batch_id"
FILES_PER_TRIGGER = 1000

# Keyed state here grows with the data: distinct order ids, and both sides of a join whose rows
# may wait without limit for a match. RocksDB keeps that state on local disk, checkpointing
# changes only, instead of holding every key on the executor heap. A query records its state
# store in its checkpoint, so this choice is made once, when the query first starts. Counting the
# rows of the state would look up every key once more before it is written.
STATE_STORE_CONFS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for new queries unless the session already names a store."""
    for key, value in STATE_STORE_CONFS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table `name` under `tables_dir` with its declared schema.

    Each micro-batch takes at most `max_files_per_trigger` new files (default
    FILES_PER_TRIGGER), so a first run over a large backlog commits its progress in bounded
    steps instead of one batch that must finish before anything is checkpointed.

    A table stored as a folder is streamed file by file; a table stored as one file is streamed
    from its parent folder, restricted to that file name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER
    )
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
    return reader.parquet(path)


def write_updates(result_dir: str):
    """foreachBatch writer: store a micro-batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/{BATCH_COL}={batch_id}")

    return write


def start_update_query(
    aggregated: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, storing per-batch updates in `result_dir`."""
    use_disk_state(aggregated.sparkSession)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_updates(result_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_summary_query(
    rows: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Summarize each micro-batch of an append-only stream and store the summary by batch id.

    For streams Spark can only emit in append mode, such as stream-stream joins: instead of
    storing every output row and aggregating them again in a second query, each micro-batch's
    rows are aggregated as a batch DataFrame (`summarize`) and only the per-key counts are
    kept. A replayed batch rewrites its own folder, so nothing is lost or counted twice; read
    the result with `read_current(..., summed=True)`.
    """
    use_disk_state(rows.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{result_dir}/{BATCH_COL}={batch_id}")

    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append_query(
    rows: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream's rows to a Parquet file sink, exactly once across restarts."""
    use_disk_state(rows.sparkSession)
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOTS = "_snapshots"


def _ids(spark: SparkSession, path: str, prefix: str, complete_only: bool = False) -> list[int]:
    ids = []
    for name in list_dirs(spark, path):
        if name.startswith(f"{prefix}=") and (
            not complete_only or exists(spark, f"{path}/{name}/_SUCCESS")
        ):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_current(
    spark: SparkSession,
    result_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    summed: bool = False,
) -> DataFrame:
    """The current result: for every key, the row from the newest batch that updated it.

    With `summed`, stored batches hold per-batch counts instead of running totals (see
    `start_summary_query`) and the current value of each key is their sum. Starts from the
    newest complete snapshot (see `compact`) and reads only the batches stored after it, which
    partition pruning on the batch id skips to. Null keys form one key. Without stored batches
    the result is empty.
    """
    keys = list(keys)
    snaps = _ids(spark, f"{result_dir}/{SNAPSHOTS}", "upto", complete_only=True)
    batches = _ids(spark, result_dir, BATCH_COL)
    parts = []
    if snaps:
        parts.append(
            spark.read.parquet(f"{result_dir}/{SNAPSHOTS}/upto={snaps[-1]}").withColumn(
                BATCH_COL, F.lit(snaps[-1])
            )
        )
    if [b for b in batches if not snaps or b > snaps[-1]]:
        updates = spark.read.parquet(result_dir)
        parts.append(updates.where(F.col(BATCH_COL) > snaps[-1]) if snaps else updates)
    if not parts:
        return spark.createDataFrame([], schema)
    updates = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [f.name for f in schema if f.name not in keys]
    if summed:
        totals = [F.sum(v).alias(v) for v in values]
        latest = updates.groupBy(*keys).agg(*totals) if keys else updates.agg(*totals)
    else:
        newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v")
        latest = updates.groupBy(*keys).agg(newest) if keys else updates.agg(newest)
        latest = latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def compact(
    spark: SparkSession,
    result_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    min_batches: int = 8,
    summed: bool = False,
) -> bool:
    """Snapshot the current result once `min_batches` batches are stored after the last snapshot.

    The snapshot holds one row per key and is named by the newest batch it covers; readers take
    it only once Spark has marked it complete, so a failed compaction changes nothing. Call this
    between runs of the stream, when every stored batch is committed. Returns whether a snapshot
    was written.
    """
    snaps = _ids(spark, f"{result_dir}/{SNAPSHOTS}", "upto", complete_only=True)
    newer = [b for b in _ids(spark, result_dir, BATCH_COL) if not snaps or b > snaps[-1]]
    if len(newer) < max(1, min_batches):
        return False
    current = read_current(spark, result_dir, keys, schema, summed)
    current.write.mode("overwrite").parquet(f"{result_dir}/{SNAPSHOTS}/upto={newer[-1]}")
    return True


def read_appended(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a file sink (read through its commit log); empty before any commit."""
    if not exists(spark, f"{output_dir}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output_dir)
