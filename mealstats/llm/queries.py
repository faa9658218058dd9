"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.llm.alignment import align_tokenizers
from mealstats.llm.benchmarks import benchmark_matches
from mealstats.llm.lexicon import encode_texts
from mealstats.llm.licenses import scan_licenses
from mealstats.llm.lines import without_repeated_chunks
from mealstats.llm.minhash import near_duplicate_classes
from mealstats.llm.packing import pack_documents
from mealstats.llm.personal import KINDS, find_personal_data
from mealstats.llm.quality import judge_quality, rules_from_labels
from mealstats.llm.sharding import shard_of, write_shuffled_shards
from mealstats.llm.urls import judge_urls
from mealstats.llm.warc import read_archives, write_archives
from mealstats.plans.storage import new_work_dir

SHARDS = 8
# Rules that overrule each other by length, and a domain of link farms.
ALLOW_RULES = ["com/", "www.example.com/en/"]
BLOCK_RULES = ["example.com/en/", "net/es/", "net/fr/"]
BLOCKED_DOMAINS = ["spam-farm.example.org/"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards; where each one is, and where it would be of nine."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = new_work_dir(spark, "llm/shards")
    text = F.col("row.text")
    return write_shuffled_shards(docs, folder, SHARDS).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("row.doc_id"), SHARDS + 1).cast("int").alias("grown_shard"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements and wordings in every document.

    Statements that name a licence in so many words are counted and located; `labels` also has
    the longer wordings that were recognised, and `score` the best share of a wording found.
    """
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    statements = F.filter("matches", lambda m: m["statement"])
    starts = F.transform(statements, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(statements).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.transform(statements, lambda m: m["label"])).alias("base_labels"),
        _joined(F.transform("matches", lambda m: m["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list their records."""
    folder = new_work_dir(spark, "llm/warc")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a verdict for every document.

    Texts under 50 words, or with over half of their words in repeated three-word windows, fail
    outright. The learned rules judge the others.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, _table(spark, tables_dir, "labels"))
    n = {c: F.col(f"counts.{c}") for c in
         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    failed = (n["n_words"] < 50) | (100 * n["n_repeat_words"] > 50 * n["n_words"])
    return judge_quality(docs, rules).select(
        F.col("row.doc_id").alias("doc_id"),
        *(c.alias(name) for name, c in n.items()),
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    found = near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "copies")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and what was removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs).select(F.col("row.doc_id").alias("doc_id"), "text", "removed")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL, and the rule that decided."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, ALLOW_RULES, BLOCK_RULES + BLOCKED_DOMAINS)
    rule = F.when(F.col("rule").isin(ALLOW_RULES + BLOCK_RULES), F.col("rule"))
    return judged.select(F.col("row.page_id").alias("page_id"), "host", "path", rule.alias("rule"), "verdict")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document.

    Counts and the digest cover what the patterns find; `spans` also has what the tagger adds.
    """
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    by_kind = F.array(*(F.lit(k) for k in KINDS))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(
            F.array_position(by_kind, s["kind"]), s["start"], s["end"],
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"),
        ))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["text"]), ",")

    return found.select(
        "doc_id",
        *(count_of(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("patterns")), 256).alias("base_sha256"),
        listed(F.concat("patterns", "tagged")).alias("spans"),
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a SentencePiece model align in every document."""
    return align_tokenizers(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and digest of every document's word-piece ids, and the digest of their decoded text."""
    return encode_texts(_table(spark, tables_dir, "documents"), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
