"""Small document tables for the corpus tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table of the given ids and texts."""
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null id, null, empty and blank texts, repeated rows, a very long text and a single word."""
    return [
        (1, None), (2, ""), (3, " \n\t\n "), (4, "one two three"), (4, "one two three"),
        (None, "no id here"), (5, "word " * 30_000), (6, "x" * 100_000), (7, "é \x00   😀"),
    ]
