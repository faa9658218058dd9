"""Words of a text as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits. Null for null."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")
