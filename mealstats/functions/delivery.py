"""Predicates and labels over the delivery tables' text columns.

Runner distances and order customisations are stored as typed, so each test works on the text:
trailing spaces are ignored when comparing with a literal, the way the original reports compare
padded strings, and nulls never pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pizza names are reported through a 4,000-character text, so longer names sharing their first
# 4,000 characters fall into one group.
PIZZA_LABEL_CHARS = 4000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(distance: str | Column = "distance") -> Column:
    """An order counts as delivered when its distance, right-trimmed, is not exactly '0'.

    Null fails; '0 ' fails; ' 0', '0km', '0.5km', '' and the text 'null' pass. Never null.
    """
    return F.coalesce(F.rtrim(_col(distance)) != F.lit("0"), F.lit(False))


def is_long_delivery(distance: str | Column = "distance") -> Column:
    """The stricter delivery test: right-trimmed distance >= '1' in code-point order. Never null."""
    return F.coalesce(F.rtrim(_col(distance)) >= F.lit("1"), F.lit(False))


def measured_pattern(units: list[str]) -> str:
    """Pattern of a typed measurement: a number, perhaps with one of `units`, in any case."""
    return rf"(?i)\A *([0-9]+(?:\.[0-9]+)?) *(?:{'|'.join(units)})? *\z"


def measured(text: str | Column, units: list[str]) -> Column:
    """The number in a typed measurement such as '12.4 km'; null if unreadable or zero."""
    number = F.regexp_extract(_col(text), measured_pattern(units), 1).try_cast("double")
    return F.nullif(number, F.lit(0.0))


def pizza_label(name: str | Column = "pizza_name") -> Column:
    """The pizza name cut to its first 4,000 characters."""
    return F.substring(_col(name), 1, PIZZA_LABEL_CHARS)


def has_any_change(
    exclusions: str | Column = "exclusions", extras: str | Column = "extras"
) -> Column:
    """A line is changed when either customisation is present at all, even as blank text."""
    return _col(exclusions).isNotNull() | _col(extras).isNotNull()


def has_real_change(
    exclusions: str | Column = "exclusions", extras: str | Column = "extras"
) -> Column:
    """A line is changed when the two customisations, nulls read as empty, hold non-space text."""
    joined = F.concat(F.coalesce(_col(exclusions), F.lit("")), F.coalesce(_col(extras), F.lit("")))
    return F.rtrim(joined) != F.lit("")


def has_both_changes(
    exclusions: str | Column = "exclusions", extras: str | Column = "extras"
) -> Column:
    """Both customisations hold text that is not blank once right-trimmed. Never null."""
    both = (F.rtrim(_col(exclusions)) != F.lit("")) & (F.rtrim(_col(extras)) != F.lit(""))
    return F.coalesce(both, F.lit(False))
