"""Column expressions on the words of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are what ASCII white space parts.
SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: str | Column) -> Column:
    """The words of a text in order; none for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(column, F.lit("")), SPACES), lambda w: w != "")


def count_words(text: str | Column) -> Column:
    """The number of words of a text as a long; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    filled = F.coalesce(column, F.lit(""))
    parts = F.size(F.split(filled, SPACES))
    # Splitting leaves an empty piece where the text begins or ends with white space.
    edges = F.when(filled.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(filled.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(filled.rlike(r"[^\x20\x09-\x0D]"), parts - edges).otherwise(0).cast("long")
