"""Cuisine text as tags.

An outlet's cuisine text is comma-separated, e.g. ``"Thai, Noodles"``. A tag
is one piece between commas with surrounding whitespace (spaces, tabs, line
breaks) removed. Empty pieces stay as ``''``, repeats stay, case and accents
are kept, and a NULL text has no tags at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGE_WHITESPACE = r"^\p{javaWhitespace}+|\p{javaWhitespace}+$"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (``F.trim`` keeps tabs and newlines)."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def tag_list(text: Column, distinct: bool = False) -> Column:
    """The tags of a cuisine text as an array; NULL for a NULL text.

    With ``distinct`` a tag repeated inside one text is kept once.
    """
    tags = F.transform(F.split(text, ",", -1), strip_whitespace)
    return F.array_distinct(tags) if distinct else tags


def explode_tags(
    df: DataFrame,
    source: str = "primary_cuisine_names",
    target: str = "cuisine",
    distinct: bool = False,
) -> DataFrame:
    """One copy of each row per tag occurrence of ``source``, with the tag in ``target``.

    Rows with a NULL text disappear, as in a lateral join with ``UNNEST``.
    """
    return df.withColumn(target, F.explode(tag_list(F.col(source), distinct)))
