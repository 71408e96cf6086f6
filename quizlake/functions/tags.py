"""Topic-tag tokens of the question catalog.

A question's ``tags`` string holds topic tags joined by ';'.  Tokens are taken
exactly as written: nothing is trimmed, empty and repeated tokens are kept, and
a NULL string has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ";"


def tag_array(tags: str | Column = "tags") -> Column:
    """The ';'-separated tokens of a tag string as an array, trailing empty tokens kept."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.split(tags, TAG_SEPARATOR, -1)


def distinct_topic_tags(tags: str | Column = "tags") -> Column:
    """The distinct non-empty tokens of a tag string (untrimmed), for per-topic counts."""
    return F.array_distinct(F.filter(tag_array(tags), lambda t: t != F.lit("")))
