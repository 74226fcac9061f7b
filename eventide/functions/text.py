"""Text tokenization for word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single U+0020 spaces.

    Trailing spaces are removed first; leading and inner empty tokens stay
    (they are counted as the word ''). An empty line gives one empty token,
    a line of spaces none. Tabs and other whitespace stay inside tokens.
    """
    stripped = F.regexp_replace(line, " +\\z", "")
    return F.when((F.length(line) > 0) & (F.length(stripped) == 0),
                  F.array().cast("array<string>")) \
            .otherwise(F.split(stripped, " ", -1))
