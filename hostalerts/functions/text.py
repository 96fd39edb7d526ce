"""Words of received text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Split at every single space (U+0020), keeping every piece.

    Double spaces and leading or trailing spaces give empty words, an empty
    line gives one empty word, and tabs stay inside words.
    """
    return F.split(line, " ", -1)


def words(line: Column) -> Column:
    """The longest runs of characters other than space and tab."""
    return F.filter(F.split(line, "[ \t]+"), lambda word: word != F.lit(""))
