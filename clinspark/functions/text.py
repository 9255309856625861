"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return and form feed.
# Other white space (vertical tab, no-break space) belongs to a word.
WORD_SEPARATORS = "[ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c) -> Column:
    """Array of the words of a text; empty pieces are removed."""
    return F.array_remove(F.split(_col(c), WORD_SEPARATORS), "")


def trimmed_code(c) -> Column:
    """A code with leading and trailing blanks removed; NULL when empty."""
    t = F.trim(_col(c))
    return F.when(t != "", t)
