"""Type guessing for CSV text values.

A column's type is guessed from sample values: the first class that any
sample value fits wins, in the order DATE, BOOLEAN, INTEGER, REAL, TEXT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date forms, tried in this order: year-month-day, month/day/year, day/month/year.
DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
]
# Words read as booleans, compared in lower case.
BOOLEAN_TRUE = ["true", "1", "yes"]
BOOLEAN_FALSE = ["false", "0", "no"]
BOOLEAN_WORDS = BOOLEAN_TRUE + BOOLEAN_FALSE
INTEGER_REGEX = r"^\s*[+-]?[0-9]+\s*$"
REAL_REGEX = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

TYPE_ORDER = ["DATE", "BOOLEAN", "INTEGER", "REAL", "TEXT"]
# Spark type for each guessed type.
SPARK_TYPES = {"DATE": "date", "BOOLEAN": "boolean", "INTEGER": "bigint",
               "REAL": "double", "TEXT": "string"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_date_form(c, pattern: str, regex: str) -> Column:
    """Date from text in one form (regex for the whole text, then the pattern); else NULL."""
    c = _col(c)
    return F.when(c.rlike(regex), F.try_to_date(c, pattern))


def is_date_text(c) -> Column:
    """True when the whole text is a real date in one of ``DATE_FORMS``."""
    tests = [parse_date_form(c, p, r).isNotNull() for r, p in DATE_FORMS]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def is_boolean_text(c) -> Column:
    """True when the lower-cased text is a boolean word."""
    return F.coalesce(F.lower(_col(c)).isin(BOOLEAN_WORDS), F.lit(False))


def is_integer_text(c) -> Column:
    """True when the text is a signed whole number, blanks around it allowed."""
    return F.coalesce(_col(c).rlike(INTEGER_REGEX), F.lit(False))


def is_real_text(c) -> Column:
    """True when the text is a decimal or exponent number, blanks around it allowed."""
    return F.coalesce(_col(c).rlike(REAL_REGEX), F.lit(False))


def value_type_flags(c) -> Column:
    """Struct of booleans: whether a text value fits each guessable type."""
    return F.struct(
        is_date_text(c).alias("is_date"),
        is_boolean_text(c).alias("is_boolean"),
        is_integer_text(c).alias("is_integer"),
        is_real_text(c).alias("is_real"),
    )


def guessed_type(any_date, any_boolean, any_integer, any_real) -> Column:
    """Pick the first type that any value fits (columns are aggregated flags)."""
    return (F.when(any_date, "DATE").when(any_boolean, "BOOLEAN")
            .when(any_integer, "INTEGER").when(any_real, "REAL").otherwise("TEXT"))


def cast_text(c, inferred_type: str) -> Column:
    """Convert text to the Spark type of a guessed type; unreadable text is NULL."""
    c = _col(c)
    if inferred_type == "DATE":
        parts = [parse_date_form(c, p, r) for r, p in DATE_FORMS]
        return F.coalesce(*parts)
    if inferred_type == "BOOLEAN":
        low = F.lower(F.trim(c))
        return F.when(low.isin(BOOLEAN_TRUE), F.lit(True)).when(low.isin(BOOLEAN_FALSE), F.lit(False))
    if inferred_type == "INTEGER":
        return F.when(c.rlike(INTEGER_REGEX), _strip(c).try_cast("bigint"))
    if inferred_type == "REAL":
        return F.when(c.rlike(REAL_REGEX), _strip(c).try_cast("double"))
    return c
