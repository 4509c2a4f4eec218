"""Text cleaning and lenient parsing as ``Column`` expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that make a cell blank when it holds nothing else.
WHITESPACE = " \t\r\n\f\u000b"
#: Text that stands for a missing value in the source systems.
NULL_TOKEN = "NA"

#: A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null, empty, white-space-only or ``NA`` cells; never null."""
    c = col(c)
    # most cells start with a visible character and need no trimming
    return c.isNull() | ((F.ascii(c) <= 32) & (F.btrim(c, F.lit(WHITESPACE)) == "")) | (c == NULL_TOKEN)


def blank_to_null(c: str | Column) -> Column:
    """The cell unchanged, or null when it is blank."""
    c = col(c)
    return F.when(~is_blank(c), c)


def trimmed(c: str | Column) -> Column:
    return F.btrim(col(c), F.lit(WHITESPACE))


def to_number(c: str | Column) -> Column:
    """Trimmed text read as a decimal number (DOUBLE); anything else is null."""
    t = trimmed(c)
    return F.when(F.regexp_like(t, F.lit(DECIMAL_PATTERN)), t.try_cast("double"))


def to_int(c: str | Column) -> Column:
    """Trimmed text read as a whole number (INT); anything else is null."""
    t = trimmed(c)
    return F.when(F.regexp_like(t, F.lit(INTEGER_PATTERN)), t.try_cast("int"))


def first_token(c: str | Column) -> Column:
    """First white-space-separated token of the trimmed text."""
    return F.get(F.split(trimmed(c), r"\s+"), 0)


def pad_zip(c: str | Column) -> Column:
    """Restore a ZIP that lost its leading zeros: 1-4 digits become 5."""
    c = col(c)
    return F.when(F.regexp_like(c, F.lit(r"^[0-9]{1,4}$")), F.lpad(c, 5, "0")).otherwise(c)


def name_key(c: str | Column) -> Column:
    """Matching key for names typed in varying case and spacing."""
    return F.upper(trimmed(c))


def in_list(c: str | Column, values) -> Column:
    """Membership in a literal set that is false, never null, for a null cell."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))
