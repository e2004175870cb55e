"""Column helpers that turn raw source text into typed values.

Raw film tables arrive as text. Missing values come in two forms, SQL NULL
and empty text, and every rule here treats them alike. All helpers are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c: Column | str) -> Column:
    """True when the text is neither NULL nor empty (never NULL itself)."""
    return ~is_missing(c)


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; False for NULL."""
    return F.coalesce(_col(c).rlike(_DIGITS), F.lit(False))


def whole_number(c: Column | str) -> Column:
    """The text as a bigint when it is all digits, else 0.

    This is the lenient conversion the cleaning rules use for money and
    years: junk, partial forms such as ``TV Movie 2019`` and missing values
    become 0 and are then removed by the range rules.  So do digits beyond
    the range of a bigint.
    """
    c = _col(c)
    return F.coalesce(F.when(all_digits(c), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def year_number(c: Column | str) -> Column:
    """The text as an int year when it is all digits and fits, else 0."""
    return F.coalesce(int_or_null(c), F.lit(0))


def money_value(c: Column | str) -> Column:
    """Money text such as ``$ 25000000`` as a bigint.

    The first two characters (currency mark and space) are cut; the rest
    must be all digits, otherwise the value is 0 (``$ 12,500,000``,
    ``''`` and NULL all give 0).
    """
    return whole_number(F.substr(_col(c), F.lit(3)))


def int_or_null(c: Column | str) -> Column:
    """The text as an int when it is all digits, else NULL."""
    c = _col(c)
    return F.when(all_digits(c), c.try_cast("int"))


def double_or_null(c: Column | str) -> Column:
    """The text as a double, or NULL when it does not parse."""
    return _col(c).try_cast("double")


def strip_carriage_returns(c: Column | str) -> Column:
    """Removes every carriage return character from the text."""
    return F.replace(_col(c), F.lit("\r"), F.lit(""))


def normalise_role(c: Column | str) -> Column:
    """Role text with carriage returns removed and ``actress`` folded into ``actor``.

    The order matters: ``actress\\r`` must become ``actor``.  Comparison is
    exact and case-sensitive.
    """
    stripped = strip_carriage_returns(c)
    return F.when(stripped == F.lit("actress"), F.lit("actor")).otherwise(stripped)


def blank_as_empty(c: Column | str) -> Column:
    """NULL text as ``''`` so that NULL and empty text form one group."""
    return F.coalesce(_col(c), F.lit(""))
