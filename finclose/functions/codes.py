"""Parsing and classification of codes, amounts and dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from finclose.schema import MONEY


def starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    """True when ``col`` starts with one of ``prefixes``; null for a null value."""
    cond = None
    for prefix in prefixes:
        term = col.startswith(prefix)
        cond = term if cond is None else cond | term
    return cond


def is_true(cond: Column) -> Column:
    """A condition where null counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_result_account(account: Column) -> Column:
    """Result accounts start with R; null is not one."""
    return is_true(account.startswith("R"))


def uses_average_rate(account: Column) -> Column:
    """Result accounts and unmapped (null) accounts translate at the average rate."""
    return account.isNull() | account.startswith("R")


def negates_sign(account: Column) -> Column:
    """Liability, equity and result accounts are stored with the opposite sign."""
    return is_true(account.startswith("P") | account.startswith("R"))


def decimal_text(text: Column) -> Column:
    """Decimal text with thousands commas as money; null when it does not parse."""
    return F.regexp_replace(text, ",", "").try_cast(MONEY)


def hundredths(text: Column) -> Column:
    """Signed decimal text in hundredths, with or without thousands commas, as
    money; a lone ``-`` or null is 0."""
    cents = F.when(text.isNull() | (text == "-"), F.lit(0)).otherwise(
        F.regexp_replace(text, ",", "").try_cast("decimal(28,4)")
    )
    return (cents / F.lit(100)).cast(MONEY)


def any_date(text: Column, formats: Iterable[tuple[str, str]]) -> Column:
    """The first of ``formats`` that reads ``text`` as a real date, else null.

    Each format is (pattern, shape): the shape regex guards the pattern so that
    only text of the exact layout is tried.
    """
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_date(text, pattern)) for pattern, shape in formats]
    )


def empty_as(col: Column, placeholder: str, *also: str) -> Column:
    """Null, empty or listed values replaced by ``placeholder``."""
    cond = col.isNull() | (col == "")
    for value in also:
        cond = cond | (col == value)
    return F.when(cond, F.lit(placeholder)).otherwise(col)


def fiscal_year_end(period: Column) -> Column:
    """December of the period's fiscal (calendar) year."""
    return F.make_date(F.year(period), F.lit(12), F.lit(1))


def gl_excluded(gl_account: Column, upper_bound: int, excluded: Iterable[int]) -> Column:
    """G/L accounts above the bound or listed, read as integers; text that is not
    an integer, and null, is never excluded."""
    number = gl_account.try_cast("long")
    return is_true((number > F.lit(upper_bound)) | number.isin(list(excluded)))


def joined_text(cols: Iterable[Column], sep: str = "|") -> Column:
    """Values joined by ``sep`` with nulls as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def month_range(start: Column, end: Column) -> Column:
    """The first days of the months from ``start`` to ``end``; empty when
    ``start`` is after ``end`` or either is null."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
