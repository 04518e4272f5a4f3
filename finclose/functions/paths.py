"""Metadata carried in input file paths: month folders, scope tokens, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def first_token(text: Column) -> Column:
    """The text up to the first space."""
    return F.substring_index(text, " ", 1)


def _make_date(year: Column, month: Column) -> Column:
    return F.when(
        (year != "") & (month != ""),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )


def month_folder(path: Column) -> Column:
    """First day of the month of a ``.../<yyyy>/<mm>/...`` folder; null if absent."""
    pattern = r"(?:^|/)([0-9]{4})/([0-9]{2})/"
    return _make_date(F.regexp_extract(path, pattern, 1), F.regexp_extract(path, pattern, 2))


def scope_file_period(path: Column) -> Column:
    """Period of a scope file: year of its ``<yyyy>-<mm>`` folder, month before ``M``."""
    year = F.regexp_extract(path, r"(?:^|/)([0-9]{4})-[0-9]{2}/", 1)
    month = F.regexp_extract(file_name(path), r"([0-9]+)M", 1)
    return _make_date(year, month)


def is_local_currency_copy(path: Column) -> Column:
    """Extract files under an ``LC/`` folder are local-currency copies."""
    return path.contains("/LC/")


def journal_file_month(path: Column) -> Column:
    """Month of a journal workbook named ``JE <unit> <yyyy>-<mm>``; null for other names."""
    pattern = r"^JE .+ ([0-9]{4})-([0-9]{2})(?:[^0-9]|$)"
    return _make_date(F.regexp_extract(file_name(path), pattern, 1), F.regexp_extract(file_name(path), pattern, 2))


def journal_file_unit(path: Column) -> Column:
    """Unit of a journal workbook named ``JE <unit> <yyyy>-<mm>``; empty for other names."""
    return F.regexp_extract(file_name(path), r"^JE (.+) [0-9]{4}-[0-9]{2}(?:[^0-9]|$)", 1)


def opening_file(path: Column, marker: str) -> Column:
    """Journal files whose name carries the opening marker."""
    return file_name(path).contains(marker)


def opening_date(path: Column, marker: str) -> Column:
    """1 January of the year written after the opening marker; null without one."""
    year = F.regexp_extract(file_name(path), marker + r" ([0-9]{4})", 1)
    return F.when(year != "", F.make_date(year.cast("int"), F.lit(1), F.lit(1)))


def file_stem(path: Column) -> Column:
    """File name without its extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")
