"""Column expressions that the corpus operators share; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` puts it in a lambda."""
    return F.transform(F.array(value), use)[0]


def parts(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of the regex class ``separators``."""
    return F.filter(F.split(text, f"{separators}+", -1), lambda piece: piece != "")
