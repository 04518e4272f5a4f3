"""Boilerplate lines: drop what a web site repeats on too many of its pages."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.expressions import BLANKS
from finclose.llm.tables import stored

MOST_BROADCAST_LINES = 4_000_000

_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def page_lines(html: Column) -> Column:
    """The text lines of a page: markup, scripts, styles and comments removed, a
    line for each block element, trimmed, empty ones left out. Null gives none."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", F.lit(""))
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|br|tr|td|th|table|nav|article|section|header|footer|title|body|head|blockquote|pre)\b[^>]*>", F.lit("\n"))
    text = F.regexp_replace(text, r"<[a-zA-Z/!][^>]*>", F.lit(""))
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.filter(lines, lambda line: line != "")


def _busy_hosts(common: DataFrame, all_pages: int) -> list[str]:
    """Hosts with over a thousandth of all pages each, fewer than a thousand therefore,
    as long as their common lines stay within ``MOST_BROADCAST_LINES`` together."""
    rows = common.filter(F.col("n_pages") * 1000 > all_pages).select("host", F.size("common").alias("n")).orderBy(F.desc("n_pages"), "host").collect()
    lines = list(accumulate(row.n for row in rows))
    return [row.host for row, total in zip(rows, lines) if total <= MOST_BROADCAST_LINES]


def drop_boilerplate(pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 3) -> DataFrame:
    """Each page's lines without those that stand on more than ``max_ratio`` of its
    host's pages, and on at least ``min_pages`` of them.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns for each row
    ``page_id``, ``host``, ``text`` (the lines left, joined), ``n_lines`` and
    ``n_dropped``. Pages without a host in their url keep all lines; null or empty
    pages give an empty text. Repeated rows count as pages of their own.

    A host's pages hold ``max_ratio`` of its boilerplate lines each at least, so
    there are at most 1 / ``max_ratio`` times as many of these as a page has lines
    on average: they fit in one row, however many pages a host has. Pages of hosts with
    many meet these lines where they are read; only those of other hosts are shuffled.
    """
    found = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    lines = pages.select("page_id", F.when(found != "", found).alias("host"), page_lines(F.col("html")).alias("lines"))
    sited = lines.filter("host IS NOT NULL")
    seen = (sited.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("n_with")).filter(F.col("n_with") >= min_pages))
    totals = sited.groupBy("host").agg(F.count("*").alias("n_pages"))
    common = stored(seen.join(totals, "host").filter(F.col("n_with") > max_ratio * F.col("n_pages"))
                    .groupBy("host", "n_pages").agg(F.collect_set("line").alias("common")), "boilerplate")
    busy = F.col("host").isin(_busy_hosts(common, pages.count()))
    common = common.drop("n_pages")
    left = lines.filter(busy | F.col("host").isNull()).join(F.broadcast(common.filter(busy)), "host", "left").unionByName(
        lines.filter(~busy).join(common.filter(~busy), "host", "left"))
    left = left.withColumn("kept", F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))))
    return left.select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"))
