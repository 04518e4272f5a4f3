"""Quality rules: a table of thresholds over counts of a text, as one projection.

Each rule bounds one measure of a document. The rules are compiled into a single
select over the text column, so that a corpus is judged in the pass that reads it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.expressions import BLANKS, let, parts


class Rule(NamedTuple):
    """``measure`` must lie between ``low`` and ``high``; None is no bound. Texts with fewer
    than ``from_words`` words aren't judged, nor are those in other ``languages`` or in an
    unknown one; None is all languages."""
    name: str
    measure: str
    low: float | None
    high: float | None
    from_words: int = 0
    languages: tuple[str, ...] | None = None


# A good part of the words of prose are stop words, so that texts of this length
# seldom lack them by chance.
FROM_WORDS = 30

RULES = (
    Rule("too_short", "n_words", 10, None),
    Rule("repeats_itself", "repeat_words_percent", None, 20),
    Rule("odd_word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbols_per_100_words", None, 10),
    Rule("few_stop_words", "stop_words_per_100_words", 1, None, from_words=FROM_WORDS, languages=("en", "de", "fr", "es")),
    Rule("repeated_lines", "dup_lines_percent", None, 50),
)

# Very common words of English, German, French and Spanish, lower-case: running
# text has them, lists and shouting don't.
STOP_WORDS = tuple(
    "the of and to in is that for it with as was on be at by this are from or an a "
    "der die und das von zu den mit im auf ist nicht ein eine als auch sich des dem für "
    "le la les de et un une des du en que qui est dans pour pas au par sur avec "
    "el los las y a del se con no por su para al lo como es".split())

_AROUND_WORDS = ".,;:!?\"'()[]{}<>*_/-–—…«»‹›“”„‘’‚¿¡"
_WINDOW = 5


def repeated_window_words(words: Column) -> Column:
    """Words of an array inside runs of five words that occur twice or more in it."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            return F.array_sort(F.transform(
                F.filter(rows, lambda row, k: (F.get(rows, k - 1)["h"] == row["h"]) | F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False))),
                lambda row: row["i"]))

        def length(at: Column) -> Column:
            gaps = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(_WINDOW)), F.lit(_WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(let(placed, starts), length))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (_WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))
    return F.when(F.size(words) < _WINDOW + 1, F.lit(0)).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """Counts of a text, a struct of bigints; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = let(parts(text, r"[ \t-\r]"), lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.size(F.filter(words, lambda word: F.lower(F.btrim(word, F.lit(_AROUND_WORDS))).isin(*STOP_WORDS))).alias("n_stop_words"),
        repeated_window_words(words).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    lines = let(lines, lambda rows: F.struct(
        F.size(rows).alias("n_lines"), (F.size(rows) - F.size(F.array_distinct(rows))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", F.lit("")))
    return let(F.struct(words.alias("words"), lines.alias("lines"), symbols.alias("n_symbols")), lambda m: F.struct(
        *(m[group][name].cast("bigint").alias(name) for group, name in (
            ("words", "n_words"), ("words", "word_chars"), ("words", "n_stop_words"), ("words", "n_repeat_words"),
            ("lines", "n_lines"), ("lines", "n_dup_lines"))), m["n_symbols"].cast("bigint").alias("n_symbols")))


def _failed(m: Column, rule: Rule, lang: Column) -> Column:
    """Whether the counts ``m`` of a text in ``lang`` break ``rule``; compared without division."""
    value, per = {
        "n_words": (m["n_words"], F.lit(1)),
        "mean_word_length": (m["word_chars"], m["n_words"]),
        "repeat_words_percent": (100 * m["n_repeat_words"], m["n_words"]),
        "symbols_per_100_words": (100 * m["n_symbols"], m["n_words"]),
        "stop_words_per_100_words": (100 * m["n_stop_words"], m["n_words"]),
        "dup_lines_percent": (100 * m["n_dup_lines"], m["n_lines"]),
    }[rule.measure]
    failed = F.lit(False)
    if rule.low is not None:
        failed |= value < rule.low * per
    if rule.high is not None:
        failed |= value > rule.high * per
    if rule.from_words:
        failed &= m["n_words"] >= rule.from_words
    if rule.languages is not None:
        failed &= F.coalesce(F.lower(F.regexp_substr(lang, F.lit("^[A-Za-z]+"))).isin(*rule.languages), F.lit(False))
    return failed


def _language(docs: DataFrame) -> Column:
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")


def quality(text: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of the text's counts, ``failed`` (names of the rules it breaks, in
    the table's order) and ``kept`` (it breaks none).

    ``lang`` is the text's language as a code such as "en" or "en-GB", or null.
    Null and empty texts have counts of 0 and break a rule that asks for words.
    """
    def judged(m: Column) -> Column:
        names = F.array_compact(F.array(*(F.when(_failed(m, rule, lang), F.lit(rule.name)) for rule in rules)))
        return let(names, lambda failed: F.struct(m.alias("counts"), failed.alias("failed"), (F.size(failed) == 0).alias("kept")))

    return let(measures(text), judged)


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the counts, ``failed`` and ``kept`` for each row of ``docs``, which
    needs ``doc_id`` and ``text`` and may have ``lang``. Rows are judged one by one; repeats stay."""
    return docs.select("doc_id", quality(F.col("text"), _language(docs), rules).alias("q")).select("doc_id", "q.counts.*", "q.failed", "q.kept")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns."""
    return docs.filter(quality(F.col("text"), _language(docs), rules)["kept"])
