"""License scan: ordered signature rules over a text's words, with overlaps resolved.

A text is first reduced to lower-case words joined by single spaces, so that line
breaks, punctuation and case don't matter. A rule is a regex over such text with a
keyword that gates it. Where a detection lies inside another, only the outer one
counts; of equal intervals, the rule that comes first in the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.expressions import let, parts

SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]"


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    score: float


# Plain phrases; each place where one stands is a detection of its own kind.
PHRASES = (
    Signature("gpl", "gnu", "gnu general public license", 0.9),
    Signature("apache", "apache", "apache license", 0.9),
    Signature("cc-by", "cc", "cc by", 0.7),
    Signature("mit", "mit", "mit license", 0.9),
)

# label, keyword, the license's name as a regex over lower-case words, its SPDX ids
LICENSES = (
    ("agpl", "affero", "(gnu )?affero general public license", "agpl"),
    ("agpl", "agpl", "(gnu )?agpl( ?v?[0-9])?", "agpl"),
    ("lgpl", "general", "(gnu )?(lesser|library) general public license", "lgpl"),
    ("lgpl", "lgpl", "(gnu )?lgpl( ?v?[0-9])?", "lgpl"),
    ("gpl", "general", "(gnu )?general public license", "gpl"),
    ("gpl", "gpl", "(gnu )?gpl( ?v?[123])?", "gpl"),
    ("gfdl", "free", "(gnu )?free documentation license", "gfdl"),
    ("gfdl", "gfdl", "(gnu )?gfdl", "gfdl"),
    ("apache", "apache", "apache (software )?license", "apache"),
    ("mit", "mit", "mit( expat)? license", "mit"),
    ("bsd", "bsd", "(new |simplified |revised |modified )?([0234] clause )?bsd( [0234] clause)?( license)?", "bsd"),
    ("isc", "isc", "isc license", "isc"),
    ("mpl", "mozilla", "mozilla public license", "mpl"),
    ("mpl", "mpl", "mpl ?v?[12]", "mpl"),
    ("epl", "eclipse", "eclipse public license", "epl"),
    ("cddl", "distribution", "common development and distribution license", "cddl"),
    ("cddl", "cddl", "cddl", "cddl"),
    ("cpl", "common", "common public license", "cpl"),
    ("eupl", "union", "european union public licen[cs]e", "eupl"),
    ("eupl", "eupl", "eupl", "eupl"),
    ("osl", "open", "open software license", "osl"),
    ("afl", "academic", "academic free license", "afl"),
    ("artistic", "artistic", "(clarified )?artistic license", "artistic"),
    ("zlib", "zlib", "zlib( libpng)? license", "zlib"),
    ("boost", "boost", "boost software license", "bsl"),
    ("python", "python", "python (software foundation )?license", "psf"),
    ("php", "php", "php license", "php"),
    ("ruby", "ruby", "ruby license", "ruby"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("odbl", "database", "open (data commons open )?database license", "odbl"),
    ("odbl", "odbl", "odbl", "odbl"),
    ("odc-by", "commons", "open data commons attribution license", "odc by"),
    ("ofl", "font", "(sil )?open font license", "ofl"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("upl", "universal", "universal permissive license", "upl"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)? license", "ncsa"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("postgresql", "postgresql", "postgresql license", "postgresql"),
    ("vim", "vim", "vim license", "vim"),
    ("w3c", "w3c", "w3c (software )?(notice and )?license", "w3c"),
    ("x11", "x11", "x11 license", "x11"),
    ("cecill", "cecill", "cecill( [abc])?( license)?", "cecill"),
    ("openrail", "openrail", "(creativeml )?openrail( m)?( license)?", "openrail"),
    ("cc0", "cc0", "cc0( 1 0)?( universal)?", "cc0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa", "cc by sa"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "cc by nc"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "cc by sa"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative)?s", "cc by nd"),
    ("cc-by", "creative", "creative commons attribution", "cc by"),
)

# label, short name: words that also mean other things, so they count only where
# the text says that something is licensed so.
SHORT_NAMES = (
    ("mit", "mit"), ("mit", "expat"), ("apache", "apache"), ("isc", "isc"), ("mpl", "mpl"), ("epl", "epl"), ("cpl", "cpl"), ("osl", "osl"),
    ("afl", "afl"), ("ofl", "ofl"), ("upl", "upl"), ("zlib", "zlib"), ("ncsa", "ncsa"), ("x11", "x11"), ("python", "psf"),
)

# label, keyword, a sentence that only this license's own text or notice has
SENTENCES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)

_VERSION = "(,? v?(ersion )?[0-9]+( [0-9]+)*)?( or (any )?later( version)?)?"

# Around a license's name: what makes a detection sure, longest forms first.
FORMS = (
    ("spdx license identifier {spdx}[a-z0-9 ]{{0,12}}", 1.0),
    ("(dual )?licensed under (the |a )?(terms of the )?{name}{version}", 1.0),
    ("(released|distributed|published|available|provided) under (the |a )?(terms of the )?{name}{version}", 1.0),
    ("(permission|terms|conditions) of the {name}{version}", 0.9),
    ("{name}{version}", 0.8),
)
SHORT_FORMS = (*FORMS[1:3], ("{name}{version} licensed", 0.9))

# A text without any of these has no signature; tried before the text is split into words.
ANY_KEYWORD = (
    rf"(?i)licen[cs]|spdx|gpl|cc0|bsd|wtfpl|cecill|openrail|creative{SEPARATORS}+commons|cc{SEPARATORS}+by|gfdl|cddl|eupl|odbl"
    rf"|(?<![a-z0-9])mpl|(released|distributed|published|available|provided){SEPARATORS}+under"
    rf"|hereby{SEPARATORS}+granted|redistribution{SEPARATORS}+and{SEPARATORS}+use|implied{SEPARATORS}+warranty|unencumbered")


def signature_table() -> tuple[Signature, ...]:
    """All rules in order of priority: every form of every license, then short names and sentences."""
    named = tuple(
        Signature(label, "spdx" if form.startswith("spdx") else keyword, form.format(name=name, spdx=spdx, version=_VERSION), score)
        for form, score in FORMS for label, keyword, name, spdx in LICENSES)
    short = tuple(Signature(label, name, form.format(name=f"{name}( ?v[0-9])?", version=_VERSION), score)
                  for form, score in SHORT_FORMS for label, name in SHORT_NAMES)
    return named + short + tuple(Signature(*sentence, 1.0) for sentence in SENTENCES)


def _as_array(rules: tuple[Signature, ...]) -> Column:
    return F.array(*(F.struct(F.lit(f" {r.keyword}").alias("keyword"), F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"),
                              F.lit(r.label).alias("label"), F.lit(r.score).alias("score"), F.lit(i).alias("priority"))
                     for i, r in enumerate(rules)))


def _detections(text: Column, rules: tuple[Signature, ...]) -> Column:
    """Every match of every rule in normalised text, with its word interval."""
    def spaces(piece: Column) -> Column:
        return F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))

    def found(rule: Column) -> Column:
        between = F.split(text, rule["pattern"], -1)
        matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))

        def placed(m: Column) -> Column:
            # Words before a match: blanks in all pieces and matches before it.
            start = F.aggregate(m["matches"], F.struct(F.lit(-1).alias("at"), F.lit(0).alias("k"), F.expr("CAST(array() AS array<int>)").alias("all")),
                                lambda acc, match: let(acc["at"] + spaces(F.get(m["between"], acc["k"])), lambda at: F.struct(
                                    (at + spaces(match)).alias("at"), (acc["k"] + 1).alias("k"), F.array_append(acc["all"], at).alias("all"))),
                                lambda acc: acc["all"])
            return let(start, lambda starts: F.transform(m["matches"], lambda match, k: F.struct(
                F.get(starts, k).alias("first"), (F.get(starts, k) + spaces(match) + 1).alias("end"),
                rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score"))))

        return let(F.struct(between.alias("between"), matches.alias("matches")), placed)

    return F.flatten(F.transform(F.filter(_as_array(rules), lambda rule: F.contains(text, rule["keyword"])), found))


def _outermost(detections: Column) -> Column:
    """Detections that lie in no other one. Sorted by start, an interval lies in an
    earlier one exactly if it ends no later than all before it."""
    placed = F.array_sort(F.transform(detections, lambda d: F.struct(
        d["first"].alias("first"), (-d["end"]).alias("minus_end"), d["priority"].alias("priority"), d["label"].alias("label"), d["score"].alias("score"))))
    kind = "array<struct<first:int,end:int,label:string,score:double>>"
    return F.aggregate(placed, F.struct(F.lit(0).alias("reach"), F.expr(f"CAST(array() AS {kind})").alias("kept")),
                       lambda acc, d: F.when(-d["minus_end"] <= acc["reach"], acc).otherwise(F.struct(
                           (-d["minus_end"]).alias("reach"), F.array_append(acc["kept"], F.struct(
                               d["first"].alias("first"), (-d["minus_end"]).alias("end"), d["label"].alias("label"), d["score"].alias("score"))).alias("kept"))),
                       lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License detections of each row of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``phrases`` (every place of a phrase of
    ``PHRASES``) and ``detections`` (of the whole signature table, overlaps
    resolved), both arrays of (first, end, label, score) over word positions from
    0, ``end`` exclusive. Null and empty texts have no words and no detections;
    repeated rows are answered one by one.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(F.col("text"), F.lit(""))
    words = parts(text, SEPARATORS)
    scanned = docs.select("doc_id", let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.when(text.rlike(ANY_KEYWORD), F.concat(F.lit(" "), F.translate(F.array_join(w, " "), upper, lower), F.lit(" "))).alias("line"))).alias("w"))
    none = F.expr("CAST(array() AS array<struct<first:int,end:int,label:string,score:double>>)")
    plain = F.transform(_detections(F.col("w.line"), PHRASES), lambda d: F.struct(*(d[c].alias(c) for c in ("first", "end", "label", "score"))))
    return scanned.select(
        "doc_id", "w.n_words", F.when(F.col("w.line").isNotNull(), plain).otherwise(none).alias("phrases"),
        F.when(F.col("w.line").isNotNull(), _outermost(_detections(F.col("w.line"), signature_table()))).otherwise(none).alias("detections"))
