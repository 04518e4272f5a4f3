"""Quality rules, license scan and boilerplate lines against plain Python versions."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from finclose.llm import boilerplate
from finclose.llm.boilerplate import drop_boilerplate, page_lines
from finclose.llm.jobs import license_detections, pages_without_boilerplate, quality_rule_verdicts
from finclose.llm.licenses import scan_licenses
from finclose.llm.quality_rules import keep_good, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    got = quality_rule_verdicts(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        n = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0])
        assert not (r.base_failed and r.kept)


def test_quality_odd_rows(spark):
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b c d e f a b c d e", "x\x1cy z é", "l\nl\r\n l\n\n"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 2), (0, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    got = quality_verdicts(docs).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [counts(t) for _, t, _ in rows]
    assert keep_good(docs).collect() == [] and keep_good(docs).columns == docs.columns


def test_stop_words_of_prose(spark):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))  # made-up words
    texts = [  # text, language, whether it is kept
        (prose, "en", False), (prose, "de-AT", False), (prose, "pl", True), (prose, None, True),
        (f"THE {prose}".upper(), "en", True), (f"«De, {prose}", "FR", True), (" ".join(prose.split()[:12]), "en", True)]
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang, _) in enumerate(texts)], "doc_id int, text string, lang string")
    assert [(r.doc_id, r.kept) for r in quality_verdicts(docs).collect()] == [(i, kept) for i, (_, _, kept) in enumerate(texts)]
    assert keep_good(docs).count() == 5


def test_license_phrases(spark, sf001):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    some = 0
    for r in license_detections(spark, sf001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        some += len(places)
    assert some


def test_license_overlaps(spark):
    texts = {  # made-up license notices
        0: "Released under the GNU\n Lesser General Public License, version 2.1 or later. Apache License",
        1: "SPDX-License-Identifier: BSD-3-Clause",
        2: "cc-by-nc 4.0; CC BY, cc by cc by",
        3: None, 4: "", 5: "a mitigated license of apaches",
    }
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id bigint, text string, label int")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [(d.first, d.end, d.label) for d in got[0].detections] == [(0, 13, "lgpl"), (13, 15, "apache")]
    assert [(d.first, d.label) for d in got[0].phrases] == [(13, "apache")]
    assert [d.label for d in got[1].detections] == ["bsd"]
    assert [(d.first, d.label) for d in got[2].phrases] == [(0, "cc-by"), (5, "cc-by"), (7, "cc-by"), (9, "cc-by")]
    assert [d.label for d in got[2].detections] == ["cc-by-nc"]
    assert all(not got[i].phrases and not got[i].detections for i in (3, 4, 5))


def test_license_short_names_and_texts(spark):
    texts = {  # made-up notices and the licenses' own sentences
        "Licensed under the LGPL": "lgpl", "GNU LGPL v2.1": "lgpl", "Lesser General Public License": "lgpl", "Released under AGPLv3": "agpl",
        "Licensed under MIT": "mit", "Licensed under Apache 2.0": "apache", "released under\nApache-2.0": "apache", "MPL 2.0": "mpl", "MIT-licensed": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
        "Simple MPL of an Apache 2.0 server": None, "available under the mitre": None, "Permission is hereby granted to enter": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(docs).collect()}
    assert got == {i: [label] if label else [] for i, label in enumerate(texts.values())}


def test_boilerplate(spark):
    rows, expected = [], {}
    lines = defaultdict(Counter)
    for i in range(60):
        host = ["a.example", "b.example"][i % 2]
        page = ["Menu", f"own {i}", f"own {i}"] + (["Often"] if i % 7 < 3 else []) + (["Rare"] if i in (1, 2) else [])
        rows.append((i, f"https://{host}/x?{i}", "<script>no</script>" + "".join(f"<p> {x} </p>" for x in page), "kept"))
        expected[i] = (host, page)
        lines[host].update(set(page))
    rows += [(60, None, "<p>Menu"), (61, "nonsense", None), (62, "http://c.example", "<b>Menu</b> &amp; more<br>x")]
    pages = spark.createDataFrame([r if len(r) == 4 else (*r, "kept") for r in rows], "page_id bigint, url string, html string, lines string")
    got = {r.page_id: r for r in drop_boilerplate(pages, max_ratio=0.2, min_pages=3).collect()}
    assert len(got) == 63
    for i, (host, page) in expected.items():
        left = [x for x in page if not (lines[host][x] >= 3 and lines[host][x] > 0.2 * 30)]
        assert (got[i].host, got[i].text, got[i].n_dropped) == (host, "\n".join(left), len(page) - len(left))
    assert (got[60].text, got[61].text, got[62].text) == ("Menu", "", "Menu & more\nx")
    assert drop_boilerplate(pages.limit(0)).collect() == []


def test_boilerplate_of_busy_and_other_hosts(spark, monkeypatch):
    rows = [(i, f"http://h{i % 40 if i % 3 else 0}.example/{i}", f"<p>Menu {i % 2}</p><p>own {i}</p>") for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    whole = sorted(map(tuple, drop_boilerplate(pages).collect()))
    assert len(whole) == 900 and all(text == f"own {i}" for i, _, text, _, _ in whole)
    for most in (0, 5):  # no host's lines may be broadcast, or only those of some
        monkeypatch.setattr(boilerplate, "MOST_BROADCAST_LINES", most)
        assert sorted(map(tuple, drop_boilerplate(pages).collect())) == whole


def test_boilerplate_of_the_pages_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    lines = pages.select("page_id", F.lower(F.regexp_extract("url", "://([^/]+)", 1)).alias("host"), page_lines(F.col("html")).alias("lines")).collect()
    n_pages, n_with = Counter(r.host for r in lines), Counter((r.host, line) for r in lines for line in set(r.lines))
    common = {(host, line) for (host, line), n in n_with.items() if n >= 3 and n > 0.2 * n_pages[host]}
    expected = sorted((r.page_id, "\n".join(line for line in r.lines if (r.host, line) not in common)) for r in lines)
    assert common and sorted((r.page_id, r.text) for r in pages_without_boilerplate(spark, sf001).collect()) == expected
