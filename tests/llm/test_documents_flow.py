"""Decontamination, quality, mixing, tool calls and the pipeline on small tables."""

import itertools
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finclose.llm import line_crf
from finclose.llm.jobs import benchmark_leaks, document_quality, source_mixture
from finclose.llm.source_mix import cheapest_flow, mix_sources, mixed, targets
from finclose.llm.tool_calls import argument_errors, canonical_call, link_tool_calls

DOCS = "doc_id bigint, text string, source string, mix int, leaked_id int"


def plain(text):
    return " " + " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())) + " "


def test_leaks_of_documents(spark, sf001):
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    truth = {(r.doc_id, i) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() for i, t in items.items() if t in plain(r.text)}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf001).collect()}
    assert truth and truth <= got and len(got - truth) <= 0.02 * len(truth)


def test_quality_on_held_out(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = document_quality(spark, sf01)
    rows = found.join(labels, "doc_id").filter("held_out").select("quality", "predicted", "score").collect()
    assert len(rows) > 500 and sum(r.quality == r.predicted for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_chain_marginals_and_odd_texts(spark):
    rng = np.random.default_rng(4)
    chain = line_crf.Chain(rng.standard_normal(4), rng.standard_normal((2, 2)))
    features, bounds = rng.standard_normal((8, 3)), np.array([0, 1, 5, 5, 8])
    got = line_crf.marginals(chain, features, bounds)[0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, good = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            w = np.exp(sum(s * (features[a + i] @ chain.weights[:3] + chain.weights[3]) for i, s in enumerate(states))
                       + sum(chain.steps[x, y] for x, y in zip(states, states[1:])))
            total, good = total + w, good + w * np.array(states)
        assert np.allclose(got[a:b], good / total)
    docs = spark.createDataFrame([(1, None, "s", 1, 1), (1, "", "s", 1, 1), (None, "\n\n", "s", 1, 1), (2, "a\n", "s", 1, 1), (3, "A!!\nb", "s", 1, 1)], DOCS)
    chain = line_crf.learn(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert line_crf.score_quality(docs, chain).count() == 5
    nothing = line_crf.learn(docs.limit(0), docs.selectExpr("doc_id", "NULL AS quality"))
    assert {r.score for r in line_crf.score_quality(docs, nothing).collect()} == {0.5}


def test_targets_and_flow():
    assert targets([100, 100, 1000], [5, 2, 1], 1800, 2) == [200.0, 200.0, 1400.0]
    rng = random.Random(3)
    for _ in range(60):
        capacities = [rng.randrange(0, 4) for _ in range(3)]
        members = [rng.sample(range(3), rng.randrange(1, 4)) for _ in range(3)]
        quotas = [rng.randrange(0, 5) for _ in range(3)]
        best = None
        for taken in itertools.product(*(range(2 * c + 1) for c in capacities)):
            # All words of a choice can be used if every group of sets fits its sources' quotas.
            if all(sum(taken[s] for s in some) <= sum(quotas[q] for q in set().union(*(members[s] for s in some)))
                   for n in range(1, 4) for some in itertools.combinations(range(3), n)):
                cost = sum(max(0, t - c) for t, c in zip(taken, capacities))
                best = min(best or (0, 0), (-sum(taken), cost))
        got = cheapest_flow(capacities, members, quotas, 2)
        assert (-sum(got), sum(max(0, t - c) for t, c in zip(got, capacities))) == best


def test_mixture(spark, sf001):
    names = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    rows = source_mixture(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mixture(spark, sf001).collect()))
    by_source = {}
    for r in rows:
        s = by_source.setdefault(names[r.doc_id], [0, 0, r.source_size, r.target, 0])
        s[0], s[1], s[4] = s[0] + r.size, s[1] + r.taken, max(s[4], r.size)
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(s[3] for s in by_source.values()) - 1.5 * sum(s[0] for s in by_source.values())) < 1
    assert all(size == known and abs(taken - target) <= longest for size, taken, known, target, longest in by_source.values())


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1, 1), (1, "a b c", "x", 1, 1), (2, None, None, 1, 1), (None, "d", None, 1, 1), (3, "", "y", 1, 1)], DOCS)
    rows = mix_sources(docs, F.array("source")).collect()
    assert len(rows) == 5 and all(r.mix.copies <= 2 for r in rows if r.mix.size)
    assert mixed(docs, F.array("source")).columns == docs.columns
    assert mix_sources(docs.limit(0), F.array("source")).collect() == []
    shared = mix_sources(docs, F.array("source", F.lit("all"))).collect()
    assert len(shared) == 5


def test_tool_calls(spark):
    tools = {"add": {"properties": {"a": {"type": "integer"}, "unit": {"enum": ["m", "km"]}}, "required": ["a"], "additionalProperties": False}}
    calls = [  # made-up calls
        (1, "c", "add", '{"unit": "km", "a": 1}', "b"), (1, "b", "add", '{"a": true}', "a"), (1, "a", "add", "{", None),
        (1, "x", "add", '{"b": 1}', "y"), (1, "y", "mul", "{}", "x"), (1, "z", "add", None, "missing"), (None, "a", "add", "{}", None), (1, "a", "add", "{", None)]
    results = [(1, "c", "3 é"), (1, "c", "4"), (1, "none", "5"), (2, "b", "6"), (1, None, "7")]
    schema = "conv_id bigint, call_id string, name string, arguments string, after string"
    frames = spark.createDataFrame(calls, schema), spark.createDataFrame(results, "conv_id bigint, call_id string, content string")
    got = {r.call_id: r for r in link_tool_calls(*frames, tools).collect()}
    assert {k: r.depth for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "z": 0}
    assert got["c"].message == '{"arguments":{"a":1,"unit":"km"},"call_id":"c","name":"add","result":"3 é"}' and got["c"].errors == []
    assert got["b"].errors == ["a is no integer"] and got["a"].errors == ["arguments are no object"]
    assert got["x"].errors == ["a is missing", "b is unknown", "waits for itself"] and got["y"].errors[0] == "tool is unknown"
    assert [k for k, r in got.items() if r.answered] == ["c"] and json.loads(got["z"].message)["result"] is None
    chain = spark.createDataFrame([(5, str(i), "add", '{"a":1}', str(i - 1)) for i in range(70)], schema)
    assert {int(r.call_id): r.depth for r in link_tool_calls(chain, frames[1], tools).collect()} == {i: i for i in range(70)}


def test_tool_calls_that_reuse_ids(spark):
    rng = random.Random(8)
    calls, results, expected = [], [], {}  # made-up log: turns reuse three ids, and not all are answered
    for conv in range(12):
        last, seen = {}, {}
        for position in range(0, 9000, 600):
            call_id = f"call_{rng.randrange(3)}"
            after = rng.choice([None, *last])
            seen[call_id] = seen.get(call_id, 0) + 1
            depth = 0 if after is None else last[after] + 1
            answer = f"r{position}" if rng.random() < 0.6 else None
            last[call_id] = depth
            calls.append((conv, call_id, "add", json.dumps({"a": position}), after, position))
            results += [(conv, call_id, answer, position + 1), (conv, call_id, "again", position + 2)] if answer else []
            expected[conv, call_id, seen[call_id]] = (position, depth, answer, 2 if answer else 0)
    frames = (spark.createDataFrame(calls, "conv_id bigint, call_id string, name string, arguments string, after string, position int"),
              spark.createDataFrame(results, "conv_id bigint, call_id string, content string, position int"))
    rows = link_tool_calls(*frames, {"add": {}}).collect()
    got = {(r.conv_id, r.call_id, r.repeat): (json.loads(r.message)["arguments"]["a"], r.depth, json.loads(r.message)["result"], r.n_results) for r in rows}
    assert len(rows) == len(calls) and got == expected
    assert link_tool_calls(frames[0].limit(0), frames[1], {}).collect() == []
    assert not any(r.answered for r in link_tool_calls(frames[0], frames[1].limit(0), {}).collect())


def test_odd_schemas_and_arguments():
    schema = {"properties": {"a": {"type": ["integer", "null"]}, "b": {"type": "null"}, "c": {"type": "date"}, "d": 5, "e": False, "f": {"enum": [1]},
                             "g": {"type": "array", "items": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number"}}}}}}
    found = argument_errors({"a": None, "b": None, "c": "1", "d": 1, "e": 1, "f": True, "g": [{"x": 1.5}, {}, {"x": "1"}, 3]}, schema)
    assert found == ["c is no date", "d has no readable schema", "e is unknown", "f has no allowed value",
                     "g[1].x is missing", "g[2].x is no number", "g[3] is no object"]
    assert argument_errors({"a": "1"}, schema) == ["a is no integer or null"]
    assert argument_errors({}, None) == ["arguments have no readable schema"] and argument_errors({}, {"required": 3})
    tools = {"t": {"additionalProperties": False}}
    for text in ("[" * 200_000, '{"a": NaN}', '{"a": 1e999}', None, "nonsense", "{\"a\":" * 3000 + "1" + "}" * 3000):  # made-up arguments
        errors, message = canonical_call("t", text, 1, None, tools)
        assert errors and json.loads(message) is not None and "NaN" not in message and "Infinity" not in message
    errors, message = canonical_call("t", r'{"\ud800": "\udfff"}', 1, "é", tools)
    assert errors == [r"\ud800 is unknown"] and message.encode() and json.loads(message)["arguments"] == {"\ud800": "\udfff"}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, sf0001, tmp_path, empty):
    if empty:
        docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf0001)
        assert docs.collect() == []
        return
    rows = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert rows and [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
