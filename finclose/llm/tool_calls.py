"""Tool calls for chat training: each call with its result, in an order that works.

Calls and results of a conversation carry an identifier, which may come back in later
turns. They are joined by it and by their place in the conversation, put after the call
that they wait for, checked against the tools' parameters, and written as canonical
JSON: sorted keys, no blanks, one form for equal content.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finclose.llm.tables import stored

POSITIONS_AT_ONCE = 4096
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def _is_kind(value: object, kind: object) -> bool:
    """Whether a value has a JSON schema's type; true and false are no numbers."""
    return isinstance(value, _TYPES.get(str(kind), ())) and (not isinstance(value, bool) or kind == "boolean")


def _value_errors(name: str, value: object, schema: object) -> list[str]:
    if isinstance(schema, bool):
        return [] if schema else [f"{name} is unknown"]
    if not isinstance(schema, dict):
        return [f"{name} has no readable schema"]
    kinds, allowed = schema.get("type", []), schema.get("enum")
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{name} is no {' or '.join(map(str, kinds))}"]
    if isinstance(allowed, list) and not any(value == a and isinstance(value, bool) == isinstance(a, bool) for a in allowed):
        return [f"{name} has no allowed value"]
    if isinstance(value, dict):
        return _member_errors(f"{name}.", value, schema)
    if isinstance(value, list) and "items" in schema:
        return [error for i, item in enumerate(value) for error in _value_errors(f"{name}[{i}]", item, schema["items"])]
    return []


def _member_errors(prefix: str, members: dict, schema: dict) -> list[str]:
    known, required = schema.get("properties", {}), schema.get("required", [])
    if not isinstance(known, dict) or not isinstance(required, list):
        return [f"{prefix or 'arguments '}has no readable schema"]
    errors = [f"{prefix}{name} is missing" for name in required if name not in members]
    for name in sorted(members):
        errors += _value_errors(prefix + name, members[name], known.get(name, schema.get("additionalProperties", True)))
    return errors


def argument_errors(arguments: object, schema: object) -> list[str]:
    """What is wrong with a call's arguments under a JSON schema: ``type``, ``enum``,
    ``properties``, ``required``, ``additionalProperties`` and ``items``, at any depth.
    A schema that can't be read is an error of the call."""
    if not isinstance(arguments, dict):
        return ["arguments are no object"]
    return _member_errors("", arguments, schema) if isinstance(schema, dict) else ["arguments have no readable schema"]


def _utf8(text: str) -> str:
    """Half surrogate pairs, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _not_json(constant: str):
    raise ValueError(f"{constant} is no JSON")


def canonical_call(name: str | None, text: str | None, call_id: object, content: str | None, tools: dict[str, dict]) -> tuple[list[str], str]:
    """A call's errors and its canonical JSON. Arguments that aren't JSON, hold numbers
    beyond a double's range or are nested too deeply to read become null."""
    def written(arguments):
        return _utf8(json.dumps({"arguments": arguments, "call_id": call_id, "name": name, "result": content},
                                sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))

    try:
        arguments = json.loads(text or "", parse_constant=_not_json)
        message = written(arguments)
    except (ValueError, RecursionError):
        arguments, message = None, written(None)
    errors = argument_errors(arguments, tools[name]) if name in tools else ["tool is unknown"]
    return [_utf8(error) for error in errors], message


def _calls_so_far(mentions: DataFrame, *ties: str) -> DataFrame:
    """``mentions`` with ``repeat``: how many rows with ``is_call`` 1 have the same
    ``conv_id`` and ``call_id`` and come no later by ``position`` and ``turn_order``.

    Blocks of positions are counted each by itself and then shifted by the calls of
    earlier blocks, so that no task sorts all rows of an id that is used everywhere.
    """
    key = ["conv_id", "call_id"]
    mentions = mentions.withColumn("block", F.floor(F.col("position") / POSITIONS_AT_ONCE))
    inside = Window.partitionBy(*key, "block").orderBy("position", "turn_order", *ties).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = mentions.groupBy(*key, "block").agg(F.sum("is_call").alias("calls")).select(
        *key, "block", F.coalesce(F.sum("calls").over(earlier), F.lit(0)).alias("before"))
    return mentions.withColumn("here", F.sum("is_call").over(inside)).join(blocks, [*key, "block"]).withColumn(
        "repeat", F.col("here") + F.col("before")).drop("block", "here", "before")


def call_depths(waits: DataFrame) -> DataFrame:
    """``conv_id``, ``call`` and ``depth``: how many calls must come before each one.

    ``waits`` has a row for each call, with the call that it waits for in ``up``, or null.
    Every round doubles the distance looked back, so a chain of any length takes few
    rounds. Calls that wait for each other in a circle have a null depth.
    """
    key = ["conv_id", "call"]
    ahead = stored(waits.select(*key, "up", F.col("up").isNotNull().cast("bigint").alias("depth")), "depths")
    total = ahead.count()
    reach = 1
    while reach <= total and ahead.filter("up IS NOT NULL").limit(1).count():
        above = ahead.select("conv_id", F.col("call").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        ahead = stored(ahead.join(above, ["conv_id", "up"], "left").select(
            *key, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        reach *= 2
    return ahead.select(*key, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Every call with its result, checked and serialised.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text) and
    ``after`` (a call_id or null); ``results`` has ``conv_id``, ``call_id`` and
    ``content``; both may have ``position``, their place in the conversation (0 if null or
    absent). ``tools`` gives each tool's parameters as a JSON schema. Returns ``conv_id``,
    ``call_id``, ``repeat`` (1 for the first call with that id, 2 for the next),
    ``depth`` (sort a conversation by it, then by call_id and repeat), ``answered``,
    ``n_results``, ``errors`` and ``message`` (canonical JSON).

    An id means the last call that has it up to that position, else the first one. A call
    keeps the first of its results. Calls equal in all these columns are one call. Calls without
    a conversation or id can't be linked and are left out, and so are results without a
    call. Empty tables give an empty one.
    """
    key = ["conv_id", "call_id"]

    def placed(rows: DataFrame, *columns: str) -> DataFrame:
        position = F.coalesce(F.col("position").cast("bigint"), F.lit(0)) if "position" in rows.columns else F.lit(0)
        return rows.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").select(*key, *columns, position.cast("bigint").alias("position"))

    unique = placed(calls, "name", "arguments", "after").distinct().select("*", F.lit(1).alias("turn_order"), F.lit(1).alias("is_call"))
    calls = stored(_calls_so_far(unique, "name", "arguments", "after"), "calls").withColumn("call", F.struct("call_id", "repeat"))
    # A call that waits for its own id means the call before it.
    waiting = calls.filter("after IS NOT NULL").select(
        "conv_id", F.col("after").alias("call_id"), "position", F.when(F.col("after") == F.col("call_id"), 0).otherwise(2).alias("turn_order"),
        F.lit(0).alias("is_call"), F.col("call").alias("waiting"))
    answers = placed(results, "content").select("*", F.lit(2).alias("turn_order"), F.lit(0).alias("is_call"), F.lit(True).alias("answer"))
    mentions = calls.select(*key, "position", "turn_order", "is_call").unionByName(waiting, True).unionByName(answers, True)
    meant = stored(_calls_so_far(mentions).filter("is_call = 0").withColumn("repeat", F.greatest("repeat", F.lit(1))), "mentions")

    there = calls.select("conv_id", F.col("call").alias("up"))
    edges = meant.filter("waiting IS NOT NULL").select("conv_id", F.col("waiting").alias("call"), F.struct("call_id", "repeat").alias("up"))
    depths = call_depths(calls.select("conv_id", "call").join(edges.join(there, ["conv_id", "up"]), ["conv_id", "call"], "left"))
    answered = meant.filter("answer").groupBy(*key, "repeat").agg(
        F.min(F.struct("position", "content"))["content"].alias("content"), F.count(F.lit(1)).alias("n_results"))
    linked = calls.join(depths, ["conv_id", "call"]).join(answered, [*key, "repeat"], "left").select(
        *key, "repeat", "depth", F.col("n_results").isNotNull().alias("answered"), F.coalesce("n_results", F.lit(0)).alias("n_results"),
        "name", "arguments", "content")
    kept = [*key, "repeat", "depth", "answered", "n_results"]

    def serialise(batches):
        for batch in batches:
            errors, messages = [], []
            for name, text, call_id, content, depth in zip(*(batch.column(c).to_pylist() for c in ("name", "arguments", "call_id", "content", "depth"))):
                found, message = canonical_call(name, text, call_id, content, tools)
                errors.append(found + ["waits for itself"] * (depth is None))
                messages.append(message)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())], [*kept, "errors", "message"])

    types = dict(linked.dtypes)
    return linked.mapInArrow(serialise, ", ".join(f"{c} {types[c]}" for c in kept) + ", errors array<string>, message string")
