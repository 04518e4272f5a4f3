"""Mixing overlapping sources to target weights.

Documents that belong to the same set of sources are interchangeable, so the mix is
decided for these sets: a minimum-cost flow carries words from each set to the
quotas of its sources, where taking a word once is free and repeating it costs more
with every copy. Which documents of a set are taken then follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.llm.expressions import parts
from finclose.llm.tables import stored

_BUCKETS = 1 << 12


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_copies: int) -> list[float]:
    """``total`` shared by weight, where no source gets more than ``most_copies``
    times its size; what it can't take is shared among the others."""
    found: dict[int, float] = {}
    while len(found) < len(sizes):
        left = total - sum(found.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in found)
        share = {i: left * weights[i] / open_weight for i in range(len(sizes)) if i not in found}
        full = {i: float(most_copies * sizes[i]) for i, t in share.items() if t > most_copies * sizes[i]}
        found |= full or share
    return [found[i] for i in range(len(sizes))]


def cheapest_flow(capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most_copies: int) -> list[int]:
    """Words to take from each set so that the sources' quotas are met as far as
    possible at the least cost, the k-th copy of a word costing k - 1.

    ``members`` lists each set's sources. Successive shortest paths; every step uses
    up a set's copy or a quota, so there are few steps whatever the sizes.
    """
    sets, sources = len(capacities), len(quotas)
    routed = [dict.fromkeys(m, 0) for m in members]
    taken, left = [0] * sets, list(quotas)
    while True:
        # Cheapest way to one more word for each source: from a set that has room, or
        # by taking over a word from a source that can get another one elsewhere.
        cost = {s: (taken[s] // capacities[s], None) for s in range(sets) if 0 < capacities[s] * most_copies > taken[s]}
        reach: dict[int, tuple[int, int]] = {}
        changed = True
        while changed:
            changed = False
            for s, (c, _) in list(cost.items()):
                for source in members[s]:
                    if source not in reach or c < reach[source][0]:
                        reach[source] = (c, s)
                        changed = True
            for s in range(sets):
                for source, words in routed[s].items():
                    if words and source in reach and reach[source][1] != s and (s not in cost or reach[source][0] < cost[s][0]):
                        cost[s] = (reach[source][0], source)
                        changed = True
        ends = [(reach[source][0], source) for source in range(sources) if left[source] > 0 and source in reach]
        if not ends:
            return taken
        source = end = min(ends)[1]
        path, room = [], left[end]
        while source is not None:
            s = reach[source][1]
            back = cost[s][1]
            path.append((s, source, back))
            room = min(room, routed[s][back] if back is not None else capacities[s] - taken[s] % capacities[s])
            source = back
        for s, source, back in path:
            routed[s][source] += room
            if back is None:
                taken[s] += room
            else:
                routed[s][back] -= room
        left[end] -= room


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_copies: int = 2, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with a struct ``mix``: ``size`` (words), ``source_size`` and
    ``target`` (of its first source), and ``copies`` that the mix takes of it.

    ``docs`` needs ``doc_id`` and ``text``; ``sources`` is an array of names, where null
    is a name too. In code point order, null last, the sources weigh ``weights`` in
    turn. Together they get ``share`` times all words, each at most ``most_copies``
    times its own. A set's copies differ by one at most; the total misses its flow by
    less than one document. The choice depends on the seed, doc_id and text alone, so
    repeated rows are taken or left together. Null and empty texts have no words and
    ``copies`` of 0 or more without effect; an existing column ``mix`` is replaced.

    Only one row for each set of sources in use reaches the driver, and is sent to
    the executors.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(sources))
    size = F.size(parts(F.coalesce(F.col("text"), F.lit("")), r"[ \t-\r]")).cast("bigint")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)
    sized = stored(docs.select(F.to_json(names).alias("set"), names.alias("names"), size.alias("size"), draw.alias("draw")), "sizes")
    sets = sized.groupBy("set").agg(F.first("names").alias("names"), F.sum("size").alias("size")).orderBy("set").collect()
    order = sorted({n for s in sets for n in s["names"]}, key=lambda n: (n is None, (n or "").encode()))
    at = {name: i for i, name in enumerate(order)}
    sizes = [sum(s["size"] for s in sets if name in s["names"]) for name in order]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(order))], share * sum(s["size"] for s in sets), most_copies)
    flow = cheapest_flow([s["size"] for s in sets], [[at[n] for n in s["names"]] for s in sets], [round(g) for g in goals], most_copies)

    plan = spark.createDataFrame(
        [(s["set"], sizes[at[s["names"][0]]], goals[at[s["names"][0]]], *divmod(f, max(1, s["size"])))
         for s, f in zip(sets, flow) if s["names"]],
        "set string, source_size bigint, target double, whole bigint, rest bigint")
    # The rest of a set's flow: its documents in order of their draw until it is reached.
    # Sums over ranges of draws find the range where that happens; only it is sorted.
    drawn = sized.filter("size > 0").withColumn("bucket", F.shiftrightunsigned("draw", 63 - _BUCKETS.bit_length() + 1))
    in_order = Window.partitionBy("set").orderBy("bucket")
    ranges = (drawn.groupBy("set", "bucket").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(in_order))
              .join(F.broadcast(plan), "set").filter("rest > 0 AND until >= rest AND until - words < rest")
              .select("set", "bucket", "rest", (F.col("until") - F.col("words")).alias("before")))
    until = F.col("before") + F.sum("size").over(Window.partitionBy("set").orderBy("draw"))
    last = (drawn.join(F.broadcast(ranges), ["set", "bucket"]).withColumn("until", until)
            .filter(F.col("until") - F.col("size") / 2 <= F.col("rest")).groupBy("set").agg(F.max("draw").alias("up_to")))
    first = ranges.select("set", (F.shiftleft("bucket", 63 - _BUCKETS.bit_length() + 1) - 1).alias("below"))
    chosen = stored(plan.join(first, "set", "left").join(last, "set", "left"), "mix-plan").select(
        F.col("set").alias("mix_set"), "source_size", "target", "whole", F.coalesce("up_to", "below", F.lit(-1)).alias("mix_up_to"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "mix")).alias("doc"), size.alias("size"), draw.alias("draw"), F.to_json(names).alias("set"))
    copies = F.col("whole") + (F.col("draw") <= F.col("mix_up_to")).cast("bigint")
    return rows.join(F.broadcast(chosen), F.col("set") == F.col("mix_set"), "left").select(
        "doc.*", F.struct("size", "source_size", "target", F.coalesce(copies, F.lit(0)).alias("copies")).alias("mix"))


def mixed(docs: DataFrame, sources: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
          most_copies: int = 2, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``docs``'s columns.
    Documents without words are left out. See ``mix_sources``."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", sources.alias("sources"))
    taken = mix_sources(rows, F.col("sources"), weights, share, most_copies, seed).filter("mix.size > 0 AND mix.copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy")).select("doc.*")
