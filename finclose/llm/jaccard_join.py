"""N-gram Jaccard join: which documents say nearly the same, and the groups they form.

Two documents link when the sets of their word shingles have a Jaccard
similarity of at least ``percent`` per cent. Sets are compared exactly; the steps
before only save comparisons and lose no link:

1. Equal sets are joined first and stand for one node from there on.
2. Linked sets share one of their rarest shingles, so only rows that share such
   a shingle meet. Rarity comes from counts of hashed shingle groups over all
   documents; any order would be right, a good one keeps common passages out.
3. Where rows of different components meet, an R-tree over their count vectors
   (see ``count_tree``) drops pairs whose largest possible overlap is too small.
   At the rarest shingle that two sets share, neither can share its rarer ones, so
   what each has left bounds the overlap too, and most pairs pass at few shingles.
4. The shingle sets of the pairs left are intersected.

Groups of near copies would make a pair of any two members. They are first
linked through the smallest member under a shared min-hash. Then follow rounds of all
pairs at shingles that few nodes share and, at the others, each node with its most
promising partner in another component. A round at least halves the components that
still link, and the rounds end when one finds hardly any. Only then are all pairs tried that
could still connect two components. Before any pair leaves its task, counts in many small
groups bound its overlap almost exactly, so that hardly any pair is left by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.components import connected_components
from finclose.llm.count_tree import overlap_pairs
from finclose.llm.tables import small_or_not, stored
from finclose.llm.words import mix, shingles, word_hashes, word_runs

RARITY_BITS = 18
COUNT_GROUPS = 64
FINE_GROUPS = 512
BROADCAST_ROWS = 500_000
KEY_BITS = 40
MIN_HASHES = 2
LEAST = 8
FEW_ROWS = 16
BLOCK_ROWS = 2000
PAIRS_AT_ONCE = 200

_SKETCH = ("doc_id bigint, text_hash bigint, node bigint, n_shingles bigint, least array<bigint>, "
           "rarest array<bigint>, counts array<int>, fine binary")


def _small_or_not(df: DataFrame) -> DataFrame:
    return small_or_not(df, BROADCAST_ROWS)


def _groups(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _node(hashes: np.ndarray) -> int:
    """An id of a whole set: equal sets have equal ids."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """The shingle sets of texts ``[first, last)``, a chunk at a time."""
    for first, last, words, bounds in word_hashes(texts):
        yield first, last, [shingles(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]


def _lists(parts: list[np.ndarray], dtype) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).view(dtype))


def group_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many runs of ``size`` words of all documents fall into each of 2**RARITY_BITS
    hash groups; the array has that length whatever the corpus size."""
    def count(batches):
        totals = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for _, _, words, bounds in word_hashes(batch.column("text")):
                totals += np.bincount(_groups(word_runs(words, bounds, size)), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["grp", "n"])

    rows = docs.select("text").mapInArrow(count, "grp bigint, n bigint").groupBy("grp").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << RARITY_BITS, np.int64)
    totals[rows["grp"].to_numpy()] = rows["n"].to_numpy()
    return totals


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: its set's id and size, least hashes, rarest shingles
    and group counts. A set that links with it shares one of ``rarest``."""
    frequencies = docs.sparkSession.sparkContext.broadcast(group_frequencies(docs, size).astype(np.int64))

    def sketch(batches):
        for batch, first, last, sets in ((batch, *part) for batch in batches for part in _sets(batch.column("text"), size)):
            rarest, least, counts, fine = [], [], [], []
            for s in sets:
                n = len(s)
                order = np.argsort(frequencies.value[_groups(s)], kind="stable")
                rarest.append(s[order[:n - (percent * n + 99) // 100 + 1]])
                least.append(s[:LEAST])
                small = np.bincount((s % np.uint64(FINE_GROUPS)).astype(np.int64), minlength=FINE_GROUPS)
                counts.append(small.reshape(-1, COUNT_GROUPS).sum(axis=0).astype(np.int32))
                fine.append(np.minimum(small, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                batch.column("text_hash").slice(first, last - first),
                pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                _lists(least, np.int64), _lists(rarest, np.int64), _lists(counts, np.int32), pa.array(fine, pa.binary()),
            ], ["doc_id", "text_hash", "node", "n_shingles", "least", "rarest", "counts", "fine"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sketch, _SKETCH)


def _same_enough(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose whole shingle sets are similar enough.

    Texts travel to the comparison, since they compress to less than half of their hashes."""
    def compare(batches):
        for batch in batches:
            for at in range(0, len(batch), PAIRS_AT_ONCE):
                some = batch.slice(at, PAIRS_AT_ONCE)
                x, y = ([s for _, _, sets in _sets(some.column(side), size) for s in sets] for side in ("x", "y"))
                shared = np.array([len(np.intersect1d(s, t, assume_unique=True)) for s, t in zip(x, y)])
                total = np.array([len(s) + len(t) for s, t in zip(x, y)])
                yield some.select(["a", "b"]).filter(pa.array((100 + percent) * shared >= percent * total))

    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(wanted.join(nodes, "node").select("node", F.col("doc_id").alias("wanted_id"), "text_hash"), "wanted")
    # The hash of the text tells rows with the same or no doc_id apart.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        _small_or_not(wanted), ["text_hash"]).filter(F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("node", "text").dropDuplicates(["node"])
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")
            .mapInArrow(compare, "a bigint, b bigint"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(_small_or_not(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))


def _min_hash_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Each node with the smallest one that has the same min-hash, if sizes allow a
    link and the least hashes of both make one likely. The searches after this one
    find the links that it leaves out."""
    buckets = nodes.select("node", "n_shingles", "least", F.explode(F.slice("least", 1, MIN_HASHES)).alias("h"))
    first = buckets.groupBy("h").agg(F.min(F.struct("node", "n_shingles", "least")).alias("f"), F.count("*").alias("n")).filter("n > 1")
    alike = 100 * F.size(F.array_intersect("least", "f.least")) >= (percent - 15) * F.size("least")
    return (buckets.join(first, "h").filter("node <> f.node")
            .filter(percent * F.greatest("n_shingles", "f.n_shingles") <= 100 * F.least("n_shingles", "f.n_shingles"))
            .filter(alike)
            .select(F.col("f.node").alias("a"), F.col("node").alias("b")).distinct())


def _shared_rare(nodes: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The rare shingles (``key``) that several nodes have, with those nodes and
    how many rarer ones each has (``place``).

    Of two sets that link, the smaller one has their rarest common shingle among its
    very first, so a shingle that is early in no set is of no use."""
    early = (100 + percent) * (F.col("n_shingles") - F.col("place")) >= 2 * percent * F.col("n_shingles")
    # Most keys occur once. A part of each is enough to tell, and takes less room in a shuffle.
    rare = nodes.select("row", "n_shingles", F.posexplode("rarest").alias("place", "key")).withColumn("early", early).withColumn(
        "part", F.shiftrightunsigned("key", 64 - KEY_BITS))
    shared = stored(rare.groupBy("part").agg(F.count("*").alias("n"), F.max("early").alias("early"))
                    .filter("n > 1 AND early").select("part"), "shared")
    # Row numbers are nearly in order and so take less room in a shuffle than the ids of sets.
    return (rare.select("row", "place", "key", "part").join(_small_or_not(shared), "part")
            .join(_small_or_not(firsts.select("row", "node")), "row").select("node", "place", "key"))


def _counts(table: pa.Table, fine: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """The group counts of all rows: their own, or the sums of their fine counts. What the
    latter leave out may be in any group."""
    points = fine.reshape(len(fine), -1, COUNT_GROUPS).sum(axis=1, dtype=np.int32) + beyond[:, None].astype(np.int32)
    own = table["few"].to_numpy()
    if own.any():
        points[own] = pa.concat_arrays(table["counts"].filter(table["few"]).chunks).flatten().to_numpy().reshape(-1, COUNT_GROUPS)
    return points


def _fine_bound(i: np.ndarray, j: np.ndarray, fine: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """The largest overlap that the fine counts of each pair allow, and what they leave out."""
    bound = np.minimum(beyond[i], beyond[j])
    for at in range(0, len(i), 8192):
        some = slice(at, at + 8192)
        bound[some] += np.minimum(fine[i[some]], fine[j[some]]).sum(axis=1, dtype=np.int64)
    return bound


def _nearest(i: np.ndarray, j: np.ndarray, bound: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row in any pair, the pair that can be the most similar."""
    i, j, bound = np.concatenate([i, j]), np.concatenate([j, i]), np.concatenate([bound, bound])
    order = np.lexsort((-bound / (sizes[i] + sizes[j] - bound), i))
    first = np.unique(i[order], return_index=True)[1]
    return i[order][first], j[order][first]


def _tree_pairs(shared: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int, best: bool, few: bool) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes of different components that share a rare shingle
    and whose count vectors allow enough overlap.

    With ``few``, all pairs at shingles that at most FEW_ROWS nodes have are given, which no
    later search needs to repeat. At the others it is all pairs, or the ``best`` for each node."""
    def search(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            slots = table["slot"].to_numpy()
            whole = int(np.searchsorted(slots, slots[-1], "left")) if len(slots) else 0  # the last slot may go on
            held = table.slice(whole)
            if whole:
                yield match(table.slice(0, whole))
        if held is not None and len(held):
            yield match(held)

    def match(table):
        node, sizes, whole = (table[name].to_numpy() for name in ("node", "n_shingles", "few"))
        fine = np.zeros((len(table), FINE_GROUPS), np.uint8)
        if not whole.all():
            fine[~whole] = np.frombuffer(b"".join(table["fine"].filter(pa.array(~whole)).to_pylist()), np.uint8).reshape(-1, FINE_GROUPS)
        beyond = np.where(whole, 0, sizes - fine.sum(axis=1, dtype=np.int64))  # counts stop at 255
        i, j, bound = overlap_pairs(table["slot"].to_numpy(), sizes, table["root"].to_numpy(), _counts(table, fine, beyond),
                                    sizes - table["place"].to_numpy(), percent)
        many = np.flatnonzero(~whole[i])
        bound[many] = np.minimum(bound[many], _fine_bound(i[many], j[many], fine, beyond))
        likely = (100 + percent) * bound >= percent * (sizes[i] + sizes[j])
        i, j, bound, whole = i[likely], j[likely], bound[likely], whole[i[likely]]
        if best:
            nearest = _nearest(i[~whole], j[~whole], bound[~whole], sizes)
            i, j = np.concatenate([i[whole], nearest[0]]), np.concatenate([j[whole], nearest[1]])
        pairs = np.unique(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    rare = _with_roots(shared, roots)
    meeting = stored(
        rare.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count("*").alias("n"))
        .filter("lo <> hi").filter(F.lit(few) | (F.col("n") > FEW_ROWS))
        .select("key", (F.col("n") <= FEW_ROWS).alias("few"), F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "meeting")
    # A shingle with many rows is dealt out in blocks; any two blocks meet in one slot.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), o -> o <> block) END")
    slot = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    rows = stored(rare.join(_small_or_not(meeting), "key").withColumn("block", block)
                  .select("node", "root", "place", "few", "key", "block", F.explode(others).alias("other"))
                  .select("node", "root", "place", "few", slot.alias("slot")), "meeting_rows")
    # Fine counts are larger than the others, and few pairs meet at shingles that few nodes have.
    counts, fine = F.col("counts"), F.col("fine")
    with_fine = nodes.select("node", "n_shingles", F.lit(None).cast("array<int>").alias("counts"), fine)
    with_counts = nodes.select("node", "n_shingles", counts, F.lit(None).cast("binary").alias("fine"))
    many = with_fine.join(_small_or_not(rows.filter("NOT few")), "node")
    rows = many.unionByName(with_counts.join(_small_or_not(rows.filter("few")), "node")) if few else many
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(partitions, "slot").sortWithinPartitions("slot", "root")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def _grouped_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each row its id, the hash of its text, the size of its set, and for rows with
    words the group's smallest id and the row that stands for it, ``first``."""
    table = stored(sketches(docs, shingle_words, percent).withColumn("row", F.monotonically_increasing_id()), "sketches")
    members = table.filter("node IS NOT NULL")
    firsts = stored(members.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("text"), F.min("row").alias("row"))
                    .select("node", "row", "text.doc_id", "text.text_hash"), "nodes")
    ids = firsts.select("node", "doc_id", "text_hash")
    nodes = members.drop("doc_id").join(_small_or_not(firsts.select("row")), "row", "left_semi")

    def similar(pairs):
        return _same_enough(pairs, docs, ids, shingle_words, percent)

    links = stored(similar(_min_hash_pairs(nodes, percent)), "similar")
    shared = stored(_shared_rare(nodes, firsts, percent), "shared_rows")
    tried, found, best = None, [], True
    while best:
        # Once a round finds next to nothing, all pairs that are left are few.
        best = not found or 100 * found[-1] > found[0]
        pairs = _tree_pairs(shared, nodes, connected_components(links), percent, best, few=tried is None)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        new = stored(similar(pairs), "similar")
        found.append(new.count())
        links, tried = links.union(new), pairs if tried is None else tried.union(pairs)
    roots = connected_components(links)

    grouped = _with_roots(ids, roots)
    # An id goes before none, and the text decides between rows that share one.
    firsts = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    names = grouped.select("node", "root").join(firsts, "root").select("node", "first")
    return table.select("doc_id", "text_hash", "n_shingles", "node").join(names, "node", "left").drop("node")


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns for each row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest doc_id reachable by links, itself included).

    Null, empty and blank texts have no shingles and link with nothing. Texts
    shorter than a shingle count as one shingle. Rows that repeat a doc_id are
    answered one by one; a null doc_id never names a component unless all its
    members have none. An empty table gives an empty result.
    """
    return _grouped_rows(docs, shingle_words, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest doc_id.

    All columns stay. Rows without words are nobody's copies and stay. Rows are told apart by
    their id and text, so that rows without an id, or with the same one, are judged each by
    itself. Of rows that repeat both, one stays.
    """
    groups = _grouped_rows(docs, shingle_words, percent).filter("first IS NOT NULL")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    marked = stored(groups.groupBy(F.col("doc_id").alias("_copy_id"), F.col("text_hash").alias("_copy_text")).agg(
        F.max(stays).alias("_stays"), F.count("*").alias("_rows")).filter("_rows > 1 OR NOT _stays"), "copies")
    rows = docs.withColumn("_text", F.xxhash64("text"))
    same = lambda marks: rows["doc_id"].eqNullSafe(marks["_copy_id"]) & (rows["_text"] == marks["_copy_text"])
    repeated = _small_or_not(marked.filter("_stays"))
    once = rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "_text"])
    marked = _small_or_not(marked)
    return rows.join(marked, same(marked), "left_anti").union(once).drop("_text")
