"""Katz backoff language model: trained on the corpus, scoring every text of it.

Words are hashed to 64 bits. Each text is its words and an end token. The model is

    p(w | h) = d * count(h w) / (count(h) + 0.5)     if the n-gram was seen,
               backoff(h) * p(w | shorter h)         otherwise,

with Good-Turing discounts d for small counts and backoff weights that make every
distribution sum to exactly 1. What single words leave over is the probability of
an unseen word.

``score_texts`` keeps all n-grams of two and three words. Every place of a text is dealt,
with the words around it, to the part of its word. There, all that follows the word and
all that precedes it is known, so that no table of n-grams has to be written or joined.
Places travel as packed columns, a few bytes each. Words too frequent for one part are
dealt over several by the word before them.

``train`` gives a model of bounded size, to take to other texts: n-grams that make up at
least ``SHARE`` of all training tokens, at most 1 / ``SHARE`` of each length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.tables import small_or_not, stored
from finclose.llm.words import mix, word_hashes

COMMON_SHARE = 1e-6
SHARE = 1e-5
GOOD_TURING_BELOW = 6
MOST_NUMBERED = 1 << 19
LOG_STEPS = 1 << 32  # whole numbers of such steps take fewer bytes than floats
FREQUENT_SHARE = 1 / 256
PLACES_PER_PART = 750_000
PLACES_PER_BLOCK = 1_000_000

_U = np.uint64
_END, _START = mix(np.array([1, 2], _U))
# Codes of words: the place before a text, the one after it, then common words by their
# rank; from _RARE on, hashes of all others.
_BEFORE, _AFTER, _FIRST, _RARE = _U(0), _U(1), 2, _U(1 << 47)


def _sequences(batches):
    """For each chunk of texts: the batch's slice, all tokens with an end after each
    text, the tokens one and two places before, and the texts' offsets."""
    for batch in batches:
        for first, last, words, bounds in word_hashes(batch.column("text")):
            offsets = bounds - bounds[0] + np.arange(len(bounds))
            tokens = np.full(offsets[-1], _END, _U)
            inside = np.ones(len(tokens), bool)
            inside[offsets[1:] - 1] = False
            tokens[inside] = words
            before = np.concatenate([[_START], tokens[:-1]])
            before[offsets[:-1]] = _START
            earlier = np.concatenate([[_START], before[:-1]])
            earlier[offsets[:-1]] = _START
            yield batch.slice(first, last - first), tokens, before, earlier, offsets


def _joined(*words: np.ndarray) -> np.ndarray:
    """One key for a run of words."""
    total = np.zeros(len(words[-1]), _U)
    for word in words:
        total = mix(total * _U(0x9E3779B97F4A7C15) + word)
    return total


class Table(NamedTuple):
    """Sorted keys with a value each."""
    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and their positions (0 where they aren't)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        there = self.keys[at] == keys
        return there, np.where(there, at, 0)

    def get(self, keys: np.ndarray, default: float = 0.0) -> np.ndarray:
        there, at = self.find(keys)
        return np.where(there, self.values[at] if len(self.values) else default, default)


def _counted(docs: DataFrame, keys, columns: list[str]) -> DataFrame:
    """Counts of what ``keys`` yields for each chunk: equal-length arrays, the first a key."""
    def count(batches):
        for _, tokens, before, earlier, _ in _sequences(batches):
            found = keys(tokens, before, earlier)
            unique, first, counts = np.unique(found[0], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique.view(np.int64)), *(pa.array(x[first].view(np.int64)) for x in found[1:]), pa.array(counts)], [*columns, "n"])

    schema = ", ".join(f"{c} bigint" for c in [*columns, "n"])
    return docs.mapInArrow(count, schema).groupBy("key").agg(*(F.first(c).alias(c) for c in columns[1:]), F.sum("n").alias("n"))


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Katz's discount for each count below ``GOOD_TURING_BELOW``, from how many
    n-grams have each count; half a count is taken off where these are too few to tell."""
    top = GOOD_TURING_BELOW
    n = [of_counts.get(r, 0) for r in range(top + 1)]
    factors = np.ones(top)
    for r in range(1, top):
        common = top * n[top] / n[1] if n[1] else 1.0
        d = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        factors[r] = d if 0 < d < 1 else (r - 0.5) / r
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    small = np.minimum(counts, len(factors) - 1)
    return counts * np.where(counts < len(factors), factors[small], 1.0)


def _discounted(factors: np.ndarray) -> Column:
    """``discounted`` of the column ``n``."""
    factor = F.element_at(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(len(factors) - 1)).cast("int") + 1)
    return F.col("n") * F.when(F.col("n") < len(factors), factor).otherwise(1.0)


class Model(NamedTuple):
    """The frequent part of the model, of bounded size; logarithms are to base 10."""
    counts: Table        # common words: training count
    words: Table         # common words: probability
    grams: tuple[Table, Table]     # n-grams of two and three words: log probability
    backoffs: tuple[Table, Table]  # histories: log backoff weight

    def log_known(self, depth: int, word, word_log, history: list[np.ndarray]) -> np.ndarray:
        """log p(word | history), from the longest history down; ``word_log`` is the
        logarithm of the word's own probability."""
        if depth < 0:
            return word_log
        key = history[-1] if depth == 0 else _joined(*history[-1 - depth:])
        there, at = self.grams[depth].find(_joined(*history[-1 - depth:], word))
        shorter = self.backoffs[depth].get(key) + self.log_known(depth - 1, word, word_log, history)
        return np.where(there, self.grams[depth].values[at] if len(self.grams[depth].values) else 0.0, shorter)


def _sorted(keys, values) -> Table:
    order = np.argsort(keys)
    return Table(keys[order], values[order])


class Level(NamedTuple):
    """All n-grams of one length."""
    grams: DataFrame     # key, history, n, p
    backoffs: DataFrame  # key of the history, n, log_backoff


def _level(found: DataFrame, lower: DataFrame) -> Level:
    """Probabilities of the n-grams ``found`` (key, history, suffix, n) and backoff weights
    of their histories; ``lower`` has the suffixes' own probabilities.

    A history is always followed by a token, so its count is the sum of its n-grams'."""
    low = found.filter(F.col("n") <= GOOD_TURING_BELOW).groupBy("n").count().collect()
    mass = _discounted(discounts({r["n"]: r["count"] for r in low}))
    lower = small_or_not(lower.select(F.col("key").alias("suffix"), F.col("p").alias("lower")))
    sums = found.join(lower, "suffix").groupBy("history").agg(F.sum("n").alias("n"), F.sum(mass).alias("mass"), F.sum("lower").alias("lower"))
    left, covered = 1 - F.col("mass") / (F.col("n") + 0.5), 1 - F.col("lower")
    backoffs = stored(sums.select(F.col("history").alias("key"), "n", F.log10(
        F.greatest(left, F.lit(1e-300)) / F.greatest(covered, F.lit(1e-12))).alias("log_backoff")), "backoffs")
    histories = small_or_not(backoffs.select(F.col("key").alias("history"), F.col("n").alias("n_history")))
    return Level(stored(found.join(histories, "history").select(
        "key", "history", "n", (mass / (F.col("n_history") + 0.5)).alias("p")), "ngrams"), backoffs)


def _frequent(level: Level, least: float) -> tuple[Table, Table]:
    grams, backoffs = (t.filter(F.col("n") >= least).toArrow() for t in level)
    return (_sorted(grams["key"].to_numpy().view(_U), np.log10(grams["p"].to_numpy())),
            _sorted(backoffs["key"].to_numpy().view(_U), backoffs["log_backoff"].to_numpy()))


def train(docs: DataFrame) -> tuple[Model, DataFrame, dict]:
    """The model over all of ``docs``: its frequent part, the table of all words (``key``,
    ``n``, ``p``), and totals."""
    words = stored(_counted(docs, lambda tokens, before, earlier: [tokens], ["key"]), "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first().asDict()
    few = {r["n"]: r["count"] for r in words.filter(F.col("n") <= GOOD_TURING_BELOW).groupBy("n").count().collect()}
    factors, scale = discounts(few), total["tokens"] + 0.5
    small = sum(factors[r] * r * few.get(r, 0) - r * few.get(r, 0) for r in range(1, GOOD_TURING_BELOW))
    words = words.withColumn("p", _discounted(factors) / scale)

    common = words.filter(F.col("n") >= max(1, COMMON_SHARE * total["tokens"])).toArrow()
    counts = _sorted(common["key"].to_numpy().view(_U), common["n"].to_numpy())
    probabilities = Table(counts.keys, discounted(counts.values, factors) / scale)

    def triples(tokens, before, earlier):
        inside = before != _START
        e, b, t = earlier[inside], before[inside], tokens[inside]
        return [_joined(e, b, t), _joined(e, b), _joined(b, t)]

    pairs = stored(_counted(docs, lambda tokens, before, earlier: [_joined(before, tokens), before, tokens], ["key", "history", "suffix"]), "counts")
    two = _level(pairs, words)
    three = _level(stored(_counted(docs, triples, ["key", "history", "suffix"]), "counts"), two.grams)
    least = max(1, SHARE * total["tokens"])
    (grams2, backoffs2), (grams3, backoffs3) = _frequent(two, least), _frequent(three, least)
    total |= {"log_unseen": float(np.log10((0.5 - small) / scale))}
    return Model(counts, probabilities, (grams2, grams3), (backoffs2, backoffs3)), words, total


class Vocabulary(NamedTuple):
    """What every task knows about single words: common words, and totals."""
    words: Table            # keys of common words: code
    counts: np.ndarray      # training count by code
    spread: np.ndarray      # by code, over how many parts a frequent word is dealt
    parts: int
    factors: np.ndarray     # discounts of single words
    unseen: float           # what they leave over for an unseen word
    tokens: int
    distinct: int

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        there, at = self.words.find(tokens)
        return np.where(there, self.words.values[at] if len(self.words.values) else _BEFORE, tokens >> _U(17) | _RARE)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words with these training counts; of any unseen word where they are 0."""
        return np.where(counts > 0, discounted(counts.astype(np.int64), self.factors), self.unseen) / (self.tokens + 0.5)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def part(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        part, frequent = mix(word + _U(1)) % _U(self.parts), np.flatnonzero(word < len(self.spread))
        part[frequent] = (part[frequent] + mix(before[frequent] + _U(1)) % self.spread[word[frequent]]) % _U(self.parts)
        return part


def _vocabulary(texts: DataFrame) -> Vocabulary:
    words = stored(_counted(texts, lambda tokens, before, earlier: [tokens], ["key"]), "words")
    of_counts = words.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    n, many = of_counts["n"].to_numpy(), of_counts["count"].to_numpy()
    tokens, factors = int(n @ many), discounts(dict(zip(n.tolist(), many.tolist())))
    fit = n[np.cumsum(many) <= MOST_NUMBERED]
    common = words.filter(F.col("n") >= int(fit[-1] if len(fit) else tokens + 1)).toArrow()
    keys, counts = common["key"].to_numpy().view(_U), common["n"].to_numpy()
    order = np.lexsort((keys, -counts))
    codes = np.empty(len(keys), _U)
    codes[order] = np.arange(_FIRST, len(keys) + _FIRST)
    parts = 1 + tokens // PLACES_PER_PART
    texts_n = counts[keys == _END].sum()  # each text has one end
    frequent = counts[order][counts[order] > min(PLACES_PER_PART, FREQUENT_SHARE * tokens)]
    spread = np.concatenate([[texts_n, 0], frequent]) // PLACES_PER_PART + 1
    unseen = 0.5 + float((n - discounted(n, factors)) @ many)
    return Vocabulary(_sorted(keys, codes), np.concatenate([[0, 0], counts[order]]), np.minimum(spread, parts).astype(_U), parts, factors, unseen,
                      tokens, int(many.sum()))


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit values, equal bytes of all rows side by side and compressed."""
    planes = np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, columns: int, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * columns * rows, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, rows).transpose(0, 2, 1)).view(_U)[:, :, 0]


def _key(*words: np.ndarray) -> np.ndarray:
    """A number for each run of codes, for comparing them."""
    total = words[0]
    for word in words[1:]:
        total = total * _U(0x9E3779B97F4A7C15) + word
    return total


_TEXT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64())])
_TEXTS = "array<struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,base:double>>"
_DEALT = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("held_out", pa.bool_()), ("places", pa.int64()), ("packed", pa.binary())])


def _encoded(docs: DataFrame, shared) -> DataFrame:
    """Blocks of texts: the codes of their tokens, and what single common words tell of each text."""
    def block(number, some):
        known = shared.value
        ids, held = (pa.concat_arrays([batch.column(c) for batch, _, _ in some]) for c in ("doc_id", "held_out"))
        sizes = np.concatenate([np.diff(offsets) for _, _, offsets in some])
        codes = known.codes(np.concatenate([tokens for _, tokens, _ in some]))
        first, there = np.cumsum(sizes) - sizes, codes < _RARE
        base = np.where(there, known.base(known.counts)[np.where(there, codes, _AFTER).astype(np.int64)], 0.0)
        texts = pa.StructArray.from_arrays([
            ids.cast(pa.int64()), held, pa.array(sizes), pa.array(np.add.reduceat(there.astype(np.int64), first)),
            pa.array(np.add.reduceat(base, first))], fields=list(_TEXT))
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([len(codes)]), pa.array([_packed(codes)]),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), texts)], ["block", "tokens", "codes", "texts"])

    def encode(batches):
        number, some, size = TaskContext.get().partitionId() << 32, [], 0
        for batch, tokens, _, _, offsets in _sequences(batches):
            some.append((batch, tokens, offsets))
            size += len(tokens)
            if size >= PLACES_PER_BLOCK:
                yield block(number, some)
                number, some, size = number + 1, [], 0
        if some:
            yield block(number, some)

    return stored(docs.mapInArrow(encode, f"block bigint, tokens bigint, codes binary, texts {_TEXTS}"), "codes")


def _dealt(blocks: DataFrame, shared) -> DataFrame:
    """All places of all texts: the word before, the word, the word after and the text's
    number in its block, packed for each part."""
    def deal(batches):
        known = shared.value
        for batch in batches:
            for number, n, packed, texts in zip(*(batch.column(c) for c in ("block", "tokens", "codes", "texts"))):
                sizes, held = (texts.values.field(c).to_numpy(zero_copy_only=False) for c in ("n_tokens", "held_out"))
                first = np.cumsum(sizes) - sizes
                word = np.insert(_unpacked(packed.as_py(), 1, n.as_py())[0], first, _BEFORE)
                starts = first + np.arange(len(first))
                before, after = np.roll(word, 1), np.roll(word, -1)
                before[starts] = after[starts]
                after[starts + sizes] = _AFTER
                text = np.repeat(np.arange(len(sizes), dtype=_U), sizes + 1)
                group = 2 * known.part(before, word) + np.repeat(held.astype(_U), sizes + 1)
                order = np.argsort(group.astype(np.min_scalar_type(2 * known.parts)), kind="stable")
                groups, begin = np.unique(group[order], return_index=True)
                for key, places in zip(groups.tolist(), np.split(order, begin[1:])):
                    yield pa.RecordBatch.from_pylist([{
                        "part": key // 2, "block": number.as_py(), "held_out": key % 2 == 1, "places": len(places),
                        "packed": _packed(before[places], word[places], after[places], text[places])}], schema=_DEALT)

    return blocks.mapInArrow(deal, "part bigint, block bigint, held_out boolean, places bigint, packed binary")


def _places(table: pa.Table, held_out: bool) -> np.ndarray:
    """Word before, word and word after of a part's places in held-out texts, or in others."""
    found = [np.zeros((4, 0), _U)]
    for held, n, packed in zip(*(table[c].to_pylist() for c in ("held_out", "places", "packed"))):
        if held == held_out:
            found.append(_unpacked(packed, 4, n))
    return np.concatenate(found, axis=1)[:3]


def _neighbours(blocks: DataFrame, shared) -> DataFrame:
    """What the part of a word can't know alone, as sums by ``key`` and ``other``.

    For the part of the word ``key``: the probability of all rare words that follow it
    (``other`` is ``_AFTER``). With the part -1: how often ``other`` follows a frequent
    word, and the probability of all that do; and, with the key -2 or -3, how many n-grams
    of that length have the count ``other``. Without a value: that a part needs to know
    how often ``other`` follows a frequent word."""
    def count(table):
        known, rows = shared.value, []

        def add(part, key, other, value):
            rows.append([np.broadcast_to(c, np.shape(key)).astype(t) for c, t in zip((part, key, other, value), (np.int64,) * 3 + (float,))])

        before, word, after = _places(table, False)
        needed = np.concatenate([(w[which], a[which]) for w, a in ((word, after), _places(table, True)[1:])
                                 for which in [(w < len(known.spread)) & (a != _AFTER)]], axis=1)
        needed = needed[:, np.unique(_key(*needed), return_index=True)[1]]
        add(table["part"][0].as_py(), *needed, np.nan)

        inside = word != _BEFORE
        before, word, after = before[inside], word[inside], after[inside]
        triples = np.unique(_key(before, word, after)[after != _AFTER], return_counts=True)[1]
        _, at, n = np.unique(_key(before, word), return_index=True, return_counts=True)
        for size, counts in ((2, n), (3, triples)):
            add(-1, np.full(GOOD_TURING_BELOW, -size), np.arange(1, GOOD_TURING_BELOW + 1),
                np.bincount(np.minimum(counts, GOOD_TURING_BELOW + 1), minlength=GOOD_TURING_BELOW + 2)[1:-1])
        before, word = before[at], word[at]
        frequent, rare = before < len(known.spread), word >= _RARE
        add(-1, before[frequent], word[frequent], n[frequent])
        words, which = np.unique(word[rare], return_inverse=True)
        counts = known.counts[np.where(rare, _AFTER, word).astype(np.int64)]
        counts[rare] = np.bincount(which, n[rare], len(words))[which]
        ahead, which = np.unique(before[rare | frequent], return_inverse=True)
        add(np.where(ahead < len(known.spread), -1, (mix(ahead + _U(1)) % _U(known.parts)).astype(np.int64)), ahead, _AFTER,
            np.bincount(which, known.probability(counts[rare | frequent]), len(ahead)))
        return pa.table([np.concatenate(c) for c in zip(*rows)], names=["part", "key", "other", "value"])

    return stored(_dealt(blocks, shared).groupBy("part").applyInArrow(count, "part bigint, key bigint, other bigint, value double"), "neighbours")


def _log_backoff(left: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(left, 1e-300) / np.maximum(1 - lower, 1e-12))


def _frequent_words(sums: DataFrame, factors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """By code, how often each frequent word is followed by another, and its backoff weight."""
    follows = F.col("other") != int(_AFTER)
    rows = sums.filter("part = -1 AND key >= 0").withColumn("n", F.when(follows, F.col("value").cast("bigint"))).groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(_discounted(factors)).alias("mass"), F.sum(F.when(~follows, F.col("value"))).alias("lower")).toArrow()
    found = np.zeros((2, count))
    n = rows["n"].to_numpy()
    found[:, rows["key"].to_numpy()] = n, _log_backoff(1 - rows["mass"].to_numpy() / (n + 0.5), rows["lower"].to_numpy())
    return found[0], found[1]


class _Part:
    """The model of all places around some words."""

    def __init__(self, known: Vocabulary, factors: list[np.ndarray], frequent: tuple[np.ndarray, np.ndarray], places: np.ndarray, neighbours: pa.Table):
        self.known, self.frequent = known, frequent[1]
        before, word, after = places
        self.rare = Table(*np.unique(word[word >= _RARE], return_counts=True))
        key, other = (neighbours[c].to_numpy().astype(np.int64).view(_U) for c in ("key", "other"))
        value, given = neighbours["value"].to_numpy(), other != _AFTER

        # What follows each word; of frequent ones, from all parts.
        own = (after != _AFTER) & (word >= len(known.spread))
        pairs, at, n = np.unique(_key(word[own], after[own]), return_index=True, return_counts=True)
        first, second = word[own][at], after[own][at]
        words, which = np.unique(first, return_inverse=True)
        chance = discounted(n, factors[0]) / (np.bincount(which, n, len(words)) + 0.5)[which]
        common = second < _RARE
        lower = np.bincount(which[common], known.probability(known.counts[second[common].astype(np.int64)]), len(words)).astype(float)
        there, at = Table(words, words).find(key[~given])
        lower[at[there]] += value[~given][there]
        self.after_word = Table(words, _log_backoff(1 - np.bincount(which, chance, len(words)), lower))
        shared = discounted(value[given].astype(np.int64), factors[0]) / (frequent[0][key[given].astype(np.int64)] + 0.5)
        self.pairs = _sorted(np.concatenate([pairs, _key(key[given], other[given])]), np.concatenate([chance, shared]))

        # What follows each word and the one before it.
        inside = word != _BEFORE
        before, word, after = before[inside], word[inside], after[inside]
        histories, which, sizes = np.unique(_key(before, word), return_inverse=True, return_counts=True)
        follows = after != _AFTER
        triples, at, n = np.unique(_key(before, word, after)[follows], return_index=True, return_counts=True)
        which, of_pair = which[follows][at], _key(word[follows][at], after[follows][at])
        chance = discounted(n, factors[1]) / (sizes[which] + 0.5)
        lower = np.bincount(which, self.pairs.get(of_pair), len(histories))
        self.after_pair = Table(histories, _log_backoff(1 - np.bincount(which, chance, len(histories)), lower))
        self.triples = Table(triples, np.log10(chance))

    def logs(self, before: np.ndarray, word: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place whether it is a rare word seen in training, its base score if it
        is rare, and its share of the text's score: of the word after it, down to pairs,
        and of the word itself where no training text has it after the one before."""
        rare = np.flatnonzero(word >= _RARE)
        counts = self.known.counts[np.where(word >= _RARE, _AFTER, word).astype(np.int64)]
        counts[rare] = self.rare.get(word[rare], 0)
        seen, base = np.zeros(len(word)), np.zeros(len(word))
        seen[rare], base[rare] = counts[rare] > 0, self.known.base(counts[rare])
        there, at = self.triples.find(_key(before, word, after))
        there &= word != _BEFORE
        score = np.where(there, self.triples.values[at] if len(self.triples.values) else 0.0, 0.0)
        rest = np.flatnonzero(~there)
        b, w, a = before[rest], word[rest], after[rest]
        inside, frequent = w != _BEFORE, w < len(self.frequent)
        known, history = self.after_pair.find(_key(b, w))
        pair, shorter = self.pairs.get(_key(w, a)), self.after_word.get(w)
        shorter[frequent] = self.frequent[w[frequent].astype(np.int64)]
        shorter[pair > 0] = np.log10(pair[pair > 0])
        if len(self.after_pair.values):
            shorter += np.where(known & inside, self.after_pair.values[history], 0.0)
        score[rest] = np.where(a != _AFTER, shorter, 0.0)
        alone = rest[inside & ~known]
        score[alone] += np.log10(self.known.probability(counts[alone]))
        return seen, base, score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text under a model learnt from ``docs`` where
    ``held_out`` isn't true.

    ``docs`` needs ``doc_id`` and ``text``. Returns for each row ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with half a count
    added to each, and one word more) and ``score`` (the backoff model). Null and
    empty texts are an end token alone. Rows are scored one by one, repeats too.
    With nothing to learn from, every text has the score 0.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    vocabulary = _vocabulary(docs.filter("NOT held_out").select("text"))
    shared, tokens = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.tokens
    blocks = _encoded(docs, shared)
    sums = _neighbours(blocks, shared)
    of_counts = {(r["key"], r["other"]): int(r["n"]) for r in sums.filter("key < 0").groupBy("key", "other").agg(F.sum("value").alias("n")).collect()}
    factors = [discounts({r: of_counts.get((-size, r), 0) for r in range(1, GOOD_TURING_BELOW + 1)}) for size in (2, 3)]
    frequent = _frequent_words(sums, factors[0], len(vocabulary.spread))

    def score(table, neighbours):
        part, rows = _Part(shared.value, factors, frequent, _places(table, False), neighbours), []
        for block, n, packed in zip(*(table[c].to_pylist() for c in ("block", "places", "packed"))):
            before, word, after, text = _unpacked(packed, 4, n)
            text = text.astype(np.int64)
            here = np.flatnonzero(np.bincount(text))
            seen, base, logs = (np.bincount(text, values)[here] for values in part.logs(before, word, after))
            logs = np.rint(logs * LOG_STEPS).astype(np.int64)
            rows.append({"block": block, "places": len(here), "packed": _packed(*(c.view(_U) for c in (here, seen, base, logs)))})
        return pa.Table.from_pylist(rows, schema=pa.schema([_DEALT.field(c) for c in ("block", "places", "packed")]))

    def total(block, scored):
        texts = pa.concat_arrays([c.flatten() for c in block["texts"].chunks])
        sums = np.zeros((3, len(texts)))
        for n, packed in zip(scored["places"].to_pylist(), scored["packed"].to_pylist()):
            here, seen, base, logs = _unpacked(packed, 4, n)
            sums[:, here.astype(np.int64)] += np.stack([seen.view(float), base.view(float), logs.view(np.int64) / LOG_STEPS])
        doc_id, held, n_tokens, n_known, base = texts.flatten()
        return pa.table({
            "doc_id": doc_id, "held_out": held, "n_tokens": n_tokens, "n_known": n_known.to_numpy() + sums[0].astype(np.int64),
            "train_tokens": np.full(len(texts), tokens), "base_score": base.to_numpy() + sums[1], "score": sums[2]})

    own = sums.filter(f"part >= 0 AND other = {_AFTER}").groupBy("part", "key", "other").agg(F.sum("value").alias("value"))
    after_frequent = sums.filter(f"part = -1 AND key >= 0 AND other != {_AFTER}").select("key", "other", "value")
    needed = sums.filter(f"part >= 0 AND other != {_AFTER}").select("part", "key", "other").join(after_frequent, ["key", "other"])
    around = own.unionByName(needed)
    scored = _dealt(blocks, shared).groupBy("part").cogroup(around.groupBy("part")).applyInArrow(score, "block bigint, places bigint, packed binary")
    return blocks.select("block", "texts").groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        total, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
