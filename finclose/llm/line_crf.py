"""Document quality from lines: a linear-chain conditional random field.

Every line of a text is good or bad. What speaks for either are measures of the line
and of the lines around it; neighbours tend to be alike, which the chain learns. A
document's score is the probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.tables import stored
from finclose.llm.words import chunks, text_buffers, word_hashes

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "blank": np.isin(_BYTES, [32, 9, 11, 12, 13]),
    "sentence": np.isin(_BYTES, list(b".,;:'\"-()")),
    "other": (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b".,;:'\"-()")) & ~np.array([chr(b).isalnum() for b in _BYTES]),
}
FEATURES = 3 * 12


def _distinct(group: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Number of different values in each group."""
    order = np.lexsort((values, group))
    g, v = group[order], values[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (v[1:] != v[:-1])
    return np.bincount(g[new], minlength=count)


def line_features(texts: pa.Array):
    """For each chunk of texts ``[first, last)``: a row of features and the length in
    bytes of every line, and the offsets that separate the texts' lines. A text has
    one line at least."""
    data, offsets = text_buffers(texts)
    words_of = word_hashes(texts)
    for first, last in chunks(offsets):
        part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        _, _, words, word_bounds = next(words_of)
        breaks = np.flatnonzero(part == 10)
        starts = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
        # A break that ends a text would begin the next one's first line: keep it as an empty line of its text.
        text = np.sort(np.concatenate([np.arange(last - first), np.searchsorted(at, breaks, "right") - 1]), kind="stable")
        bounds = np.searchsorted(text, np.arange(last - first + 1))
        size = np.diff(np.append(starts, len(part)))
        count = len(starts)

        def per_line(kind):
            total = np.concatenate([[0], np.cumsum(kind[part])])
            return total[starts + size] - total[starts]

        n = {name: per_line(kind) for name, kind in _KINDS.items()}
        inside = ~np.isin(part, [32, 9, 10, 11, 12, 13])
        heads = inside.copy()
        heads[1:] &= ~inside[:-1]
        own = at[:-1][at[:-1] < len(part)]
        heads[own] = inside[own]
        line = np.searchsorted(starts, np.flatnonzero(heads), "right") - 1
        n_words = np.bincount(line, minlength=count)
        repeated = np.zeros(len(words), bool)
        repeated[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        of_text = np.repeat(np.arange(last - first), np.diff(word_bounds))
        varied = _distinct(of_text, words, last - first) / np.maximum(1, np.diff(word_bounds))
        letters, some, chars = np.maximum(1, n["upper"] + n["lower"]), np.maximum(1, n_words), np.maximum(1, size)
        features = np.stack([
            np.log1p(size) / 5, size == 0, np.minimum(n["upper"] / letters, 1), np.minimum(n["other"] / some, 2), n["digit"] / chars,
            np.minimum(n["sentence"] / some, 1), np.minimum(chars / some / 10, 3), np.bincount(line, repeated, count) / some,
            _distinct(line, words, count) / some, varied[text], np.log1p(np.diff(word_bounds))[text] / 5,
            np.minimum(n["other"] / chars, 1) > 0.03], axis=1).astype(np.float32)
        around = np.zeros((count, 2 * features.shape[1]), np.float32)
        together = text[1:] == text[:-1]
        around[1:][together, :features.shape[1]] = features[:-1][together]
        around[:-1][together, features.shape[1]:] = features[1:][together]
        yield first, last, np.concatenate([features, around], axis=1), size, bounds


class Chain(NamedTuple):
    """Weights of a good line's features (the last one a constant), and log weights
    of one line's state after another's."""
    weights: np.ndarray
    steps: np.ndarray


def marginals(chain: Chain, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward and backward over all texts at once: each line's probability to be
    good, the expected count of each pair of neighbouring states, and the sum of the
    texts' log normalisers."""
    odds = np.clip(features @ chain.weights[:-1] + chain.weights[-1], -30, 30)
    local = np.stack([np.ones(len(odds)), np.exp(odds)], axis=1)
    step = np.exp(chain.steps)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = bounds[:-1][order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    forward, scale = np.empty_like(local), np.empty(len(local))
    for t, count in enumerate(active):
        at = begins[:count] + t
        a = local[at] * (forward[at - 1] @ step if t else 1.0)
        scale[at] = a.sum(axis=1)
        forward[at] = a / scale[at, None]
    backward, pairs = np.ones_like(local), np.zeros((2, 2))
    for t in range(len(active) - 2, -1, -1):
        at = begins[:active[t + 1]] + t
        after = local[at + 1] * backward[at + 1] / scale[at + 1, None]
        pairs += step * (forward[at].T @ after)
        backward[at] = after @ step.T
    return (forward * backward)[:, 1], pairs, float(np.log(scale).sum())


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> Chain:
    """Maximum likelihood with a penalty on large weights, where all lines of a text
    carry its label. Gradient steps with momentum and scaling (Adam)."""
    states = np.repeat(labels, np.diff(bounds)).astype(float)
    inner = np.diff(bounds) - 1
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    weights = np.zeros(features.shape[1] + 5)
    mean = square = np.zeros_like(weights)
    for k in range(1, rounds + 1):
        chain = Chain(weights[:-4], weights[-4:].reshape(2, 2))
        p, pairs, _ = marginals(chain, features, bounds)
        rest = states - p
        gradient = np.concatenate([features.T @ rest, [rest.sum()], (seen - pairs).ravel()]) / max(1, len(states)) - penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights + 0.15 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return Chain(weights[:-4], weights[-4:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Chain:
    """A chain learnt from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``quality`` 0 or 1), from at most ``sample`` labelled documents in order of a hash
    of their ids. Labels that are null or without a document are passed over."""
    def collect(batches):
        for batch in batches:
            for first, last, features, _, bounds in line_features(batch.column("text")):
                rows = [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, last - first), pa.array(rows, pa.binary())], ["quality", "lines"])

    chosen = stored(labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample), "labelled")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(
        collect, "quality int, lines binary").toArrow()
    lines = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["lines"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64)
    return fit(np.concatenate([np.zeros((0, FEATURES), np.float32), *lines]), bounds, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs``,
    which needs ``doc_id`` and ``text``. Only the text counts; null and empty ones are
    a single empty line. Repeated rows are scored one by one."""
    def score(batches):
        for batch in batches:
            for first, last, features, size, bounds in line_features(batch.column("text")):
                good = marginals(chain, features, bounds)[0]
                total = np.add.reduceat((size + 1) * good, bounds[:-1]) / np.add.reduceat(size + 1, bounds[:-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first).cast(pa.int64()), pa.array(np.clip(total, 0, 1))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
