"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive in Arrow batches. Their UTF-8 bytes are hashed in place, a chunk of
documents at a time, so that no Python object is made for a word and the memory
in use is bounded by the chunk size or by the longest single text.

Words are runs of bytes other than the ASCII blanks (space and 0x09 to 0x0D), or
other than all of ASCII but letters and digits, with A-Z lower-cased. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 3


def byte_values(separators: bytes) -> np.ndarray:
    """A random odd value for each byte, equal for both cases of a letter; 0 for separators."""
    values = np.random.default_rng(20240101).integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


BLANK_SEPARATED = byte_values(b" \t\n\x0b\x0c\r")
PUNCTUATION_SEPARATED = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    if len(_powers["up"]) < size:
        size = max(size, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, _U)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value; a bijection."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its texts;
    nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``chunk_bytes`` bytes; one text may be longer."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, table: np.ndarray = BLANK_SEPARATED) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of texts ``[first, last)``: the hashes of their words in
    order, and the offsets that separate the texts' words. ``table`` says which
    bytes separate words."""
    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        base = offsets[first]
        values = table[data[base:offsets[last]]]
        inside = values != 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        heads = offsets[first:last] - base
        heads = heads[heads < len(values)]
        starts[heads] = inside[heads]
        where = np.flatnonzero(starts)
        bounds = np.searchsorted(where, offsets[first:last + 1] - base)
        if len(where):
            up, down = _power_tables(len(values))
            values *= up[:len(values)]
            hashes = mix(np.add.reduceat(values, where) * down[where])
        else:
            hashes = np.zeros(0, _U)
        yield first, last, hashes, bounds


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order."""
    total = np.full(max(0, len(words) - size + 1), size, _U)
    for i in range(size):
        total = total * _U(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    return mix(total)


def word_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words within the texts that ``bounds`` separate,
    repeated ones included. They are those of ``shingles``, but texts with fewer words have none."""
    runs = _runs(words, size)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(runs)]
    return runs[np.arange(size, size + len(runs)) <= ends]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; with fewer words,
    of the whole sequence; without words, none."""
    return np.unique(_runs(words, min(size, len(words)))) if len(words) else words
