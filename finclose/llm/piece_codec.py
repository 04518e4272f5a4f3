"""Texts as ids of a merge-type SentencePiece model, and back.

A merge-type model joins the best-scored neighbours of a text until no vocabulary
piece is left to make. That result needs no merging: every prefix of a text has one
possible last token, since two tokens may stand side by side only if no merge would
cross between them. So a table of the last token of each prefix is filled from left to
right, from the pieces that an automaton finds to end there and a test of each with the
token before it. The ids are then read off from the end. The table takes time in
proportion to the text, however long its words are.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = "▁"  # stands for a space in pieces
_LATIN = "[A-Za-zÀ-ÖØ-öø-ɏ]"
# Ways to cut a text, finest first. One holds for a model if each of its pieces is a single
# part, since no merge then crosses a cut: runs of Latin letters or of other signs, with the
# blanks before them; words with the blanks before them; the whole text.
_CUTS = [re.compile(parts, re.DOTALL) for parts in (
    f"{_BLANK}*{_LATIN}+|{_BLANK}*(?:(?!{_LATIN})[^{_BLANK}])+|{_BLANK}+", f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+", ".+")]
_KEPT_PARTS = 800_000  # with their ids, in each worker
_KEPT_NEIGHBOURS = 20_000  # of each token
_TEXTS_PER_BATCH = 200


class PieceTable:
    """The pieces of a model, which of them can be neighbours, and the ids of words."""

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte, self.processor.is_unused)
        self.ids = {self.processor.id_to_piece(i): i for i in range(self.processor.get_piece_size()) if not any(test(i) for test in special)}
        self.scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        self.ending = Automaton()
        for token in {*self.ids, *"".join(self.ids)}:  # a character that only larger pieces hold can be a token too
            # With the token: how far back its first character is, and which tokens can stand before it.
            self.ending.add_word(token, (token, len(token) - 1, {}))
        self.ending.make_automaton()
        self.cut = next(cut for cut in _CUTS if all(map(cut.fullmatch, self.ids)))
        self.growth = lru_cache(100_000)(self._growth)
        self.known: dict[str, bytes] = {}

    def _growth(self, token: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging makes ``token`` from its characters: the score of each merge, and the
        first and the last part before each merge and at the end. None if it makes no single token."""
        parts, scores, first, last = list(token), [], [token[0]], [token[-1]]
        while len(parts) > 1:
            found = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return None
            score, at = max(found)
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            scores.append(score)
            first.append(parts[0])
            last.append(parts[-1])
        return scores, first, last

    def _are_neighbours(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as two tokens. An empty
        ``left`` is the start of a text. The best merge goes first, the leftmost of equals."""
        after = self.growth(right)
        if after is None or not left:
            return after is not None
        before, i, j = self.growth(left), 0, 0
        never = float("-inf")
        while True:
            inside_left = before[0][i] if i < len(before[0]) else never
            inside_right = after[0][j] if j < len(after[0]) else never
            across = self.scores.get(before[2][i] + after[1][j], never)
            if across > inside_left and across >= inside_right:
                return False
            if inside_left == inside_right == never:
                return True
            if inside_left >= inside_right:
                i += 1
            else:
                j += 1

    def last_tokens(self, text: str) -> list[str]:
        """The last token of each prefix of ``text``, the empty one included."""
        last, done = [""], 0
        for end, (token, back, neighbours) in self.ending.iter(text):
            if done > end:
                continue
            if done < end:  # characters of no piece are tokens of their own
                last.extend(text[done:end])
                done = end
            before = last[end - back]
            fits = neighbours.get(before)
            if fits is None:
                if len(neighbours) >= _KEPT_NEIGHBOURS:
                    neighbours.clear()
                fits = neighbours[before] = self._are_neighbours(before, token)
            if fits:
                last.append(token)
                done += 1
        last.extend(text[done:])
        return last

    def encode_part(self, text: str) -> bytes:
        """The ids of a text that is already normalised, as 32-bit integers."""
        last, ids, end = self.last_tokens(text), array("i"), len(text)
        while end:
            token = last[end]
            if token in self.ids:
                ids.append(self.ids[token])
            else:  # a character without a piece becomes its bytes, or the unknown id
                ids.extend(reversed(self._spelled(token)))
            end -= len(token)
        return ids[::-1].tobytes()

    def _spelled(self, character: str) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        parts = self.cut.findall(self.processor.normalize(text).replace(" ", _BLANK))
        missing = set(parts).difference(self.known)
        if len(self.known) + len(missing) > _KEPT_PARTS:
            self.known.clear()
            missing = set(parts)
        self.known.update((part, self.encode_part(part)) for part in missing)
        return b"".join(map(self.known.__getitem__, parts))


_tables: dict[int, PieceTable] = {}


def _table(model: bytes) -> PieceTable:
    """One table for all tasks of a worker process."""
    key = hash(model)
    if key not in _tables:
        _tables[key] = PieceTable(model)
    return _tables[key]


def _shared(df: DataFrame, model_file: str):
    """The model as a broadcast value, so that only the driver has to see the file."""
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row: the ids that the SentencePiece
    library gives ``text`` with the merge-type model ``model_file``, without begin or end.

    A null text is empty and has no ids. Rows that repeat a key stay, as do null keys; other
    columns don't matter. The model must have no user-defined symbols. Texts are encoded
    whole; parts that come back are encoded once while a worker remembers them.
    """
    model = _shared(docs, model_file)

    def encode(batches):
        table = _table(model.value)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_PER_BATCH):
                some = batch.slice(at, _TEXTS_PER_BATCH)
                found = [table.encode(value.as_py() or "") for value in some.column(1)]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(offsets, ids)], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ids of each row stand for. Bytes that
    form no character give replacement characters; null or no ids give an empty text."""
    model = _shared(encoded, model_file)
    names = [name for name in encoded.columns if name != "decoded"]
    where = names.index(ids)

    def decode(batches):
        processor = _table(model.value).processor
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_PER_BATCH):
                some = batch.slice(at, _TEXTS_PER_BATCH)
                texts = [processor.decode(value.as_py() or []) or "" for value in some.column(where)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    schema = encoded.select(*names).schema.add("decoded", "string")
    return encoded.select(*names).mapInArrow(decode, schema)
