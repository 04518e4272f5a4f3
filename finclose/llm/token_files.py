"""Token files: encoded documents packed with as few bits per id as the vocabulary needs.

A file set is a Parquet table written by Spark's committer, so that it works on
any store and survives lost executors. A row is a block of whole documents:

- ``shard``, ``start``: the writing partition and the block's first id in it;
  shards and starts ascend with doc_id,
- ``doc_ids``, ``offsets``: its documents and where each one's ids begin in the
  block, with the end last,
- ``bits``, ``packed``: the width, and the ids as consecutive ``bits``-wide little
  endian fields. Id k begins at bit ``k * bits``, so any range can be read alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 17
_CACHED_PIECES = 800_000
_BLOCKS = ("shard int, start bigint, doc_ids array<bigint>, offsets array<bigint>, bits int, packed binary")

# A piece is a word with the blanks before it, cut once more where other ASCII characters
# follow its letters. Byte-level BPE never merges across the places where a blank follows
# a word or another character follows a letter, so a text's ids are those of its pieces in
# a row. Without the second cut a word would be new with each sign after it.
_PIECE = re.compile(r"[ \t-\r]*+[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?![^\x00-\x7F])|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Other blanks, and characters that some tools count as blank: such texts are encoded whole.
_RARE_BLANKS = re.compile("[%s]" % "".join(map(chr, (
    *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF))))


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive fields of ``bits`` bits, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(wide[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[first:last].astype("<u4")
    begin, end = first * bits // 8, -(-last * bits // 8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8)[begin:end], bitorder="little")
    fields = flat[first * bits - 8 * begin:][:(last - first) * bits].reshape(-1, bits)
    wide = np.zeros((len(fields), 32), np.uint8)
    wide[:, :bits] = fields
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class PieceEncoder:
    """Encodes texts by their pieces, each distinct piece once while it is remembered."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        self.by_pieces = '"type":"ByteLevel"' in re.sub(r"\s", "", tokenizer_json[:5000]) and self.tokenizer.normalizer is None
        # In byte-level vocabularies a token has one character for each byte it stands for.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of ``pieces``. Those that begin with a blank and end with a
        word can stand in one text, which is cut again where their bytes end."""
        joined = [p for p in pieces if p[0] in " \t\n\x0b\x0c\r" and p[-1] not in " \t\n\x0b\x0c\r"]
        alone = list(set(pieces).difference(joined))
        self.known.update(zip(alone, (ids.tobytes() for ids in self._encode(alone))))
        for at in range(0, len(joined), 2000):
            some = joined[at:at + 2000]
            ids = self._encode(["".join(some)])[0]
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in some])) + 1
            data, cuts = ids.tobytes(), (4 * np.concatenate([[0], ends])).tolist()
            self.known.update(zip(some, (data[a:b] for a, b in zip(cuts, cuts[1:]))))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [_PIECE.findall(text) if self.by_pieces and not _RARE_BLANKS.search(text) else None for text in texts]
        missing = set().union(*filter(None, split)).difference(self.known)
        if len(self.known) + len(missing) > _CACHED_PIECES:
            self.known.clear()
            missing = set().union(*filter(None, split))
        self._learn(list(missing))
        for text, pieces in zip(texts, split):
            yield self._encode([text])[0].tobytes() if pieces is None else b"".join(map(self.known.__getitem__, pieces))


_encoders: dict[int, PieceEncoder] = {}


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every text of ``docs`` (``doc_id``, ``text``; a null text is empty) and
    writes the token files to the folder ``path``, in ascending order of doc_id.

    ``end_id`` closes each document. ``tokenizer_file`` is a ``tokenizers`` JSON file
    that only the driver has to see. Rows that repeat a doc_id stay, ordered by text;
    null ids come first. An empty table gives files without rows.
    """
    from tokenizers import Tokenizer
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    largest = max(Tokenizer.from_str(source.value).get_vocab_size(with_added_tokens=True) - 1, end_id)
    bits = largest.bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder = _encoder(source.value)
        shard, start = TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0

        def block():
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])])
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())), pa.array([bits], pa.int32()),
                pa.array([pack(np.frombuffer(b"".join(parts), "<u4"), bits)], pa.binary())],
                ["shard", "start", "doc_ids", "offsets", "bits", "packed"])

        for batch in batches:
            for at in range(0, len(batch), 100):
                some = batch.slice(at, 100)
                texts = [text or "" for text in some.column("text").to_pylist()]
                for doc_id, encoded in zip(some.column("doc_id").to_pylist(), encoder(texts)):
                    ids.append(doc_id)
                    parts.append(encoded + end)
                    size += len(encoded) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        start, ids, parts, size = start + size, [], [], 0
        if ids:
            yield block()

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS).write.parquet(path))


def _with_starts(blocks: DataFrame) -> DataFrame:
    """Blocks with ``first_id``, the number of ids in all blocks before them. Only
    one total for each shard is summed up in order."""
    totals = blocks.groupBy("shard").agg(F.max(F.col("start") + F.element_at("offsets", -1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(totals.select("shard", before.alias("before")), "shard").withColumn("first_id", F.col("before") + F.col("start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers, the end id included)."""
    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(unpack(row["packed"], row["bits"], 0, row["offsets"][-1]).tobytes())
                offsets = np.array(row["offsets"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(offsets[:-1] + row["first_id"]), pa.array(np.diff(offsets)),
                    pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = _with_starts(spark.read.schema(_BLOCKS).parquet(path))
    return blocks.select("doc_ids", "offsets", "bits", "packed", "first_id").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
