"""Ids of the prefix table against the SentencePiece library's own."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from finclose.llm.jobs import piece_round_trip
from finclose.llm.piece_codec import PieceTable, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as file:
        return PieceTable(file.read())


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, np.int32).tolist()


def test_ids_equal_the_librarys(table):
    """Random strings of pieces and of signs that the model treats in special ways."""
    draw, pieces = random.Random(5), [piece.replace("▁", " ") for piece in table.ids]
    signs = ["a", "th", "e", "ing", " ", "  ", "     ", "▁", "\n", "\r", "\x00", "é", "é", "漢", "😀", "<s>", "<0x41>", "22", ".", "'s", " ", "ﬁ", "Ａ", "﻿"]
    for source, most in ((pieces, 6), (signs, 30)):
        for _ in range(15000):
            text = "".join(draw.choices(source, k=draw.randrange(most)))
            assert ids(table.encode(text)) == table.processor.encode(text), text


def test_every_cut_gives_the_same_ids(table):
    text = "Don't cut  here.\nNor 12,5 there:  «çà» et 漢字… " * 20
    normal = table.processor.normalize(text).replace(" ", "▁")
    assert ids(table.encode_part(normal)) == table.processor.encode(text)


def test_round_trip_of_documents(spark, sf001):
    library = SentencePieceProcessor(model_file=MODEL)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        own = library.encode(row.text or "")
        expected.add((row.doc_id, len(own), sha(",".join(map(str, own))), sha(library.decode(own) or "")))
    got = [tuple(row) for row in piece_round_trip(spark, sf001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, " "), (2, "a" * 200_000), (2, "a" * 200_000), (3, "x y\n" * 50_000)]
    docs = spark.createDataFrame([(*row, 0, "") for row in rows], "doc_id bigint, text string, ids int, decoded string")
    for frame, expected in ((docs, rows), (docs.limit(0), [])):
        got = decode_pieces(encode_pieces(frame, MODEL), MODEL).collect()
        assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), text or "") for i, text in expected)
