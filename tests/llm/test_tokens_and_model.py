"""Token files against direct encoding; the language model against its own definition."""

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from finclose.llm import katz
from finclose.llm.jobs import document_tokens, text_log_probabilities
from finclose.llm.tables import work_folder
from finclose.llm.token_files import PieceEncoder, pack, read_documents, unpack, write_tokens
from finclose.llm.words import word_hashes

ENCODER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for first, last in ((0, 1001), (5, 6), (333, 997), (1000, 1001), (7, 7)):
        assert (unpack(packed, bits, first, last) == ids[first:last]).all()


def expected_rows(rows, end):
    tokenizer, start, out = Tokenizer.from_file(ENCODER), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_pieces_give_the_ids_of_whole_texts():
    """Texts put together at random from signs that begin, end or continue a token."""
    signs = ["a", "é", "ß", "'", "'s", "'re", "ll", " ", "  ", "\n", "\t", "1", "²", "½", "-", ".", "_", "漢", "×", "İ", "ɐ", "e\u0301", "😀", "<|endoftext|>"]
    draw = np.random.default_rng(3)
    texts = ["".join(signs[i] for i in draw.integers(0, len(signs), draw.integers(0, 40))) for _ in range(3000)]
    with open(ENCODER, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    whole = Tokenizer.from_file(ENCODER).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == [e.ids for e in whole]


def test_token_files_of_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_tokens(spark, sf001).collect())) == expected_rows(rows, 2)


def test_token_files_of_odd_rows(spark):
    texts = [None, "", " ", "a  b\n\n c \t", "x  y  z", "!\x1c ?\x85 \x1d", "　 a", "don't  'S", "<|endoftext|> <|endoftext|>", "é" * 5000, "\r\n\x0b\x0c 1 2"]
    rows = [(i % 7, t) for i, t in enumerate(texts)] + [(None, "n")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int")
    for frame, expected in ((docs, rows), (docs.limit(0), [])):
        path = work_folder(spark, "tokens")
        write_tokens(frame, path, ENCODER, end_id=50256)
        got = sorted(map(tuple, read_documents(spark, path).collect()), key=lambda r: r[1])
        assert got == expected_rows(expected, 50256)


def test_base_score_and_gain(spark, sf001):
    texts = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    counts, split = {}, lambda t: [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t).translate({i: " " for i in range(9, 14)}).split(" ") if w] + [None]
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            for w in split(text):
                counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    got = text_log_probabilities(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = split(texts[r.doc_id])
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1, len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-6)
        assert r.score < 0
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_distributions_sum_to_one(spark):
    text = "the cat sat on the mat and the cat ate . the dog sat on the cat and the mat"
    docs = spark.createDataFrame([(text,), (text[:40],), ("a the cat",), (None,)], "text string")
    model, words, total = katz.train(docs)
    import pyarrow as pa
    vocabulary = next(word_hashes(pa.array([" ".join(sorted(set(text.split())))])))[2]
    vocabulary = np.append(vocabulary, katz._END)
    vocabulary = np.unique(np.append(vocabulary, next(word_hashes(pa.array(["a m"])))[2]))
    vocabulary = vocabulary[model.counts.find(vocabulary)[0]]
    assert len(vocabulary) == words.count()
    own = np.log10(model.words.get(vocabulary))
    for history in [(katz._START, katz._START), (katz._START, vocabulary[0]), *((a, b) for a in vocabulary for b in vocabulary)]:
        history = [np.full(len(vocabulary) + 1, h) for h in history]
        every = np.append(vocabulary, np.uint64(12345))  # and a word never seen
        p = 10 ** model.log_known(1, every, np.append(own, total["log_unseen"]), history)
        assert math.isclose(p.sum(), 1, abs_tol=1e-9)


def test_scores_use_every_ngram(spark, sf001):
    """Against the definition, with all n-grams of the training texts, rare ones too."""
    split = lambda t: [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").translate({i: " " for i in range(9, 14)}).split(" ") if w] + [None]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = [Counter(), Counter(), Counter()]
    for i, text in texts.items():
        if i not in held_out:
            words = ["<start>", *split(text)]
            for size in (1, 2, 3):
                counts[size - 1].update(tuple(words[k:k + size]) for k in range(size == 1, len(words) - size + 1))
    total, p, backoff = sum(counts[0].values()), [{}, {}, {}], {}
    for size, found in enumerate(counts):
        factors, histories = katz.discounts(Counter(found.values())), Counter()
        for gram, n in found.items():
            histories[gram[:-1]] += n
        left, covered = dict.fromkeys(histories, 1.0), dict.fromkeys(histories, 1.0)
        for gram, n in found.items():
            p[size][gram] = n * (factors[n] if n < len(factors) else 1) / (histories[gram[:-1]] + 0.5)
            left[gram[:-1]] -= p[size][gram]
            covered[gram[:-1]] -= p[size - 1][gram[1:]] if size else 0
        backoff |= {h: left[h] / covered[h] for h in histories}

    def log(gram):
        if gram in p[len(gram) - 1]:
            return math.log10(p[len(gram) - 1][gram])
        return math.log10(backoff.get(gram[:-1], 1)) + (log(gram[1:]) if len(gram) > 1 else 0)

    assert total > 1 / katz.SHARE  # more than is looked up in place
    for r in text_log_probabilities(spark, sf001).collect():
        words = ["<start>", *split(texts[r.doc_id])]
        assert math.isclose(r.score, sum(log(tuple(words[max(0, i - 2):i + 1])) for i in range(1, len(words))), rel_tol=1e-6)


def test_model_of_odd_rows(spark):
    from pyspark.sql import functions as F
    schema = "doc_id bigint, text string, row int, key int"
    docs = spark.createDataFrame([(1, None, 1, 1), (1, "A b", 1, 1), (1, "A b", 1, 1), (None, "", 1, 1)], schema)
    got = katz.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (1, 1), (3, 3), (3, 3)]
    assert katz.score_texts(docs.limit(0), F.lit(False)).collect() == []
    assert {(r.score, r.base_score, r.train_tokens) for r in katz.score_texts(docs, F.lit(True)).collect()} == {(0.0, 0.0, 0)}


def test_scores_of_many_parts_take_little_disk(spark, sf001, monkeypatch):
    """Small parts, so that frequent words are dealt over several, give the scores of one part."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    held_out = docs.doc_id % 5 == 1
    whole = {r.doc_id: r for r in katz.score_texts(docs, held_out).collect()}
    folder = Path(work_folder(spark, "any").removeprefix("file:")).parent
    before = set(folder.rglob("*.parquet"))
    monkeypatch.setattr(katz, "PLACES_PER_PART", 3000)
    parts = {r.doc_id: r for r in katz.score_texts(docs, held_out).collect()}
    written = set(folder.rglob("*.parquet")) - before
    assert parts.keys() == whole.keys()
    for i, r in parts.items():
        assert r[:5] == whole[i][:5] and math.isclose(r.base_score, whole[i].base_score, rel_tol=1e-9)
        assert math.isclose(r.score, whole[i].score, rel_tol=1e-6)
    read = docs.selectExpr("sum(octet_length(text))").first()[0]
    files = [p for p in written if p.is_file()]
    assert files and sum(p.stat().st_size for p in files) < 2 * read
