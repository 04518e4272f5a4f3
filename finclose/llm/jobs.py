"""Jobs over the corpus tables: each takes a Spark session and the folder that
holds ``<table>.parquet`` and applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.llm.boilerplate import drop_boilerplate
from finclose.llm.centroid_clusters import cluster_vectors
from finclose.llm.decontamination import find_leaks
from finclose.llm.jaccard_join import jaccard_components
from finclose.llm.katz import score_texts
from finclose.llm.licenses import scan_licenses
from finclose.llm.line_crf import learn, score_quality
from finclose.llm.piece_codec import decode_pieces, encode_pieces
from finclose.llm.quality_rules import quality_verdicts
from finclose.llm.source_mix import mix_sources
from finclose.llm.tables import work_folder
from finclose.llm.token_files import read_documents, write_tokens
from finclose.llm.whitening import fit_whitening, identity_error, whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by near copies: four-word shingles, 85 % similar."""
    return jaccard_components(_table(spark, root, "documents"), shingle_words=4, percent=85)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    base = F.array_contains("failed", "too_short") | F.array_contains("failed", "repeats_itself")
    return quality_verdicts(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed")


def license_detections(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and signatures of every document, with their labels."""
    def labels(*arrays):
        names = F.array_distinct(F.flatten(F.array(*(F.transform(a, lambda d: d["label"]) for a in arrays))))
        return F.array_join(F.array_sort(names), ",")

    best = F.array_max(F.transform(F.concat("phrases", "detections"), lambda d: d["score"]))
    starts = F.transform("phrases", lambda d: d["first"].cast("bigint"))
    return scan_licenses(_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "detections").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"), "detections")


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every page's text without lines that its site repeats."""
    return drop_boilerplate(_table(spark, root, "pages"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as packed token files and reads them back: where each
    document's ids start, how many there are, and their checksum."""
    path = work_folder(spark, "tokens")
    write_tokens(_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, path)


def _id_bucket(buckets: int):
    """Documents dealt into equal buckets by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a language model learnt from four fifths of them."""
    return score_texts(_table(spark, root, "documents"), held_out=_id_bucket(5) == 1)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus, with
    sources weighing 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, root, "documents"), F.array("source")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from labels of three quarters of them."""
    docs, held_out = _table(spark, root, "documents"), _id_bucket(4) == 2
    chain = learn(docs, _table(spark, root, "labels").filter(~held_out))
    return score_quality(docs, chain).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All documents as ids of a SentencePiece model and back: how many ids each has, and
    checksums of its ids and of the text they stand for."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(_table(spark, root, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of sixteen, its squared distance to the centroid, the sums of
    these distances, and a checksum of the centroid."""
    found = cluster_vectors(_table(spark, root, "embeddings"), clusters=16, rounds=3, components=64, scale=64)
    sums = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.members.select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"), of_cluster(sums, "string").alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's place along the 32 strongest principal components of all, a row for
    each. ``deviation`` is null where it passes 64 bits."""
    vectors = _table(spark, root, "embeddings")
    fitted = fit_whitening(vectors, scale=64, most=32)
    places = whiten(vectors, fitted).select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened"))
    shares = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return places.select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error"))
