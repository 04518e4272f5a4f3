"""From raw documents to training tokens: each stage works on what the one before kept.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"

The folder holds ``documents.parquet`` and ``benchmark.parquet``. Stages hand over
Parquet tables in the shared folder that ``spark.checkpoint.dir`` names, so that a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.llm.decontamination import without_leaks
from finclose.llm.jaccard_join import without_near_copies
from finclose.llm.quality_rules import keep_good
from finclose.llm.source_mix import mixed
from finclose.llm.tables import work_folder
from finclose.llm.token_files import read_documents, write_tokens


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs, F.array("source"))


def token_positions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns where each document is in them."""
    path = work_folder(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, path)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_positions),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
