"""A training corpus from raw documents.

Quality rules first, then repeated passages, near-duplicates and benchmark leaks go, and what is left
is encoded. Each stage takes all documents its predecessor kept and is written before the next one
reads it, so a lost executor or a stopped run costs one stage at most.

Odd input: null and empty texts have too few words for the quality rules and go in the first stage; repeated rows are
near-duplicates, so one stays; null languages and sources are groups of their own; other columns pass through,
but for those named like the results of the last stage, which replace them; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, line_dedup, near_dup, quality
from strata.llm.common import fixed, read_table
from strata.llm.queries import tokenizer_path
from strata.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes passages that earlier documents have."""
    return line_dedup.drop_repeated_passages(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_dup.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes what documents share with benchmark items."""
    return decontaminate.remove_leaks(docs, read_table(spark, source_dir, "benchmark"))


def tokenisation(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds the token ids, their number and whether they decode to the text again."""
    docs = docs.drop("ids", "n_tokens", "round_trip")
    path = tokenizer_path()
    encoded = fixed(bpe.encode_column(docs, path, ids="ids"))  # or each task would hold two Python workers with a vocabulary
    decoded = bpe.decode_column(encoded, path, ids="ids", text="__decoded")
    return decoded.select(*[F.col(f"`{c}`") for c in docs.columns], "ids", F.size("ids").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("__decoded")).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicates", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokens", tokenisation),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; each one's result is kept in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
