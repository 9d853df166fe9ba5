"""The training-data operators applied to whole tables: each job takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (bpe, decontaminate, divergence, fill_middle, licenses, line_dedup, near_dup, quality, sharding,
                        simhash, surrogates, toxicity)
from strata.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Setting with the secret that surrogates are drawn from; without one they are reproducible by anyone.
KEY_SETTING = "spark.strata.surrogateKey"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents consist of or name."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal byte size."""
    placed = sharding.assign_shards(read_table(spark, source_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on four fifths of the labels."""
    return toxicity.toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts without the multi-line passages that earlier documents have."""
    return line_dedup.deduplicate_lines(read_table(spark, source_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that benchmark items have too."""
    return decontaminate.leak_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def document_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts with surrogates for personal data."""
    return surrogates.pseudonymise(read_table(spark, source_dir, "documents"), spark.conf.get(KEY_SETTING, "strata"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dup.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return bpe.token_digests(read_table(spark, source_dir, "documents"), tokenizer_path())


def document_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that set each one apart."""
    return divergence.audit_sources(read_table(spark, source_dir, "documents"))


def document_simhash(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near fingerprints it belongs to."""
    return simhash.simhash_components(read_table(spark, source_dir, "documents"))


def document_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document rearranged to fill in its middle, and of the text restored from that."""
    made = fill_middle.fill_in_middle(read_table(spark, source_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"))
