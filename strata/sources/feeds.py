"""Reading the six CRM and ERP feeds.

A feed is read with its declared bronze schema, so column order and types are
fixed however the file was written, and Spark never infers a schema. Parquet
feeds keep column pruning and predicate pushdown: a check that needs two
columns reads two columns.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE, FEEDS


def feed_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` inside ``source_dir`` (one Parquet file or folder per feed)."""
    return os.path.join(source_dir, f"{name}.parquet")


def feed_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly the feed's file or folder.

    A streaming file source needs a folder or a glob; a glob also makes it list
    the files of a feed folder, so the same path works for either layout.
    """
    path = feed_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def spread(df: DataFrame, min_partitions: int | None = None,
           by: Sequence[str] | None = None) -> DataFrame:
    """Hash the rows over ``min_partitions`` tasks (default: one per core) when a single task would scan them all.

    A Parquet file is split by row group, so a feed written as one large row
    group is scanned by one task and every expression applied to it runs
    serially. Spreading costs one shuffle and lets parsing, cleansing and
    writing run on every core. Rows are placed by a hash of all their values:
    deterministic (a retried task sends every row to the same place, with no
    sort), and even, except that exact copies of a row stay together. Hashing
    all columns reads every column, so where a query needs only some columns,
    pass ``by``: columns every such query reads, so pruning still reaches the
    scan. Even a hot value of ``by`` leaves no task larger than the unspread
    scan. A scan with several splits (the normal case for large, well-written
    input) and a streaming input are returned unchanged.
    """
    if df.isStreaming or df.rdd.getNumPartitions() > 1:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    cols = list(by) if by else df.columns
    return df.repartition(target, F.xxhash64(*[F.col(f"`{c}`") for c in cols]))


def read_feed(spark: SparkSession, source_dir: str, name: str, *, spread_scan: bool = False) -> DataFrame:
    """One raw feed with its declared schema; ``spread_scan`` spreads an under-split scan."""
    if name not in BRONZE:
        raise KeyError(f"unknown feed {name!r}; expected one of {', '.join(FEEDS)}")
    df = spark.read.schema(BRONZE[name]).parquet(feed_path(source_dir, name))
    return spread(df) if spread_scan else df


def read_feeds(spark: SparkSession, source_dir: str, *, spread_scan: bool = False) -> dict[str, DataFrame]:
    """All six raw feeds, keyed by feed name."""
    return {name: read_feed(spark, source_dir, name, spread_scan=spread_scan) for name in FEEDS}
