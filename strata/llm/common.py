"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_dir

#: ASCII letters fold to lower case; every other ASCII character that is not a digit parts words.
#: Bytes from 0x80 up (all of a non-ASCII character in UTF-8) belong to words.
_FOLD = bytes(c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
              for c in range(256))
FILTER_BITS = 24
#: About how much of an Arrow batch a worker turns into Python values at a time.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that take about SLICE_BYTES each; an empty batch is one run."""
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, max(batch.num_rows, 1), step):
        yield batch.slice(start, step)


def append_columns(df: DataFrame, added: str, build: Callable[..., list[pa.Array]], *sources: str) -> DataFrame:
    """``df`` plus the columns ``added`` (DDL), which ``build`` makes of the Arrow columns ``sources``.

    Works slice by slice inside Spark's tasks; the other columns pass through untouched.
    """
    fields = T.StructType.fromDDL(added).fields
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            made = build(*[batch.column(batch.schema.names.index(s)) for s in sources])
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *names])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def replace_text(df: DataFrame, new: str) -> DataFrame:
    """``df`` with its column ``text`` taken from ``new``, which goes; null texts stay null.

    ``n_chars``, if there is one, follows where the text has changed.
    """
    changed = F.col("text").isNotNull() & (F.col("text") != F.col(new))
    values = {"text": F.when(changed, F.col(new)).otherwise(F.col("text"))}
    if "n_chars" in df.columns:
        kind = df.schema["n_chars"].dataType
        values["n_chars"] = F.when(changed, F.length(new).cast(kind)).otherwise(F.col("n_chars"))
    return df.withColumns(values).drop(new)


def folded(text: str | None) -> bytes:
    """UTF-8 text with ASCII letters in lower case and a space for each character outside words."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and non-ASCII characters, ASCII folded to lower case."""
    return folded(text).split()


class HashFilter:
    """A set of 64-bit hashes kept as a bitmap of fixed size (2 MB), whatever the number of members.

    Members always pass. Others pass with a probability equal to the filled share of the bitmap, so
    the filter only saves shuffling; the join that follows it decides.
    """

    def __init__(self, hashes: DataFrame):
        """``hashes``: one bigint column."""
        bit = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # the bitmap functions count from 1
        parts = (hashes.select(bit.alias("bit"))
                 .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
        whole = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
        for bucket, bits in parts.collect():  # 512 rows of 4 KB at most
            whole[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bytes(bits), dtype=np.uint8)
        self._bits = hashes.sparkSession.sparkContext.broadcast(whole)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each 64-bit hash may be a member."""
        place = hashes.astype(np.int64, copy=False) & ((1 << FILTER_BITS) - 1)
        return (self._bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
