"""Removal of multi-line passages that repeat across the corpus.

A passage is a run of whole lines with at least ``MIN_WORDS`` words. Each text is covered with windows:
from every line the shortest run forwards, and the shortest run backwards, that has so many words. A
repeated passage is exactly the union of the windows inside it, so finding repeated windows finds every
repeated passage from its first line to its last, whatever stands around it.

Windows are compared by a 128-bit hash of their bytes. The first occurrence (lowest document id, then
position) stays; a window that overlaps its own first occurrence is no repetition. Blank lines at the
ends of a passage stay, which keeps paragraphs apart.

What is shuffled: one hash per window, the places of repeated windows, and each document once. A window
that a third of all documents share is counted with partial aggregation and joined, which adaptive
execution can split.

Odd input: null texts stay null; empty texts stay empty; repeated rows (same id and text) count as one
and are treated alike; null ids rank first; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import HashFilter, append_columns, fixed, replace_text

#: Shortest passage to remove, in words.
MIN_WORDS = 50
_KEY = ["doc_id", "mark"]


def windows(raw: bytes) -> list[tuple[int, int]]:
    """(begin, end) in bytes of the shortest runs of lines with ``MIN_WORDS`` words, from and up to each line."""
    lines = raw.split(b"\n")
    sizes = np.array([len(line.split()) for line in lines])
    before = np.concatenate(([0], np.cumsum(sizes)))
    if before[-1] < MIN_WORDS:
        return []
    starts = np.concatenate(([0], np.cumsum([len(line) + 1 for line in lines])))
    full = np.flatnonzero(sizes)
    last = np.searchsorted(before, before[full] + MIN_WORDS) - 1
    first = np.searchsorted(before, before[full + 1] - MIN_WORDS, side="right") - 1
    forwards = zip(starts[full[last < len(lines)]].tolist(), (starts[last[last < len(lines)] + 1] - 1).tolist())
    backwards = zip(starts[first[first >= 0]].tolist(), (starts[full[first >= 0] + 1] - 1).tolist())
    return sorted({*forwards, *backwards})


def _windows(docs: DataFrame, only: HashFilter | None = None) -> DataFrame:
    """One row per window: its hash; with ``only`` also doc_id, mark (hash of the text), at, end and the whole digest."""
    window = "hash:bigint" + (",at:int,end:int,digest:binary" if only else "")
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()][:4 if only else 1]
    names = [f.split(":")[0] for f in window.split(",")]

    def build(texts: pa.Array) -> list[pa.Array]:
        columns, ends = [[] for _ in kinds], [0]
        for text in texts.to_pylist():
            raw = (text or "").encode("utf-8", "replace")
            found = windows(raw)
            digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in found]
            hashes = np.frombuffer(b"".join(digests), dtype=np.int64)[::2]
            for i in np.flatnonzero(only.passes(hashes)) if only else range(len(found)):
                for column, value in zip(columns, (hashes[i], *found[i], digests[i])):
                    column.append(value)
            ends.append(len(columns[0]))
        parts = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)]

    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    return (append_columns(texts, f"windows array<struct<{window}>>", build, "text")
            .select(*(_KEY if only else []), F.inline("windows")))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows that equal an earlier one, per document: doc_id, mark and spans (at, end) in bytes."""
    repeated = _windows(docs).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = fixed(_windows(docs, HashFilter(repeated)).drop("hash"))
    place = F.struct(*_KEY, "at", "end")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark"))
    later = found.join(first.drop("last"), "digest").where(~own | (F.col("at") > F.col("first.end")))
    return later.groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.struct("at", "end"))).alias("spans"))


def _without(text: str | None, spans: list[dict] | None) -> tuple[str, int]:
    """The text without the passages that the spans make up, and the words removed."""
    if not spans or text is None:
        return text or "", 0
    passages: list[list[int]] = []
    for span in spans:
        if passages and span["at"] <= passages[-1][1] + 1:
            passages[-1][1] = max(passages[-1][1], span["end"])
        else:
            passages.append([span["at"], span["end"]])
    raw, kept, at, gone = text.encode("utf-8", "replace"), [], 0, 0
    for begin, end in passages:
        if begin > at:
            kept.append(raw[at:begin - 1])
        at, gone = end + 1, gone + len(raw[begin:end].split())
    if at <= len(raw):
        kept.append(raw[at:])
    return b"\n".join(kept).decode("utf-8"), gone


def _deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``__text``, the text without repeated passages, and ``__gone``, the words removed."""
    spans = repeated_windows(docs).select(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"),
                                         F.col("spans").alias("__spans"))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__mark")), "left")

    def build(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        done = [_without(t, s) for t, s in zip(texts.to_pylist(), found.to_pylist())]
        return [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]

    return append_columns(joined, "__text string, __gone bigint", build, "text", "__spans").drop("__id", "__mark", "__spans")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its text without repeated passages and the number of words removed."""
    done = _deduplicated(docs.select("doc_id", "text"))
    return done.select("doc_id", F.when(F.col("text").isNotNull(), F.col("__text")).alias("text"),
                       F.col("__gone").alias("removed_words"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, without repeated passages; documents that consist of them alone go."""
    done = _deduplicated(docs).where("__gone = 0 or trim(__text) != ''").drop("__gone")
    return replace_text(done, "__text")
