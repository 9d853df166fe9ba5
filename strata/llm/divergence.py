"""How far the sources of each language differ in vocabulary, and by which words.

A language keeps the terms that occur in enough of its documents. Each of its sources then has a smoothed
share of all term occurrences for every kept term, in billionths, and two sources differ by the sum of
``|share - share|`` over the whole vocabulary. Integers only, so results don't depend on the order of work.

The sum isn't taken term by term. The vocabulary is ordered so that terms with the same counts lie
together, and cut into blocks. In a block, each source is a column of counts, most of them in long runs of
equal values (above all zero), and is stored as its runs. Where the runs of two columns overlap, both shares
are constant, so a pair of sources needs one difference for each overlap, times its length.

Odd input: null text, language and source count as empty texts; repeated rows count as often as they
occur; a source without terms has the smoothed share everywhere; a language without kept terms has
differences of zero and no distinctive terms; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import fixed

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
#: Terms of a block, at most.
BLOCK_TERMS = 4096
#: Counts that a task gathers before it hands them on.
HELD_COUNTS = 200_000
#: ASCII letters fold to lower case, other ASCII characters part terms, the rest belongs to terms.
_FOLD = bytes(c if c >= 0x80 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, added up within the task."""
    found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            size = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat(source, size), pa.array(occurrences, pa.binary()).cast(pa.string()),
                 pa.array(occurrences.values(), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        found.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*map(pa.Array.to_pylist, batch.columns)):
            occurrences, documents = found[lang, source]
            held -= len(occurrences)
            terms = text.translate(_FOLD).split()
            occurrences.update(terms)
            documents.update(set(terms))
            held += len(occurrences)
            if held > HELD_COUNTS:
                yield from handed_on()
                held = 0
    yield from handed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``count`` in ``total`` occurrences of ``terms`` terms; decimals, as products pass 64 bits."""
    exact = lambda value: value.cast("decimal(19,0)")
    return F.call_function("div", exact(count + SMOOTHING) * F.lit(UNIT), exact(total + SMOOTHING * terms)) + 1


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return rows.withColumn("rank", F.row_number().over(order))


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Kept terms: lang, term, total and ``counts``, the sources that have the term with their counts."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    counted = (docs.select(text("lang"), text("source"), text("text").cast("binary"))
               .mapInArrow(_count_terms, _COUNTS)
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (counted.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def run_columns(kept: DataFrame) -> DataFrame:
    """The counts of each source in blocks of the ordered vocabulary, as runs.

    One row per block and source: lang, block, source, ``ends`` (where runs end, from the block's start) and
    ``counts`` (one per run). A source without any term of a block has no row; the row without a source
    tells the size of the block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, blocks = TaskContext.get().partitionId(), 0

        def encoded(lang: str, terms: list[list[dict]]) -> pa.RecordBatch:
            columns = defaultdict(lambda: np.zeros(len(terms), dtype=np.int64))
            columns[None]
            for i, counts in enumerate(terms):
                for c in counts:
                    columns[c["source"]][i] = c["n"]
            ends = [np.append(np.flatnonzero(np.diff(c)) + 1, len(c)) for c in columns.values()]
            size = len(columns)
            return pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat((part << 32) + blocks, size), pa.array(columns, pa.string()),
                 pa.array(ends, pa.list_(pa.int64())),
                 pa.array([c[e - 1] for c, e in zip(columns.values(), ends)], pa.list_(pa.int64()))],
                names=["lang", "block", "source", "ends", "counts"])

        lang, terms = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if terms and (row["lang"] != lang or len(terms) == BLOCK_TERMS):
                    yield encoded(lang, terms)
                    terms, blocks = [], blocks + 1
                lang = row["lang"]
                terms.append(row["counts"])
        if terms:
            yield encoded(lang, terms)

    ordered = kept.select("lang", "counts").repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    return ordered.mapInArrow(run, "lang string, block long, source string, ends array<long>, counts array<long>")


def _block_differences(block: pa.Table) -> pa.Table:
    """For every two run-length columns of a block, the sum of the differences over all its terms."""
    sources = block.column("source").to_pylist()
    ends, shares = ([np.array(c, dtype=np.int64) for c in block.column(name).to_pylist()] for name in ("ends", "shares"))
    found = []
    for i, source in enumerate(sources):
        for j in range(i):
            cuts = np.union1d(ends[i], ends[j])
            gap = np.abs(shares[i][np.searchsorted(ends[i], cuts)] - shares[j][np.searchsorted(ends[j], cuts)])
            value = int((gap * np.diff(cuts, prepend=0)).sum())
            found += [(source, sources[j], value), (sources[j], source, value)]
    names, items, values = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.repeat(block.column("lang")[0], len(found)), "source": pa.array(names, pa.string()),
                     "item": pa.array(items, pa.string()), "value": pa.array(values, pa.int64())})


def source_differences(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """The difference of every two sources of a language: lang, source, item (the other source) and value.

    ``groups`` has lang, source, total and terms: the occurrences of kept terms, and their number. A task holds
    one block of one language at a time: BLOCK_TERMS values for each of its sources, at most.
    """
    runs = fixed(run_columns(kept))
    blocks = runs.where("source is null").select("lang", "block", F.col("ends").alias("whole"))
    # Every source has a column in every block of its language, if only one run of zeros.
    columns = blocks.join(groups, "lang").join(runs, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", F.coalesce("ends", "whole").alias("ends"),
        F.transform(F.coalesce("counts", F.array(F.lit(0).cast("long"))),
                    lambda n: _share(n, F.col("total"), F.col("terms"))).alias("shares"))
    sums = (columns.groupBy("lang", "block").applyInArrow(_block_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item"))
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def distinctive_terms(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """Terms that a source has more of than its language: lang, source, item (the term) and value."""
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    return (kept.select("lang", F.col("term").alias("item"), F.col("total").alias("n_lang"), F.explode("counts").alias("c"))
            .select("lang", "item", "n_lang", "c.source", "c.n")
            .join(groups.join(languages, "lang"), ["lang", "source"])
            .select("lang", "source", "item", (_share(F.col("n"), F.col("total"), F.col("terms"))
                                               - _share(F.col("n_lang"), F.col("lang_total"), F.col("terms"))).alias("value"))
            .where("value > 0"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Two kinds of rows (lang, source, part, item, value, rank), ranked from the largest value on.

    ``pair``: the difference to each other source of the language. ``term``: the terms that the source
    has more of than its language, up to rank ``top_terms``.
    """
    kept = fixed(term_counts(docs, least_documents))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = (kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total")))
    groups = fixed(docs.select(text("lang"), text("source")).distinct().join(totals, ["lang", "source"], "left")
                   .join(terms, "lang", "left").fillna(0, ["total", "terms"]))
    parts = {"pair": _ranked(source_differences(groups, kept)),
             "term": _ranked(distinctive_terms(groups, kept)).where(F.col("rank") <= top_terms)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.union(term)
