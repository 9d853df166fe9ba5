"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs suit one kind of text and fail the next: code has many symbols, tables repeat lines.
Here every (language, source) pair gets its own fences, read from quantile sketches of its documents.
The sketches are mergeable, so Spark builds them with partial aggregation, one small sketch per task
and pair; merged, they give the fences of each language. A document is fine where it is usual for its
source or for its language. What is usual for a source is read from its own quartiles and those of its
language, whose weight falls smoothly as the source grows: a handful of bad documents can't vouch for itself.

Everything runs as DataFrame expressions. The texts are never shuffled: the thresholds are joined to them.

Odd input: a null text counts as empty, an empty or short text fails the base rule, null languages and
sources form pairs of their own, repeated rows are judged alike, an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import fixed, let

SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 50
#: Highest share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Items a sketch keeps: 400 give quantiles within about 0.7 % of the rank.
SKETCH_SIZE = 400
#: Documents that the quartiles of the language count for beside a pair's own.
LANGUAGE_WEIGHT = 10
#: Largest thresholds table to broadcast, in rows of about 100 bytes; beyond it the join shuffles.
BROADCAST_PAIRS = 100_000

#: Fences: name, least spread. A value is out when it lies more than REACH spreads outside the
#: quartiles; the least spread keeps groups of near-identical documents from rejecting small deviations.
METRICS = {"symbol_rate": 0.02, "dup_line_rate": 0.15, "word_length": 0.75}
REACH = 3.0


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE, -1), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash: sorted, equal ones stand side by side, which takes
    n log n steps for a text of n words.
    """
    def count(w: Column) -> Column:
        windows = F.transform(
            F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        twice = let(F.sort_array(windows), lambda s: F.filter(
            F.transform(s, lambda x, j: F.when((x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(twice), zero,
            lambda a, i: F.struct((i + 3).alias("end"), (a["words"] + i + 3 - F.greatest(i, a["end"])).alias("words")),
            lambda a: a["words"])
    return let(words, count)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and rates of every document in columns that start with two underscores."""
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    wide = docs.select("*", _words(body).alias("__words"), lines.alias("__lines"),
                       F.length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long").alias("__n_symbols"))
    counted = wide.select(
        "*", F.size("__words").cast("long").alias("__n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("__word_chars"),
        F.size("__lines").cast("long").alias("__n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("__n_dup_lines"),
        _repeated_words(F.col("__words")).cast("long").alias("__n_repeat_words"))
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return counted.select(
        "*", share("__n_symbols", "__word_chars").alias("__symbol_rate"),
        share("__n_dup_lines", "__n_lines").alias("__dup_line_rate"),
        share("__word_chars", "__n_words").alias("__word_length")).drop("__words", "__lines")


def thresholds(docs: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each metric per (lang, source) and, as ``all_``, per lang, from quantile sketches.

    Only documents of at least ``MIN_WORDS`` words count; shorter ones fail anyway.
    """
    long_enough = with_statistics(docs).where(F.col("__n_words") >= MIN_WORDS)
    sketches = fixed(long_enough.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(f"__{m}", F.lit(SKETCH_SIZE)).alias(m) for m in METRICS]))
    languages = sketches.groupBy(F.col("lang").alias("__lang")).agg(
        *[F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(f"all_{m}") for m in METRICS])
    paired = sketches.join(languages, F.col("lang").eqNullSafe(F.col("__lang")))

    quartiles = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)

    def fence(values: Column, least: float) -> Column:
        reach = lambda q: REACH * F.greatest(q[1] - q[0], F.lit(least))
        return let(values, lambda q: F.struct((q[0] - reach(q)).alias("low"), (q[1] + reach(q)).alias("high")))

    fences = []
    for metric, least in METRICS.items():
        blended = F.zip_with(quartiles(metric), quartiles(f"all_{metric}"), lambda a, b: own * a + (1 - own) * b)
        fences += [fence(blended, least).alias(metric), fence(quartiles(f"all_{metric}"), least).alias(f"all_{metric}")]
    return fixed(paired.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *fences))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts, ``__base_failed`` and ``__kept`` of each document.

    ``docs`` has the columns text, lang and source. A document is kept when it passes the base rule
    (enough words, not mostly repetition) and each metric lies inside the fences of its source or of its language.
    """
    limits = thresholds(docs)
    if limits.count() <= BROADCAST_PAIRS:
        limits = F.broadcast(limits)
    judged = with_statistics(docs).join(
        limits, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    failed = (F.col("__n_words") < MIN_WORDS) | (
        100 * F.col("__n_repeat_words") > MAX_REPEATED_PERCENT * F.col("__n_words"))
    inside = F.lit(True)
    for metric in METRICS:
        value = F.col(f"__{metric}")
        inside &= (value.between(F.col(f"`{metric}`.low"), F.col(f"`{metric}`.high"))
                   | value.between(F.col(f"`all_{metric}`.low"), F.col(f"`all_{metric}`.high")))
    return judged.select("*", failed.alias("__base_failed"),
                         (~failed & F.coalesce(inside, F.lit(False))).alias("__kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the base rule fails it and whether it is kept."""
    judged = judge(docs.select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", *[F.col(f"__{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with the same columns."""
    own = [F.col(f"`{c}`") for c in docs.columns]
    judged = judge(docs.select(F.struct(*own).alias("__row"), "text", "lang", "source"))
    return judged.where("__kept").select("__row.*")
