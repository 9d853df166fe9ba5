"""Toxicity scores from character n-grams.

A linear classifier over the presence of character n-grams (3 to 5 characters, hashed), where each
feature is scaled by its naive Bayes log-count ratio before logistic regression learns its weight.
The ratio carries what the class counts say, the regression corrects for n-grams that occur together.

The model is fitted on a bounded sample of the labelled documents (``MAX_TRAINING_ROWS``) and has a
fixed number of features, so it has the same size however large the corpus is; scoring is one pass
over the texts without a shuffle.

Odd input: null and empty texts have no features and score the base rate; labels that are null or
belong to no document are not used; if all labels are toxic every text scores 1, and without a toxic one 0;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import fixed

ORDERS = (3, 4, 5)
HASH_BITS = 20
#: Labelled documents to learn from, at most; those with the lowest hashed ids are taken.
MAX_TRAINING_ROWS = 12_000
#: Features kept: the n-grams whose class counts differ most clearly.
MAX_FEATURES = 20_000
#: A text is read in blocks of this many characters, so memory doesn't grow with its length.
BLOCK = 1 << 16


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes (below 2^20) of all character n-grams of the lower-cased text, block by block."""
    spaced = " " + " ".join((text or "").lower().split()) + " "  # so that n-grams tell where words begin and end
    codes = np.frombuffer(spaced.encode("utf-32-le", "replace"), dtype=np.uint32)
    longest = max(ORDERS)
    for start in range(0, len(codes), BLOCK):
        block = codes[start:start + BLOCK + longest - 1]
        rolling = np.zeros(len(block), dtype=np.uint32)
        for n in range(1, longest + 1):
            if len(block) < n:
                break
            rolling = rolling[:len(block) - n + 1] * np.uint32(0x01000193) + block[n - 1:]
            if n in ORDERS:
                mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
                yield (mixed >> np.uint32(32 - HASH_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """``weights``: one float per n-gram hash, 0 for n-grams outside the model."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """One row per document: doc_id and its probability of being toxic."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)  # 4 MB
        intercept = self.intercept

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            table = weights.value
            used = table != 0

            def one(text: str | None) -> float:
                found = [h[used[h]] for h in ngram_hashes(text)]
                present = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int32)
                return 1.0 / (1.0 + np.exp(-np.clip(intercept + table[present].sum(dtype=np.float64), -500, 500)))

            return texts.map(one).astype("float64")

        return docs.select("doc_id", probability(F.col("text")).alias("score"))


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: np.unique(np.concatenate([np.zeros(0, dtype=np.int32), *ngram_hashes(t)])))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks, where ``usable`` holds for the label row."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known if usable is None else known.where(usable)
    sample = (known.select("doc_id", (F.col("toxic") > 0).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    extract = F.pandas_udf(_features, "array<int>")
    rows = fixed(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # max_rows pairs of 16 bytes
                 .select("label", extract("text").alias("grams")))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:  # nothing to tell apart: every text scores what the labels say, or 0 without any
        return ToxicityModel(np.zeros(1 << HASH_BITS, dtype=np.float32), 500.0 if 1.0 in sizes else -500.0)

    # Naive Bayes: share of each class's documents that have the n-gram, smoothed by one document.
    toxic, clean = sizes[1.0], sizes[0.0]
    share = lambda hits, n: (hits + 1.0) / (n + 2.0)
    counts = (rows.select("label", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean")))
    p, q = share(F.col("in_toxic"), toxic), share(F.col("in_clean"), clean)
    clarity = F.abs(p - q) / F.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    best = (counts.select("gram", F.log(p / q).alias("ratio"), clarity.alias("clarity"))
            .orderBy(F.desc("clarity"), "gram").limit(max_features).toPandas().sort_values("gram"))
    grams, ratios = best["gram"].to_numpy(), best["ratio"].to_numpy()

    @F.udf(VectorUDT())
    def scaled(present):
        present = np.asarray(present, dtype=np.int64)
        at = np.searchsorted(grams, present)
        at = at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == present)] if len(grams) else at[:0]
        return Vectors.sparse(max(len(grams), 1), at, ratios[at])

    train = rows.select("label", scaled("grams").alias("features")).persist()
    try:
        fitted = LogisticRegression(maxIter=60, regParam=0.002, standardization=False).fit(train)
    finally:
        train.unpersist()
    weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    weights[grams] = fitted.coefficients.toArray()[:len(grams)] * ratios
    return ToxicityModel(weights, float(fitted.intercept))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never sees a fifth of the labels.

    A label is held out when crc32 of its doc_id, as text, is divisible by 5. Returns doc_id,
    held_out, score and predicted (1 from 0.5 up).
    """
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels, usable=~held_out())
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
