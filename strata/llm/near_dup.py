"""Near-duplicate classes by improved consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its five-word shingles: term frequency times inverse document
frequency, so that boilerplate counts less. Both are damped. A phrase repeated n times counts 1 + ln(n)
times, or texts that repeat the same phrase would be alike whatever else they say. The rarest shingle
weighs at most twice the most frequent one at any size of the corpus, or the edited copies of a text
that is common in the corpus would differ by their few edits. Consistent weighted sampling draws, for each of
``SAMPLES`` random functions, one shingle such that two documents draw the same one with a probability
equal to their weighted Jaccard similarity. The samples are banded; documents that share a band are
candidates, and the weighted Jaccard similarity of their texts decides.

Groups of copies are folded first: equal word sequences are one node, however many rows have them.
Inside a bucket no pairs are emitted. Its most central node (the one with the most company over all
bands) becomes the hub and is compared with the others. Links form classes by star contraction, and
buckets that still hold several classes get another hub, ``HUB_ROUNDS`` in all.
What is left then, mostly edited copies of one text, is settled exactly. All of them resemble each
other, but two that the hub of their bucket doesn't link can only be as similar as ``SIMILARITY`` if they
share much of what they changed against the hub, so only those that do are compared.

Document frequencies are counted in ``FREQUENCY_SLOTS`` hashed slots over the distinct word sequences of
the corpus, so that copies of a text don't make its shingles look like boilerplate. Rare
shingles share a slot with about as many others in any corpus, relative to its size, so frequencies
are known to about 0.2 % of the documents, which is all that telling boilerplate apart needs.

Odd input: null and empty texts, and texts without words, are one class per equal text; texts of fewer
than five words have one shingle; repeated rows are copies of each other; rows without an id take part,
and a class of such rows only has the class id null; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import HashFilter, append_columns, fixed, folded, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
SAMPLES = BANDS * ROWS
FREQUENCY_SLOTS = 1 << 18
#: Share of equal samples below which texts aren't compared: 4.5 standard deviations under SIMILARITY.
LEAST_AGREEMENT = 0.5
#: Hubs that the members of a bucket are compared with, before the pairs left are searched exactly.
HUB_ROUNDS = 2
#: Largest difference of two similar texts, as a share of their joint weight.
DIFFERENCE = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Largest set of nodes to broadcast, at 16 bytes each; beyond it the join shuffles.
BROADCAST_NODES = 200_000
#: Most bytes of texts or signatures to broadcast, which spares shuffling one for each pair.
BROADCAST_BYTES = 8 << 20
#: Shingles sampled at a time, which bounds memory for long texts.
BLOCK = 2048


@lru_cache(maxsize=1)
def _draws() -> dict[str, np.ndarray]:
    """The random numbers of the samplers, the same in every process.

    A shingle and a sampler choose one of 65,536 rows of (r, c, beta): r and c are Gamma(2, 1), beta is uniform.
    """
    rng = np.random.Generator(np.random.PCG64(20240229))
    r, c, beta = rng.gamma(2, 1, 1 << 16), rng.gamma(2, 1, 1 << 16), rng.random(1 << 16)
    odd = rng.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    letter = rng.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    power = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
    return {"r": r.astype(np.float32), "log_c": np.log(c).astype(np.float32), "beta": beta.astype(np.float32),
            "odd": odd, "letter": letter, "power": power}


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(words: bytes) -> np.ndarray:
    """Hashes of the five-word shingles of a folded text, in order; fewer words than that are one shingle."""
    codes = np.frombuffer(words, dtype=np.uint8)
    inside = codes != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    draws = _draws()
    at = np.flatnonzero(inside)
    first = np.cumsum(ends - starts) - (ends - starts)
    place = np.arange(len(at)) - np.repeat(first, ends - starts)
    word = _mix(np.add.reduceat(draws["letter"][codes[at]] * draws["power"][place & 4095], first))
    n = min(SHINGLE_WORDS, len(word))
    joined = np.zeros(len(word) - n + 1, dtype=np.uint64)
    for i in range(n):
        joined = joined * np.uint64(0x100000001B3) + word[i:len(word) - n + 1 + i]
    return _mix(joined)


def weighted_shingles(words: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order of their hash, and their TF-IDF weights."""
    shingles, counts = np.unique(shingle_hashes(words), return_counts=True)
    return shingles, (1 + np.log(counts)) * idf[(shingles & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)]


def sample(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 32-bit value per sampler; equal values mean the same shingle at the same quantised weight."""
    draws, best, chosen = _draws(), np.full(SAMPLES, np.inf, dtype=np.float32), np.zeros(SAMPLES, dtype=np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for i in range(0, len(shingles), BLOCK):
        part = shingles[i:i + BLOCK]
        row = (part[:, None] * draws["odd"] >> np.uint64(48)).astype(np.int64)
        r = draws["r"][row]
        t = np.floor(log_weights[i:i + BLOCK] / r + draws["beta"][row])
        log_a = draws["log_c"][row] - r * (t - draws["beta"][row] + 1)
        low = log_a.argmin(axis=0)
        each = np.arange(SAMPLES)
        better = log_a[low, each] < best
        best = np.where(better, log_a[low, each], best)
        token = _mix(part[low] + t[low, each].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        chosen = np.where(better, token, chosen)
    return (chosen >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _node(text: str | None, words: bytes) -> bytes:
    """Identity of a word sequence, or of the text itself if it has no words."""
    sequence = b" ".join(words.split())
    return xxhash.xxh3_128_digest(sequence or b"\0" + (text or "").encode("utf-8", "replace"))


def _node_hashes(nodes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(nodes), dtype=np.int64)[::2]


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Damped inverse document frequency (1 to 2) of each slot, counted over all distinct word sequences; 1 MB.

    Only texts that may have copies are shuffled, one of each per task.
    """
    def identify(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_node_hashes([_node(t, folded(t)) for t in texts.to_pylist()]), pa.int64())]

    hashes = append_columns(docs.select("text"), "hash bigint", identify, "text")
    copied = HashFilter(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))

    def part(texts: pa.Array) -> tuple[list[bytes], list[bytes], np.ndarray]:
        words = [folded(t) for t in texts.to_pylist()]
        nodes = [_node(t, w) for t, w in zip(texts.to_pylist(), words)]
        return nodes, words, copied.passes(_node_hashes(nodes))

    def build(texts: pa.Array) -> list[pa.Array]:
        nodes, words, several = part(texts)
        return [pa.array([n if c else None for n, c in zip(nodes, several)], pa.binary()),
                pa.array([zlib.compress(w, 1) if c else None for w, c in zip(words, several)], pa.binary())]

    def count(sequences: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        slots, rows = np.zeros(FREQUENCY_SLOTS, dtype=np.int64), 0
        for words in sequences:
            slots[(shingle_hashes(words) & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)] += 1  # once, however often a slot comes up
            rows += 1
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(slots[used], rows), pa.int64())], ["slot", "n"])

    def count_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(batch.column(0)) for whole in batches for batch in slices(whole))
        return count(w for _, words, several in parts for w, c in zip(words, several) if not c)

    def count_copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(zlib.decompress(w) for whole in batches for batch in slices(whole) for w in batch.column(0).to_pylist())

    texts = docs.select("text")
    folded_copies = (append_columns(texts, "node binary, words binary", build, "text").where("node is not null")
                     .groupBy("node").agg(F.first("words").alias("words")).select("words"))
    # One row per slot and task at most, summed before they reach the driver.
    counted = (texts.mapInArrow(count_single, "slot int, n long")
               .union(folded_copies.mapInArrow(count_copied, "slot int, n long"))
               .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    found = np.ones(FREQUENCY_SLOTS)
    own = counted[counted["slot"] >= 0]
    found[own["slot"]] = own["n"]
    total = int(counted.loc[counted["slot"] == -1, "n"].sum())
    rarity = np.log1p(max(total, 1) / found) / np.log1p(max(total, 1))
    return (1 + rarity).astype(np.float32)


def _bucket_key():
    samples = F.col("samples")
    return F.explode(F.array(*[
        F.xxhash64(F.lit(b), *[samples[b * ROWS + i] for i in range(ROWS)]) for b in range(BANDS)])).alias("bucket")


def _with_both(pairs: DataFrame, table: DataFrame, value: str, size: Column) -> DataFrame:
    """``pairs`` with ``value`` of both nodes, which takes ``size`` bytes; other rows of ``table`` stay where they are."""
    needed = fixed(pairs.select(F.explode(F.array("node", "hub")).alias("node")).distinct())
    few = needed.count() <= BROADCAST_NODES
    rows = table.join(F.broadcast(needed) if few else needed, "node", "left_semi")
    small = False
    if few:
        rows = fixed(rows)
        small = (rows.agg(F.sum(size + 16)).first()[0] or 0) <= BROADCAST_BYTES

    def of(name: str) -> DataFrame:
        side = rows.select(F.col("node").alias(name), F.col(value).alias(f"{name}_{value}"))
        return F.broadcast(side) if small else side

    return pairs.join(of("node"), "node").join(of("hub"), "hub")


def _verified(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """The (node, hub) pairs whose texts have a weighted Jaccard similarity of SIMILARITY at least."""
    agree = F.aggregate(F.zip_with("node_samples", "hub_samples", lambda a, b: (a == b).cast("int")),
                        F.lit(0), lambda a, b: a + b)
    near = fixed(_with_both(fixed(pairs), signatures, "samples", F.lit(4 * SAMPLES))
                 .where(agree >= LEAST_AGREEMENT * SAMPLES).select("node", "hub").sortWithinPartitions("hub"))

    def build(nodes: pa.Array, hubs: pa.Array) -> list[pa.Array]:
        # Texts come up in many pairs; what is remembered lasts for one slice of a batch, which bounds it.
        weighted = lru_cache(maxsize=None)(lambda words: weighted_shingles(zlib.decompress(words), idf.value))
        return [pa.array([weighted_jaccard(*weighted(node), *weighted(hub)) >= SIMILARITY
                          for node, hub in zip(nodes.to_pylist(), hubs.to_pylist())], pa.bool_())]

    return (append_columns(_with_both(near, texts, "words", F.octet_length("words")), "similar boolean", build, "node_words", "hub_words")
            .where("similar").select("node", "hub"))


def weighted_jaccard(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray) -> float:
    """Sum of the lower weights over the sum of the higher ones; ``a`` and ``b`` are sorted and distinct."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.minimum(a_weights[i], b_weights[j]).sum(dtype=np.float64)
    total = a_weights.sum(dtype=np.float64) + b_weights.sum(dtype=np.float64) - common
    return common / total if total else 0.0


def changes(text: tuple[np.ndarray, np.ndarray], hub: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that weigh more or less in a text than in the hub, both as ``weighted_shingles``, and by how much.

    The hash of a change tells apart hubs, and more from less.
    """
    every = np.union1d(text[0], hub[0])
    change = np.zeros(len(every))
    change[np.searchsorted(every, text[0])] += text[1]
    change[np.searchsorted(every, hub[0])] -= hub[1]
    own = np.bitwise_xor.reduce(hub[0]) + np.where(change > 0, np.uint64(1), np.uint64(0))
    order = np.argsort(hashes := _mix(every ^ _mix(own)))
    order = order[change[order] != 0]
    return hashes[order].view(np.int64), np.abs(change[order])


def telling_changes(rest: np.ndarray, total: float, weight: float, hub_weight: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """Which changes of a text to compare: the early ones, all that count, and whether the text is far from the hub.

    Let d be the weight of all changes of a text (``total``), W the text's own and c = DIFFERENCE. Texts a and b are
    similar exactly when they differ by c (Wa + Wb) at most, so the changes they share weigh (da + db - c (Wa + Wb)) / 2 at
    least. Of two texts that aren't linked through the hub, one is far from it: its d is above c (W + W of the hub).
    That gives the other one's least share. ``rest`` is the weight, from each change on, of those that another text
    may have too: the first common change comes while at least the share is left.
    """
    slack = 1e-5 * (weight + hub_weight)
    far = total > DIFFERENCE * (weight + hub_weight) - slack
    early = rest >= (total - DIFFERENCE * (weight - hub_weight)) / 2 - slack
    # A text near the hub weighs no more than 1 / SIMILARITY of it.
    return early, early | (far & (rest >= total - DIFFERENCE * (weight + hub_weight / SIMILARITY) - slack)), bool(far)


def _pairs_left(members: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """All (node, hub) pairs of different roots that can be similar, among ``members`` (node, root, hub) with one hub."""
    both = fixed(_with_both(members, texts, "words", F.octet_length("words")))

    def compared(nodes: pa.Array, hubs: pa.Array) -> Iterator[tuple]:
        weighted = lru_cache(maxsize=None)(lambda words: weighted_shingles(zlib.decompress(words), idf.value))
        for node, hub in zip(nodes.to_pylist(), hubs.to_pylist()):
            yield (*changes(weighted(node), weighted(hub)), *[float(weighted(t)[1].sum(dtype=np.float64)) for t in (node, hub)])

    def hashes(nodes: pa.Array, hubs: pa.Array) -> list[pa.Array]:
        return [pa.array([h for h, *_ in compared(nodes, hubs)], pa.list_(pa.int64()))]

    shared = HashFilter(append_columns(both, "changes array<bigint>", hashes, "node_words", "hub_words")
                        .select(F.explode("changes").alias("change")).groupBy("change").agg(F.count("*").alias("n"))
                        .where("n > 1").select("change"))

    def build(nodes: pa.Array, hubs: pa.Array) -> list[pa.Array]:
        rows = []
        for found, sizes, weight, hub_weight in compared(nodes, hubs):
            common = shared.passes(found)
            rest = np.cumsum(sizes[common][::-1])[::-1]
            total = float(sizes.sum())
            early, kept, far = telling_changes(rest, total, weight, hub_weight)
            rows.append({"excess": total - DIFFERENCE * weight, "far": far, "changes": [
                {"change": c, "rest": r, "early": e}
                for c, r, e in zip(found[common][kept].tolist(), rest[kept].tolist(), early[kept].tolist())]})
        kind = pa.struct([("excess", pa.float64()), ("far", pa.bool_()), ("changes", pa.list_(pa.struct(
            [("change", pa.int64()), ("rest", pa.float64()), ("early", pa.bool_())])))])
        return [pa.array(rows, kind)]

    told = append_columns(both, "told struct<excess:double,far:boolean,changes:array<struct<change:bigint,rest:double,early:boolean>>>",
                          build, "node_words", "hub_words")
    rows = fixed(told.select("node", "root", "told.excess", "told.far", F.inline("told.changes")))
    a, b = rows.where("early").alias("a"), rows.where("far").alias("b")
    return (a.join(b, (F.col("a.change") == F.col("b.change")) & (F.col("a.root") != F.col("b.root"))
                   & (~F.col("a.far") | F.col("b.early") & (F.col("a.node") < F.col("b.node")))
                   & (F.least("a.rest", "b.rest") * (2 + 1e-4) >= F.col("a.excess") + F.col("b.excess")))
            .select(F.least("a.node", "b.node").alias("node"), F.greatest("a.node", "b.node").alias("hub")).distinct())


def _links(nodes: DataFrame, docs: DataFrame, idf) -> DataFrame | None:
    """Verified links between different word sequences, as (node, hub)."""
    buckets = nodes.where("samples is not null").select("node", _bucket_key()).distinct()
    company = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(company, "bucket")
    central = shared.groupBy("node").agg(F.sum("n").alias("central"))
    members = fixed(shared.select("bucket", "node").join(central, "node"))
    wanted = members.select("node").distinct()
    if wanted.isEmpty():
        return None
    signatures = nodes.join(wanted, "node", "left_semi").select("node", "samples")

    only = HashFilter(wanted.select(F.xxhash64("node").alias("h")))
    hashed = lambda digests: np.array([xxhash.xxh64_intdigest(d, 42) for d in digests], dtype=np.uint64).view(np.int64)

    def build(texts: pa.Array) -> list[pa.Array]:
        words = [folded(t) for t in texts.to_pylist()]
        digests = [_node(t, w) for t, w in zip(texts.to_pylist(), words)]
        keep = only.passes(hashed(digests)) if digests else []
        return [pa.array([d if k else None for d, k in zip(digests, keep)], pa.binary()),
                pa.array([zlib.compress(w, 1) if k else None for w, k in zip(words, keep)], pa.binary())]

    texts = fixed(append_columns(docs.select("text"), "node binary, words binary", build, "text")
                  .where("node is not null").groupBy("node").agg(F.first("words").alias("words"))
                  .join(wanted, "node", "left_semi"))

    members, links = members.withColumns({"root": F.col("node"), "first_hub": F.lit(None).cast("binary")}), None
    for number in range(HUB_ROUNDS):
        order = F.struct("central", "node") if not number else F.struct(F.xxhash64("node", F.lit(number)), "node")
        hubs = (members.groupBy("bucket").agg(F.max_by(F.struct("node", "root"), order).alias("h"))
                .select("bucket", F.col("h.node").alias("hub"), F.col("h.root").alias("hub_root")))
        met = members.join(hubs, "bucket").where("node != hub")
        pairs = met.where("root != hub_root").select("node", "hub").distinct()
        found = _verified(pairs, signatures, texts, idf)
        links = fixed(found if links is None else links.union(found))
        # A hub has met everyone in its bucket and leaves it; buckets of one class are settled.
        labelled = (met.select("bucket", "node", "central", F.coalesce("first_hub", "hub").alias("first_hub")).join(contract(links), "node", "left")
                    .withColumn("root", F.coalesce("root", "node")))
        mixed = labelled.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b")
        members = fixed(labelled.join(mixed.select("bucket"), "bucket", "left_semi"))
    left = fixed(members.select("node", "root", F.col("first_hub").alias("hub")).distinct())
    return links.union(_verified(_pairs_left(left, texts, idf), signatures, texts, idf)) if not left.isEmpty() else links


def contract(links: DataFrame) -> DataFrame:
    """The lowest node reachable from each linked node: (node, root), by alternating star contraction."""
    edges = fixed(links.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct())
    before = None
    while True:
        # Large star: every higher neighbour moves to the lowest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: lower neighbours and the node itself move to the lowest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = fixed(large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the lowest doc_id of its near-duplicates and copies."""
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(docs))

    def build(texts: pa.Array) -> list[pa.Array]:
        nodes, samples = [], []
        for text in texts.to_pylist():
            words = folded(text)
            shingles, weights = weighted_shingles(words, idf.value)
            nodes.append(_node(text, words))
            samples.append(sample(shingles, weights) if len(shingles) else None)
        return [pa.array(nodes, pa.binary()), pa.array(samples, pa.list_(pa.int32()))]

    rows = fixed(append_columns(docs.select("doc_id", "text"), "node binary, samples array<int>", build, "text").drop("text"))
    nodes = fixed(rows.groupBy("node").agg(F.min("doc_id").alias("lowest"), F.first("samples").alias("samples")))
    links = _links(nodes, docs, idf)
    lowest = nodes.select("node", "lowest")
    if links is not None:
        rooted = lowest.join(contract(links), "node", "left").select("node", "lowest", F.coalesce("root", "node").alias("root"))
        lowest = (rooted.select("node", "root")
                  .join(rooted.groupBy("root").agg(F.min("lowest").alias("lowest")), "root").select("node", "lowest"))
    return rows.select("doc_id", "node").join(lowest, "node").select("doc_id", F.col("lowest").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per near-duplicate class, that of the lowest doc_id; rows without an id all stay."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).union(docs.where("doc_id is null"))
