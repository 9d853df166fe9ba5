"""Near-duplicate components by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits: each is set if more than half of the text's three-word shingles have it set in
their hash, so texts with few different shingles differ in few bits. Texts whose fingerprints differ in
``RADIUS`` bits or fewer are linked, and the links form components.

Links are found through ``2 ** (RADIUS + 1) - 1`` tables. Each table looks at the fingerprint through a mask
that hides some of the bits. The masks come from parities of bit labels: any ``RADIUS`` bits are hidden
together by at least one mask, so every pair within the radius meets in a table; none is lost to chance.

Inside the tables no pairs are compared. Two fingerprints within two bits of each other have a value in
common that is at most one bit away from both. So a fingerprint that has company in a table is sent to
itself and its neighbours one flipped bit away, with only the bits that this table hides flipped. Who meets
there is linked. A value has 65 neighbours at most, so no group can grow with the data, and a cloud
of thousands of near copies costs as many rows as the same number of pairs of copies.

Odd input: null and empty texts and texts without words have the fingerprint zero, which is linked like
any other; texts of one or two words have one shingle; repeated rows share a component; rows without an id
take part, and a component of such rows only has the id null; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import append_columns, fixed
from strata.llm.near_dup import contract

BITS = 64
SHINGLE_WORDS = 3
#: Differing bits up to which fingerprints are linked. Meeting one flipped bit away is exact for two.
RADIUS = 2
HASH_SEED = 42
#: Shingles hashed at a time, which bounds memory for long texts.
BLOCK = 1 << 14


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks such that any ``radius`` bits are zero together in at least one of them.

    Bit i carries a label of radius + 1 binary digits. The mask of a vector v keeps the bits whose label has an
    odd number of digits in common with v. ``radius`` labels can't span all vectors, so some v other than
    zero is even with all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text; ASCII letters count in lower case, and ASCII white space parts words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = memoryview(b" ".join(words)), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > len(starts)))


def _signed(value: int) -> int:
    """The bigint with the same 64 bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bits(of: Column) -> Column:
    """The single bits that are set in ``of``, as an array of bigint."""
    return F.filter(F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)]), lambda b: of.bitwiseAND(b) != 0)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (node, hub) whose components are those of all pairs within RADIUS bits.

    ``fingerprints`` has one bigint column ``node`` without repeats.
    """
    masks = [_signed(m) for m in covering_masks()]
    tables = (fingerprints.select("node", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
              .withColumn("seen", F.col("node").bitwiseAND(F.col("mask"))))
    company = tables.groupBy("mask", "seen").agg(F.count("*").alias("n")).where("n > 1")
    hidden = (tables.join(company, ["mask", "seen"], "left_semi")
              .groupBy("node").agg(F.bit_or(F.bitwise_not("mask")).alias("hidden")))
    # Where a fingerprint goes: to itself (nothing flipped) and to its neighbours, with the bit that was flipped.
    met = (hidden.select("node", F.explode(F.concat(F.array(F.lit(0).cast("long")), _bits(F.col("hidden")))).alias("flip"))
           .groupBy(F.col("node").bitwiseXOR(F.col("flip")).alias("place"))
           .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"), F.count("*").alias("n"))
           .where("n > 1"))
    members = F.transform(_bits(F.col("flips")), lambda b: F.col("place").bitwiseXOR(b))
    members = F.when(F.col("own"), F.array_append(members, F.col("place"))).otherwise(members)
    return (met.select(members.alias("members"))
            .select(F.explode("members").alias("node"), F.array_min("members").alias("hub"))
            .where("node != hub").distinct())


def simhash_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    The component is named by the lowest doc_id that links of RADIUS bits or fewer lead to.
    """
    def build(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t.as_py()) for t in texts], dtype=np.uint64)
        return [pa.array(found.view(np.int64))]

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = fixed(append_columns(texts, "node bigint", build, "text").drop("text"))
    nodes = fixed(rows.groupBy("node").agg(F.min("doc_id").alias("lowest")))
    roots = contract(near_links(nodes.select("node")))
    rooted = nodes.join(roots, "node", "left").select("node", "lowest", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    components = rooted.select("node", "root").join(named, "root").select("node", "component_id")
    return rows.join(components, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
