"""Source audit, SimHash components and fill-in-the-middle against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from strata.llm import divergence, fill_middle, simhash

WORDS = [a + b for a in ("Bar", "con", "dél", "fin") for b in ("ta", "mo", "ri", "sen", "lup")]
SCHEMA = "doc_id long, text string, lang string, source string, value string, node string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, groups=(("en", "a"),)):
    """Documents with columns whose names clash with those of results."""
    rows = [(i, t, *groups[i % len(groups)], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n ", "\n\n", "word", "two Words", "a\r\nb\n", "<M> is a marker here", prose(1, 20_000),
       prose(2, 80), prose(2, 80), "é\nß\n漢"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- fill in the middle ---

@pytest.mark.parametrize("percent, spm", [(100, 50), (60, 0), (0, 50)])
def test_filled_texts_are_made_of_whole_lines_and_restored(spark, percent, spm):
    texts = ODD + ["\n".join(prose(i, 4) for i in range(k)) for k in range(60)]
    made = fill_middle.fill_in_middle(table(spark, texts), percent, spm)
    rows = made.withColumn("back", fill_middle.restored("output", "form")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    forms = Counter(r["form"] for r in rows)
    assert (forms["psm"] + forms["spm"] > 20) == (percent > 0) and (forms["spm"] > 10) == (percent * spm > 0)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r["back"] == text and r["n_units"] == len(lines)
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None and r["middle_chars"] is None
        else:
            ends = [len("".join(lines[:k])) for k in range(len(lines) + 1)]
            assert {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= set(ends)
            assert r["output"].endswith("<M>" + text[r["prefix_chars"]:][:r["middle_chars"]])


def test_long_batches_are_cut_into_slices(spark, monkeypatch):
    whole = [tuple(r) for r in fill_middle.fill_in_middle(table(spark, ODD)).collect()]
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 50)
    assert [tuple(r) for r in fill_middle.fill_in_middle(table(spark, ODD)).collect()] == whole


def test_markers_that_overlap_are_refused(spark):
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(table(spark, ODD), markers=("<<P", "<S>", "P<"))


# --- SimHash ---

def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict) -> dict:
    """The lowest key that links of two bits or fewer lead to, by comparing all pairs."""
    root = {k: k for k in values}
    for a, b in combinations(sorted(values), 2):
        if (values[a] ^ values[b]).bit_count() <= 2 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_masks_hide_every_pair_of_bits():
    masks = simhash.covering_masks()
    assert len(masks) == 7
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in combinations(range(64), 2))


def test_links_equal_all_pairs(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):  # clouds and chains: each value one to four flipped bits from an earlier one
        near = [rng.getrandbits(64)]
        for _ in range(25):
            near.append(rng.choice(near) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
        values |= set(near)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "node long")).collect()
    root = components({s: v for v, s in signed.items()})
    assert all(root[a] == root[b] for a, b in links)
    joined = {s: s for s in signed.values()}
    for a, b in links:
        low, high = sorted((joined[a], joined[b]))
        joined = {k: low if r == high else r for k, r in joined.items()}
    assert joined == root and len(set(root.values())) > 12


def test_components_of_documents(spark):
    base = prose(7, 900).split()
    edited = [" ".join(base[:i * 7] + ["changed"] + base[i * 7 + 1:]) for i in range(40)]
    texts = ODD + edited + [" ".join(base)] * 30 + [prose(i, 30) for i in range(30)]
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    root = components(prints)
    rows = simhash.simhash_components(table(spark, texts)).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}
    assert len(rows) == len(texts)


# --- source audit ---

def slow_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}

        for source, own in groups.items():
            p, q = shares(own), shares(whole)
            parts = {"pair": [(-sum(abs(p[t] - shares(c)[t]) for t in kept), s) for s, c in groups.items() if s != source],
                     "term": [(q[t] - p[t], t) for t in kept if own[t] and p[t] > q[t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1):
                    if part == "pair" or rank <= top:
                        found.add((lang, source, part, item, -value, rank))
    return found


@pytest.mark.parametrize("block, held", [(4096, 200_000), (3, 10)])
def test_audit_equals_term_by_term_sums(spark, monkeypatch, block, held):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    groups = [("en", "a"), ("en", "b"), ("en", None), ("fr", "a"), (None, "b"), ("en", ""), ("fr", "é"), ("de", "a")]
    texts = ODD + [prose(i, 3 + i % 20) for i in range(150)]
    docs = table(spark, texts, groups)
    rows = [tuple(r) for r in divergence.audit_sources(docs, least_documents=8, top_terms=3).collect()]
    wanted = slow_audit([(t, *groups[i % len(groups)]) for i, t in enumerate(texts)], 8, 3)
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    assert {r[2] for r in rows} == {"pair", "term"}


def test_audit_without_kept_terms_has_pairs_of_no_difference(spark):
    rows = divergence.audit_sources(table(spark, ["a b", "c"], [("en", "x"), ("en", "y")])).collect()
    assert [tuple(r)[1:5] for r in sorted(rows)] == [("x", "pair", "y", 0), ("y", "pair", "x", 0)]


def test_counts_past_64_bit_products(spark):
    rows = spark.createDataFrame([(10**13, 10**15, 10**6)], "n long, total long, terms long")
    share = rows.select(divergence._share(*(rows[c] for c in rows.columns))).first()[0]
    assert share == 1 + 10**9 * (10**13 + 5) // (10**15 + 5 * 10**6)


def test_empty_tables(spark):
    docs = table(spark, [])
    for result in (divergence.audit_sources(docs), simhash.simhash_components(docs), fill_middle.fill_in_middle(docs)):
        assert result.count() == 0
