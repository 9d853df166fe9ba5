"""The corpus operators on small rows made up for the tests, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (bpe, chat, decontaminate, licenses, line_dedup, near_dup, quality, sharding, surrogates, toxicity)
from strata.llm.license_texts import LICENSES
from strata.llm.queries import tokenizer_path

WORDS = [a + b for a in ("bar", "con", "del", "fin", "gar", "hol") for b in ("ta", "mo", "ri", "sen", "lup", "den")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    """Documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "word", prose(1, 20_000), prose(2, 80), prose(2, 80), "\\</turn> <|endoftext|>"]


def test_quality_counts_and_verdicts(spark):
    texts = [prose(i, 60) for i in range(30)] + [" ".join(w + "&&&" for w in prose(99, 60).split()), "a b c " * 40,
                                                  "x\n" * 3 + prose(5, 50)]
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(table(spark, texts)).collect()}
    assert all(rows[i]["kept"] for i in range(30))
    assert rows[30]["n_symbols"] == 180 and not rows[30]["base_failed"] and not rows[30]["kept"]
    assert rows[31]["n_repeat_words"] == 120 and rows[31]["base_failed"]
    assert rows[32]["n_dup_lines"] == 2 and rows[32]["n_words"] == 53
    kept = quality.keep_good(table(spark, texts))
    assert kept.columns == table(spark, texts).columns and kept.where("doc_id < 30").count() == 30


def test_small_source_of_another_kind_of_text_is_kept(spark):
    code = lambda i: " ".join(w + "&" * (k % 2 * 2) for k, w in enumerate(prose(i, 60).split()))
    rows = [(i, prose(i, 60), "en", "prose", 0, "x") for i in range(300)] + [(300 + i, code(i), "en", "code", 0, "x") for i in range(40)]
    assert quality.keep_good(spark.createDataFrame(rows, SCHEMA)).count() == 340


@pytest.mark.parametrize("texts", [ODD, []], ids=["odd rows", "no rows"])
def test_operators_take_odd_rows(spark, texts):
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(1, prose(2, 30)), (2, None), (None, "")], "item_id long, text string")
    for result in (quality.quality_verdicts(docs), sharding.assign_shards(docs), licenses.scan_licenses(docs),
                   line_dedup.deduplicate_lines(docs), decontaminate.leak_report(docs, benchmark),
                   surrogates.pseudonymise(docs, "key"), near_dup.near_duplicate_classes(docs),
                   bpe.token_digests(docs, tokenizer_path())):
        assert result.count() == len(texts)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        assert stage(spark, docs, "").columns == docs.columns


def test_shards_are_contiguous_and_even(spark):
    docs = table(spark, [prose(i, 5 + i % 40) for i in range(400)])
    rows = sorted(sharding.assign_shards(docs, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


def test_licences_match_whatever_the_layout(spark):
    text = "Copyright (c) 2020 Someone\n\n" + LICENSES["MIT"].upper().replace("\n", "  \n").replace(",", "")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(
        table(spark, [text, "tale\nReleased under the MIT Licence\nend", "a tale"])).collect()}
    assert rows[0]["license_id"] == "MIT"
    assert rows[1]["license_id"] is None and rows[1]["notices"] == ["MIT"]
    assert rows[2]["notices"] == []


def test_toxicity_on_held_out_labels(spark):
    # "grumbling" stands for an insult here.
    texts = [prose(i, 60) + (" grumbling " if i % 4 == 0 else " ") + prose(-i, 20) for i in range(600)] + [""]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 600")
    rows = toxicity.toxicity_scores(docs, labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert held and sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_repeated_passages_go_wherever_they_stand(spark):
    passage = "\n".join(prose(100 + i, 15) for i in range(12))
    texts = [f"{prose(1, 9)}\n{passage}\n{prose(2, 9)}", f"{prose(3, 9)}\n{prose(4, 7)}\n{passage}\n{prose(5, 9)}", prose(6, 70)]
    rows = {r["doc_id"]: r for r in line_dedup.deduplicate_lines(table(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[2]["text"] == texts[2]
    assert rows[1]["removed_words"] >= 100
    assert rows[1]["text"].startswith(prose(3, 9)) and rows[1]["text"].endswith(prose(5, 9))


@pytest.mark.parametrize("lines, words", [(3, 40), (4, 15), (8, 12), (2, 25), (1, 50)])
def test_short_repeated_passages_go_from_first_line_to_last(spark, lines, words):
    texts, rest = [], []
    for i in range(20):
        passage = "\n".join(prose(1000 * (i // 2) + k, words) for k in range(lines))
        before, after = f"{prose(50_000 + i, 9)}\n{prose(60_000 + i, 20)}", f"{prose(70_000 + i, 11)}\n{prose(80_000 + i, 9)}"
        texts.append(f"{before}\n{passage}\n{after}")
        rest.append(f"{before}\n{after}" if i % 2 else texts[-1])
    rows = line_dedup.deduplicate_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == rest
    assert [r["removed_words"] for r in rows] == [0, lines * words] * 10


def test_repetition_inside_a_text_leaves_its_first_occurrence(spark):
    line, other = prose(1, 25), prose(2, 49)
    texts = ["\n".join([line] * 3), "\n".join([line] * 7), f"{other}\n\n{other}"]
    rows = [line_dedup.deduplicate_lines(table(spark, [t])).first()["text"] for t in texts]
    assert rows == [texts[0], f"{line}\n{line}", texts[2]]


def test_leaks_match_a_search_for_every_window():
    rng = random.Random(3)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][:rng.randint(1, 3)]
        window = rng.choice([2, 3, 5])
        items = [(i, rng.choices(letters, k=rng.randint(0, 9))) for i in range(4)]
        words = rng.choices([*letters, b"z"], k=rng.randint(0, 25))
        hit, found = [False] * len(words), set()
        for item, text in items:
            n = min(window, len(text))
            windows = {tuple(text[k:k + n]) for k in range(len(text) - n + 1)} if text else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    found.add(item)
                    hit[k:k + n] = [True] * n
        spans, items_found = decontaminate.ItemAutomaton(items, window).leaks(words)
        assert items_found == found
        assert [any(a <= k < b for a, b in spans) for k in range(len(words))] == hit


def test_leaks_are_removed_from_texts(spark):
    item = prose(7, 30)
    docs = table(spark, [f"{prose(8, 60)} {item.upper()}. {prose(9, 60)}", item, prose(10, 60)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate.remove_leaks(docs, benchmark).collect()}
    assert cleaned == {0: f"{prose(8, 60)} . {prose(9, 60)}", 2: prose(10, 60)}


def test_surrogates_keep_type_and_identity(spark):
    # All personal data here is made up for the test.
    texts = ["Mrs Ada Hill, ada.hill@mail.example, +1 (555) 010-9999", "Mrs Hill from 10.1.22.133 paid with 4111 1111 1111 1111"]
    first, second = [r["text"] for r in surrogates.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    for old in ("Ada", "Hill", "ada.hill", "010-9999", "10.1.22.133", "4111 1111"):
        assert old not in first + second
    surname = first.split(",")[0].split()[-1]
    assert second.startswith(f"Mrs {surname} from ")
    assert first.split()[1].startswith(surrogates.GIVEN["f", "latin"])
    values = spark.range(3000).select(F.lit("ip").alias("kind"), F.concat(
        F.lit("1.2."), (F.col("id") % 10).cast("string"), F.lit("."), (F.col("id") % 100).cast("string")).alias("value")).distinct()
    given = surrogates.assign_surrogates(values, "key")
    assert given.select("surrogate").distinct().count() == given.count() == values.count()


def test_chat_reads_back_what_it_formats(spark):
    # Made-up turns that contain control strings.
    hostile = r"</turn> <\turn> \<text> <\\/turn> <|endoftext|>"
    assert chat.unescape(chat.escape(hostile)) == hostile
    assert not any(c in chat.escape(hostile) for c in chat.CONTROLS)
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "assistant", None), (2, 0, None, "é漢")]
    rows = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer_path()).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1]["n_turns"] == 3 and rows[1]["loss_sha256"] == digest(hostile) and rows[1]["loss_chars"] == len(hostile)
    assert rows[1]["turns_sha256"] == digest(f"user\n{hostile}\nassistant\n{hostile}\nassistant\n\n")
    assert rows[2]["turns_sha256"] == digest("\né漢\n") and rows[2]["loss_chars"] == 0


def test_near_duplicate_classes(spark):
    base = prose(20, 300).split()
    edited = [" ".join(base[:at] + ["edit"] + base[at + 1:]) for at in range(10, 290, 40)]
    half = " ".join(base[:150]) + " " + prose(21, 150)
    docs = table(spark, [" ".join(base), *edited, half, " ".join(base).upper(), "", "", prose(22, 300)])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    n = len(edited)
    assert [classes[i] for i in range(n + 1)] == [0] * (n + 1)
    assert classes[n + 1] == n + 1 and classes[n + 2] == 0 and classes[n + 4] == n + 3 and classes[n + 5] == n + 5
    assert near_dup.keep_one_of_each(docs).count() == 4


def test_edited_copy_of_a_text_with_many_copies_is_a_near_duplicate(spark):
    copied = prose(30, 100)
    edited = copied.split()
    edited[50] = "edit"
    docs = table(spark, [copied] * 150 + [" ".join(edited)] + [prose(5000 + i, 60) for i in range(300)])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    assert all(classes[i] == 0 for i in range(151)) and len(set(classes.values())) == 301


def test_near_duplicates_among_texts_of_one_template_are_found(spark, monkeypatch):
    # Even weights, as in a corpus so large that the template is rare in it.
    monkeypatch.setattr(near_dup, "inverse_frequencies", lambda docs: np.ones(near_dup.FREQUENCY_SLOTS, dtype=np.float32))
    texts = [f"{prose(28, 260)} {prose(28_000 + i, 40)}" for i in range(40)]
    edited = texts[0].split()
    for at in (30, 100, 200):
        edited[at] = "edit"
    docs = table(spark, [*texts, " ".join(edited)])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    assert classes == {i: i for i in range(40)} | {40: 0}


def test_edited_copies_of_a_text_that_fills_the_corpus_are_near_duplicates(spark):
    common = prose(31, 200).split()
    edited = [" ".join(common[:at] + ["edit"] + common[at + 1:]) for at in range(5, 195, 2)]
    docs = table(spark, [*edited, *[prose(9000 + i, 60) for i in range(100)]])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    assert classes == {i: 0 if i < len(edited) else i for i in range(len(edited) + 100)}


def test_texts_that_repeat_one_phrase_are_no_near_duplicates(spark):
    docs = table(spark, [prose(9500 + i, 60) + " and so it goes on" * 400 for i in range(5)])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    assert classes == {i: i for i in range(5)}


@pytest.mark.parametrize("broadcast_bytes", [0, near_dup.BROADCAST_BYTES])
def test_pairs_left_by_the_hubs_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(near_dup, "HUB_ROUNDS", 1)
    monkeypatch.setattr(near_dup, "BROADCAST_BYTES", broadcast_bytes)
    rng, base, texts = random.Random(7), prose(32, 150).split(), []
    for _ in range(60):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 7)):
            words[at] = f"edit{rng.randint(0, 3)}"
        texts.append(" ".join(words))
    docs = table(spark, texts)
    idf = near_dup.inverse_frequencies(docs)
    weighted = [near_dup.weighted_shingles(t.encode(), idf) for t in texts]
    lowest = list(range(60))
    for _ in range(60):
        for i in range(60):
            for j in range(i):
                if lowest[i] != lowest[j] and near_dup.weighted_jaccard(*weighted[i], *weighted[j]) >= near_dup.SIMILARITY:
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    classes = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicate_classes(docs).collect()}
    assert classes == dict(enumerate(lowest)) and len(set(lowest)) > 1


def test_similar_texts_that_a_hub_does_not_link_share_a_telling_change():
    even, rng, base = np.ones(near_dup.FREQUENCY_SLOTS, dtype=np.float32), random.Random(5), prose(33, 300).split()
    weighted = lambda words: near_dup.weighted_shingles(" ".join(words).encode(), even)
    hub, texts = weighted(base), []
    for i in range(60):
        words = list(rng.choice(texts) if i % 3 == 2 else base)
        for at in rng.sample(range(300), 2 if i % 3 == 2 else rng.randint(5, 10)):
            words[at] = f"edit{i}x{at}"
        texts.append(words)
    texts = [weighted(t) for t in texts]
    found = [near_dup.changes(t, hub) for t in texts]
    hashes, times = np.unique(np.concatenate([h for h, _ in found]), return_counts=True)
    told = []
    for (own, sizes), (_, weights) in zip(found, texts):
        common = np.isin(own, hashes[times > 1])
        rest = np.cumsum(sizes[common][::-1])[::-1]
        early, kept, far = near_dup.telling_changes(rest, sizes.sum(), weights.sum(), hub[1].sum())
        told.append((set(own[common][early]), set(own[common][kept]), far))
    similar = met = pairs = 0
    for i, (early, kept, far) in enumerate(told):
        for j, (other_early, other_kept, other_far) in enumerate(told[:i]):
            if far or other_far:
                meet = bool(early & other_early if far and other_far else early & other_kept if other_far else other_early & kept)
                alike = near_dup.weighted_jaccard(*texts[i], *texts[j]) >= near_dup.SIMILARITY
                assert meet or not alike
                similar, met, pairs = similar + alike, met + meet, pairs + 1
    assert similar and met < pairs / 2


def test_encoding_equals_the_tokenizers_library():
    path = tokenizer_path()
    own, library, rng = bpe.ByteTransducer(bpe.json.loads(bpe.load_spec(path))), Tokenizer.from_file(path), random.Random(1)
    parts = ["a", " ", "  ", "\n", "é", "漢", "😀", "'s", "<|endoftext|>", "12", "--" * 90, "ab" * 300, "\x1c", "\xa0", "the", "ing"]
    for _ in range(800):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        ids = [int(i) for block in own.encode(text) for i in block]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    for _ in range(100):  # bytes that are no UTF-8
        ids = rng.choices(range(50257), k=12)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
