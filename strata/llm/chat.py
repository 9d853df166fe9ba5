"""Chat transcripts as token ids with a loss mask.

A turn is ``<turn>`` role ``<text>`` content ``</turn>``. The three control strings are reserved ids
above the vocabulary, spliced between segments that are encoded on their own, so no content can ever
produce them. For readers of the rendered text, control strings inside content are escaped with a
backslash after the ``<``, one more than it had, which can be undone exactly.

Turns are encoded row by row, before anything is grouped, so a long conversation spreads over all
tasks. Reading back streams each conversation in order and holds one batch of turns at a time.

Odd input: null roles and texts are empty; turns with equal numbers are ordered by role, then text;
null turn numbers come first; conversations without an id form one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import load_spec
from strata.llm.common import append_columns

CONTROLS = ("<turn>", "<text>", "</turn>")
#: The role whose content a model learns to write.
LEARNED_ROLE = "assistant"
_BARE = re.compile(r"<(\\*(?:turn|text|/turn)>)")
_ESCAPED = re.compile(r"<\\(\\*(?:turn|text|/turn)>)")


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return _BARE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> tuple[Tokenizer, int]:
    """The tokenizer, and the first reserved id."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True  # their strings inside content are ordinary text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conversations`` plus ``ids`` and ``loss_mask`` (1 for tokens to learn) of each turn.

    The turns of a conversation in order, put together, are its training sequence.
    """
    spec = conversations.sparkSession.sparkContext.broadcast(load_spec(tokenizer_path))

    def build(roles: pa.Array, texts: pa.Array) -> list[pa.Array]:
        tokenizer, reserved = _tokenizer(spec.value)
        roles = [r or "" for r in roles.to_pylist()]
        contents = [escape(t or "") for t in texts.to_pylist()]
        encoded = [e.ids for e in tokenizer.encode_batch([*map(escape, roles), *contents], add_special_tokens=False)]
        begin, middle, end = ([reserved + i] for i in range(3))
        segments = [s for role, content in zip(encoded, encoded[len(roles):])
                    for s in (begin, role, middle, content, end)]
        # Prefix sums of the segment sizes are the places where turns end and learned content begins and ends.
        ends = np.concatenate(([0], np.cumsum([len(s) for s in segments], dtype=np.int64)))
        steps = np.zeros(ends[-1] + 1, dtype=np.int8)
        learned = 5 * np.flatnonzero([r == LEARNED_ROLE for r in roles]) + 3
        np.add.at(steps, ends[learned], 1)
        np.add.at(steps, ends[learned + 1], -1)
        mask = np.cumsum(steps[:-1], dtype=np.int8)
        ids = np.concatenate([np.array(s, dtype=np.int32) for s in segments]) if segments else np.zeros(0, dtype=np.int32)
        turns = pa.array(ends[::5], pa.int32())
        return [pa.ListArray.from_arrays(turns, pa.array(ids)), pa.ListArray.from_arrays(turns, pa.array(mask))]

    return append_columns(conversations, "ids array<int>, loss_mask array<tinyint>", build, "role", "text")


def conversation_digests(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations and read them back: one row of counts and digests per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, ``loss_sha256``
    all text under the loss mask, and ``formatted_chars`` is the length of the rendered transcript.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    formatted = (format_turns(rows, tokenizer_path).repartition("conv_id")
                 .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "ids", "loss_mask"))
    spec = conversations.sparkSession.sparkContext.broadcast(load_spec(tokenizer_path))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = _tokenizer(spec.value)
        current, began = None, False
        turns = loss = n_turns = loss_chars = chars = None

        def row() -> tuple:
            return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done, parts = [], []
            for ids, mask in zip(batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                _, middle, end = np.flatnonzero(ids >= reserved)
                parts += [ids[1:middle].tolist(), ids[middle + 1:end].tolist(), ids[mask == 1].tolist()]
            texts = tokenizer.decode_batch(parts, skip_special_tokens=False)
            for i, conversation in enumerate(batch.column(0).to_pylist()):
                if not began or conversation != current:
                    if began:
                        done.append(row())
                    current, began, turns, loss = conversation, True, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                role, text, learned = texts[3 * i:3 * i + 3]
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned = unescape(learned)
                loss.update(learned.encode())
                n_turns += 1
                loss_chars += len(learned)
                chars += sum(map(len, CONTROLS)) + len(role) + len(text)
            if done:
                yield _batch(done)
        if began:
            yield _batch([row()])

    key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names=names)

    return formatted.mapInArrow(
        read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
