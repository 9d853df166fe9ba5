"""Benchmark decontamination with a generalised suffix automaton.

The test items are normalised to words and put into one automaton that recognises every run of words
of every item. Each document then streams through it once: after each word the automaton knows the
longest run ending there that some item also has. Runs of ``window`` words and more are leaks, and so
are whole items that are shorter than a window.

Items are taken in blocks of bounded size, each one an automaton that is broadcast; documents are
never shuffled or compared with items one by one.

Odd input: null texts have no words; an item without words matches nothing; repeated item ids count
once; null item ids can mark words but are not reported; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.common import append_columns, folded_words, replace_text

WINDOW = 10
#: Words of items in one automaton, at most (unless one item alone is longer): about 300 MB in a worker.
BLOCK_WORDS = 200_000
#: A document is dropped when more than this share of its words is leaked.
MAX_COVERAGE = 0.5
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of (item_id, words) pairs."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        paths = []
        for item, words in items:
            ids = [self.number.setdefault(w, len(self.number)) for w in words]
            if ids:
                last, path = 0, []
                for c in ids:
                    last = self._extend(last, c)
                    path.append(last)
                paths.append((item, ids))
        #: Items whose windows a state stands for, and the shorter-than-window items that end in it.
        self.items: dict[int, set] = {}
        self.short: dict[int, set] = {}
        for item, ids in paths:
            state = run = 0
            for c in ids:
                state, run = self._step(state, run, c)
                if len(ids) >= window and run >= window:
                    self.items.setdefault(self._suffix(state, window), set()).add(item)
            if len(ids) < window:
                self.short.setdefault(self._suffix(state, len(ids)), set()).add((item, len(ids)))
        #: The nearest state on the way to the root, itself included, where a short item ends.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]
        self.least = min([window, *(n for found in self.short.values() for _, n in found)])

    def _extend(self, last: int, c: int) -> int:
        """The state of the item's words so far plus ``c``, added if the automaton lacks it."""
        known = self.next[last].get(c)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, c, known)
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][c]
            self.link[new] = (target if self.length[target] == self.length[last] + 1
                              else self._split(last, c, target))
        return new

    def _add(self, arcs: dict[int, int], length: int, link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, c: int, target: int) -> int:
        """Part the shorter runs of ``target`` off into a state of their own."""
        copy = self._add(dict(self.next[target]), self.length[state] + 1, self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(c) == target:
            self.next[state][c] = copy
            state = self.link[state]
        return copy

    def _step(self, state: int, run: int, c: int) -> tuple[int, int]:
        while state and c not in self.next[state]:
            state = self.link[state]
            run = self.length[state]
        following = self.next[state].get(c)
        return (0, 0) if following is None else (following, run + 1)

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Leaked spans of the words, as (first, end) in order without overlap, and the items they come from."""
        spans: list[list[int]] = []
        found: set = set()
        if len(words) < self.least:
            return [], found
        ids = np.fromiter(map(self.number.get, words, [-1] * len(words)), dtype=np.int64, count=len(words))
        # An occurrence has only words that items have, so only long enough runs of those are streamed.
        breaks = np.flatnonzero(ids < 0)
        begins, ends = np.concatenate(([0], breaks + 1)), np.append(breaks, len(ids))
        for i in np.flatnonzero(ends - begins >= self.least):
            state = run = 0
            for at, c in enumerate(ids[begins[i]:ends[i]].tolist(), int(begins[i]) + 1):
                state, run = self._step(state, run, c)
                reach = 0
                if run >= self.window:
                    reach = run
                    found |= self.items.get(self._suffix(state, self.window), set())
                short = self.nearest[state]
                while short > 0:
                    for item, size in self.short[short]:
                        if size <= run:
                            reach = max(reach, size)
                            found.add(item)
                    short = self.nearest[self.link[short]]
                if reach:
                    first = at - reach
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, at])
        return [(a, b) for a, b in spans], found


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items as words, in blocks of bounded size; the driver holds one partition and one block at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = folded_words(row["text"])
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield block


def _automata(docs: DataFrame, benchmark: DataFrame, window: int) -> list:
    context = docs.sparkSession.sparkContext
    return [context.broadcast(ItemAutomaton(block, window)) for block in item_blocks(benchmark)]


def _all_leaks(automata: list, words: list[bytes]) -> tuple[np.ndarray, set]:
    """Which words are leaked, and from which items, over all automata."""
    hit, items = np.zeros(len(words), dtype=bool), set()
    for automaton in automata:
        spans, found = automaton.value.leaks(words)
        items |= found
        for first, end in spans:
            hit[first:end] = True
    return hit, items


def leak_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, leaked words, items it leaks and whether it is contaminated.

    ``items_sha256`` is the SHA-256 of the leaked item ids, sorted as text and joined by commas.
    """
    automata = _automata(docs, benchmark, window)

    def build(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts.to_pylist():
            words = folded_words(text)
            hit, items = _all_leaks(automata, words)
            names = sorted(str(i) for i in items if i is not None)
            digest = hashlib.sha256(",".join(names).encode()).hexdigest()
            rows.append((len(words), int(hit.sum()), len(names), digest, bool(hit.any())))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.bool_()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    return append_columns(
        docs.select("doc_id", "text"),
        "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean", build, "text").drop("text")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without leaked spans; documents that mostly consist of them go as a whole.

    Texts without a leak stay as they are. ``n_chars``, if there is one, follows the new text.
    """
    automata = _automata(docs, benchmark, window)

    def clean(text: str) -> str | None:
        hit, _ = _all_leaks(automata, folded_words(text))
        if not hit.any():
            return text
        if hit.mean() > max_coverage:
            return None
        raw, kept, at = text.encode("utf-8", "replace"), [], 0
        places = [m.span() for m in WORD.finditer(raw)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        for first, end in zip(edges[::2], edges[1::2]):
            kept.append(raw[at:places[first][0]])
            at = places[end - 1][1]
        return b"".join([*kept, raw[at:]]).decode("utf-8")

    def build(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([clean(t) if t is not None else "" for t in texts.to_pylist()], pa.string())]

    return replace_text(append_columns(docs, "__clean string", build, "text").where("__clean is not null"), "__clean")
