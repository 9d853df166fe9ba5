"""Byte-level BPE as a streaming transducer, and its inverse.

Encoding never merges pairs in order of rank. It reads bytes from left to right and keeps, for each
position, the last token of the encoding of everything up to there. That token is unique: a row of
tokens is an encoding exactly when each neighbouring pair is (``_fits``). The next token can begin no
further back than the longest token is long, so that length is the lookahead the merge list needs:
once all positions inside it agree on an earlier boundary, the tokens before it can't change any more
and are emitted. Memory is bounded by the lookahead, not by the text.

Decoding maps ids to bytes and feeds them to an incremental UTF-8 decoder, which carries an unfinished
character from one block of ids to the next.

Odd input: null and empty texts give no tokens; strings of special tokens inside a text become their
ids, as the tokenizer file asks; unpaired surrogates are replaced before encoding; null id lists decode
to an empty text; ids outside the vocabulary raise an ``IndexError``.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import append_columns

#: The split of byte-level BPE: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: No piece of the split spans the space between two words, so texts are cut there into blocks.
BETWEEN_WORDS = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")
BLOCK = 1 << 16
#: Encoded units remembered by a Python worker, at most; then it forgets them all.
REMEMBERED = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class _Units(dict):
    """Ids (int32, as bytes) of the texts between single spaces, each with the space before it.

    No piece of the split crosses such a space. Where white space touches it, that isn't so, and the
    unit is None.
    """

    def __init__(self, model: ByteTransducer):
        super().__init__()
        self._model = model

    def __missing__(self, unit: str) -> bytes | None:
        ids = None
        if unit.isalpha():  # letters only are one piece
            ids = self._model.encode_piece(" " + unit)
        elif unit and not unit[0].isspace() and not unit[-1].isspace():
            ids = self._model.pieces(" " + unit)
        if len(unit) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = ids
        return ids


class ByteTransducer:
    """Encoder and decoder for one vocabulary (a ``tokenizers`` JSON file's content)."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.token_id = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.token_bytes = {i: t for t, i in self.token_id.items()}
        self.lookahead = max(map(len, self.token_id))
        self._merges = [[raw(part) for part in (m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        tokens = [self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 1)]
        self._sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._special_split = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self._units = _Units(self)
        self._pairs: dict[tuple[int, int], bool] = {}

    @cached_property
    def _rank(self) -> dict[tuple[int, int], int]:
        """Pairs of tokens that merge, with the rank of the merge. Only encoding needs this and the next two."""
        return {(self.token_id[left], self.token_id[right]): rank for rank, (left, right) in enumerate(self._merges)}

    @cached_property
    def _halves(self) -> dict[int, tuple[int, int, int]]:
        """For each token the rank of the merge that makes it, and its two parts."""
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(self._merges):
            made.setdefault(self.token_id[left + right], (rank, self.token_id[left], self.token_id[right]))
        return made

    @cached_property
    def _begun(self) -> dict[bytes, int]:
        """Every beginning of a token, with its id or, if it is none itself, -1."""
        return {t[:n]: -1 for t in self.token_id for n in range(1, len(t))} | self.token_id

    def _fits(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their joined bytes.

        Undoes the merges inside both tokens, latest first. If the parts that then meet at the
        boundary had a merge of lower rank, BPE would have crossed the boundary there.
        """
        pair, limit, byte = (left, right), len(self._rank), (-1, 0, 0)
        while self._rank.get((left, right), limit) >= limit:
            (made_left, _, tail), (made_right, head, _) = self._halves.get(left, byte), self._halves.get(right, byte)
            if made_left > made_right:
                left, limit = tail, made_left
            elif made_right >= 0:
                right, limit = head, made_right + 1  # of equal merges the left one comes first
            else:
                break
        else:
            left = None
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        self._pairs[pair] = left is not None
        return left is not None

    def transduce(self, piece: bytes) -> Iterator[int]:
        """Token ids of one piece, each emitted as soon as no later byte can change it."""
        ids, fits, pairs, reach = self.token_id.get, self._fits, self._pairs.get, self.lookahead
        base, last, sizes = 0, [-1], [0]  # the token that ends at byte base + i, and its length
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(base, end - reach) - 1, -1):
                token = ids(piece[start:end])
                if token is not None:
                    before = last[start - base]
                    fit = before < 0 or pairs((before, token))
                    if fit or fit is None and fits(before, token):
                        last.append(token)
                        sizes.append(end - start)
                        break
            if end - base >= 4 * reach:
                # Walk back from every position inside the lookahead until one boundary is left.
                open_ends = set(range(end - reach + 1, end + 1))
                while len(open_ends) > 1:
                    furthest = max(open_ends)
                    open_ends.remove(furthest)
                    open_ends.add(furthest - sizes[furthest - base])
                stable = open_ends.pop()
                if stable > base:
                    yield from self._back(last, sizes, stable - base)
                    last, sizes, base = last[stable - base:], sizes[stable - base:], stable
        yield from self._back(last, sizes, len(piece) - base)

    @staticmethod
    def _back(last: list[int], sizes: list[int], at: int) -> list[int]:
        found = []
        while at > 0:
            found.append(last[at])
            at -= sizes[at]
        return found[::-1]

    def _search(self, piece: bytes) -> list[int]:
        """The ids of a piece that lies inside the lookahead as a whole, so that none can be emitted early.

        Tries the longest token first and steps back when no token fits. A position where the search
        failed stays closed: only one row of fitting tokens leads there.
        """
        begun, fits, pairs = self._begun.get, self._fits, self._pairs.get
        start, before, found, options, closed, size = 0, -1, [], [], set(), len(piece)
        while start < size:
            if len(options) == len(found):  # a new position: all tokens that begin here, shortest first
                here, end = [], start + 1
                while (token := begun(piece[start:end])) is not None and end <= size:
                    if token >= 0 and end not in closed:
                        here.append((token, end))
                    end += 1
                options.append((start, here))
            here = options[-1][1]
            while here:
                token, end = here.pop()
                fit = before < 0 or pairs((before, token))
                if fit or fit is None and fits(before, token):
                    found.append(token)
                    start, before = end, token
                    break
            else:
                closed.add(start)
                options.pop()
                found.pop()
                start, before = options[-1][0], found[-1] if found else -1
        return found

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of the split, as int32 in bytes."""
        raw = piece.encode("utf-8", "replace")
        return array("i", self._search(raw) if len(raw) <= self.lookahead else self.transduce(raw)).tobytes()

    def pieces(self, text: str) -> bytes:
        """Ids of a text that is split as a whole, as int32 in bytes."""
        units = self._units
        return b"".join([units[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self.encode_piece(piece)
                         for piece in SPLIT.findall(text)])

    def _plain(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            cut = BETWEEN_WORDS.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            end = cut.start() if cut else len(text)
            first, *units = text[start:end].split(" ")
            parts = [self.pieces(first) if first and not first[-1].isspace() else None,
                     *map(self._units.__getitem__, units)]
            if start:
                parts[0] = b""  # a later block begins with the space it was cut before
            yield np.frombuffer(self.pieces(text[start:end]) if None in parts else b"".join(parts), dtype=np.int32)
            start = end

    def encode(self, text: str | None, special: bool = True) -> Iterator[np.ndarray]:
        """Token ids of a text, block by block. ``special``: strings of special tokens become their ids."""
        parts = self._special_split.split(text or "") if special and self._special_split else [text or ""]
        for part in parts:
            if special and part in self.special:
                yield np.array([self.special[part]], dtype=np.int32)
            elif part:
                yield from self._plain(part)

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        sizes = self._sizes[ids]
        shift = self._starts[ids] - (np.cumsum(sizes) - sizes)
        return self._joined[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a row of ids; bytes that are no UTF-8 become replacement characters."""
        decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), np.asarray(ids, dtype=np.int64)
        return "".join([decoder.decode(self._bytes_of(ids[i:i + BLOCK]), i + BLOCK >= len(ids))
                        for i in range(0, len(ids), BLOCK)])


@lru_cache(maxsize=4)
def _transducer(spec: str) -> ByteTransducer:
    return ByteTransducer(json.loads(spec))


def load_spec(path: str) -> str:
    """Content of a tokenizer file, read once by the driver and sent to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` plus the token ids of each text, as an array of int."""
    spec = df.sparkSession.sparkContext.broadcast(load_spec(tokenizer_path))  # the vocabulary: a few MB

    def build(texts: pa.Array) -> list[pa.Array]:
        model, flat, ends = _transducer(spec.value), [], [0]
        for t in texts:
            blocks = list(model.encode(t.as_py()))
            flat += blocks
            ends.append(ends[-1] + sum(map(len, blocks)))
        values = np.concatenate(flat) if flat else np.zeros(0, dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))]

    return append_columns(df, f"`{ids}` array<int>", build, text)


def decode_column(df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` plus the text that each array of token ids stands for."""
    spec = df.sparkSession.sparkContext.broadcast(load_spec(tokenizer_path))

    def build(rows: pa.Array) -> list[pa.Array]:
        model = _transducer(spec.value)
        return [pa.array([model.decode(r.values.to_numpy(zero_copy_only=False) if r.is_valid else ())
                          for r in rows], pa.string())]

    return append_columns(df, f"`{text}` string", build, ids)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text; per document the token count and digests of ids and decoded text."""
    encoded = encode_column(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return decode_column(encoded, tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
