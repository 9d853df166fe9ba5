"""Personal data replaced by surrogates.

Addresses, numbers, secrets and names are found by their form and replaced by made-up ones of the same
type: same length and punctuation, same script and case, same gender for given names, a valid check
digit where there was one. A surrogate depends on the entity and a secret key only, so an entity gets
the same one in every document, and a name keeps its surname in "Mrs Ada Hill" and "Mrs Hill".

Distinct entities are checked against each other over the whole corpus: where two would get the same
surrogate, or a surrogate is a real entity, one draws again until all differ. Later draws are longer, so that
there are always enough of them; network addresses can't grow and draw from all numbers instead. Texts are
shuffled once, to meet their replacements.

A name is found by the title before it. The same full name without a title is replaced too, wherever it
stands in that text. Names that no title in the text introduces stay.

Odd input: null texts stay null; texts without entities stay as they are; repeated rows are treated
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import append_columns, fixed, replace_text

MALE_TITLES = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Г-жа")
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Marco", "Oscar"),
    ("f", "latin"): ("Alma", "Bella", "Clara", "Diana", "Elena", "Flora", "Greta", "Irene", "Julia", "Laura", "Maria", "Nora"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Игорь", "Кирилл", "Максим", "Павел", "Роман"),
    ("f", "cyrillic"): ("Алина", "Вера", "Дарья", "Елена", "Жанна", "Ирина", "Ксения", "Марина", "Ольга", "Юлия"),
}
SYLLABLES = {
    "latin": ("bal", "cor", "den", "far", "gol", "han", "jor", "kel", "lin", "mar", "nor", "pel", "ros", "sal", "tor", "ven"),
    "cyrillic": ("бал", "вер", "гор", "дол", "зор", "кал", "лам", "мор", "нев", "пол", "рад", "сол", "тар", "яр"),
}

_NAME = r"[A-ZÀ-ÞА-Я][a-zß-ÿа-я]+"
#: One entity per match; the order decides where two could begin at the same place.
ENTITIES = re.compile("|".join((
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    r"(?P<secret>(?<![0-9A-Za-z])(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,}(?![0-9A-Za-z]))",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    r"(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    r"(?P<phone>(?<![\w(.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d))",
    r"(?P<card>(?<!\d)(?!97[89](?:[ -]?\d){10}(?!\d))\d(?:[ -]?\d){12,18}(?!\d))",
    rf"(?P<name>\b(?P<title>{'|'.join(map(re.escape, (*MALE_TITLES, *FEMALE_TITLES)))})\.? (?P<names>{_NAME}(?: {_NAME}){{0,2}})\b)",
)))


def _parts(names: str, at: int, title: str) -> Iterator[tuple[int, int, str, str]]:
    """The words of a name as entities of their own: given names, then the surname."""
    words = names.split(" ")
    for i, word in enumerate(words):
        gender = "m" if title in MALE_TITLES else "f"
        yield at, at + len(word), f"given-{gender}" if i < len(words) - 1 else "surname", word
        at += len(word) + 1


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(begin, end, kind, value) of each entity, in order."""
    found, titles = [], {}
    for match in ENTITIES.finditer(text):
        if match["name"] is None:
            found.append((match.start(), match.end(), match.lastgroup, match[0]))
        else:
            found += _parts(match["names"], match.start("names"), match["title"])
            if " " in match["names"]:
                titles.setdefault(match["names"], match["title"])
    if titles:
        taken = {begin for begin, *_ in found}
        again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(titles, key=len, reverse=True))) + r")\b")
        found += [part for match in again.finditer(text) if match.start() not in taken
                  for part in _parts(match[0], match.start(), titles[match[0]])]
        found.sort()
    return found


def _luhn(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """A replacement of the same type, drawn from the key, the entity and the number of the attempt."""
    seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256).digest()
    stream = hashlib.shake_256(seed).digest(2 * len(value) + 2 * attempt + 16)
    draw = iter(stream)
    pick = lambda options: options[(next(draw) * 256 + next(draw)) % len(options)]
    if kind.startswith("given") or kind == "surname":
        script = "cyrillic" if value[0] >= "А" else "latin"
        parts = [pick(SYLLABLES[script]) for _ in range((3 if kind == "surname" else 0) + attempt)]
        return "".join(parts).capitalize() if kind == "surname" else pick(GIVEN[kind[-1], script]) + "".join(parts)
    if kind == "ip":
        ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)} if not attempt else dict.fromkeys((1, 2, 3), range(1, 256))
        return ".".join(str(pick(ranges[len(part)])) for part in value.split("."))
    hexadecimal = kind == "secret"
    fixed_head = len(value) - len(value.split(" ")[0].split("(")[0]) if kind == "phone" else len(value)
    fixed_tail = len(value.rpartition(".")[2]) + 1 if kind == "email" else 0
    made = []
    for i, c in enumerate(value):
        if i < len(value) - fixed_head or i >= len(value) - fixed_tail:
            made.append(c)  # the country code of a phone number, the top domain of an address
        elif hexadecimal:
            made.append(pick("0123456789abcdef"))
        elif c.isdigit():
            made.append(pick("0123456789"))
        elif c.isalpha():
            made.append(pick("abcdefghijklmnopqrstuvwxyz").upper() if c.isupper() else pick("abcdefghijklmnopqrstuvwxyz"))
        else:
            made.append(c)
    if kind == "card" and _luhn([int(c) for c in value if c.isdigit()]) == 0:
        digits = [int(c) for c in made if c.isdigit()]
        made[-1] = str((digits[-1] - _luhn(digits)) % 10)
    if kind == "email":
        made[1:1] = [pick("abcdefghijklmnopqrstuvwxyz") for _ in range(attempt)]
    elif kind != "card":
        made += [pick("0123456789") for _ in range(attempt)]
    return "".join(made)


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates for distinct entities: kind, value, surrogate. ``found`` has the columns kind and value."""
    secret = key.encode()

    def build(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> list[pa.Array]:
        made = map(surrogate, kinds.to_pylist(), values.to_pylist(), [secret] * len(kinds), attempts.to_pylist())
        return [pa.array(list(made), pa.string())]

    known = fixed(found.select("kind", "value").distinct())
    open_, settled = known.select("kind", "value", F.lit(0).alias("attempt")), None
    while True:
        drawn = append_columns(open_, "surrogate string", build, "kind", "value", "attempt")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        judged = (drawn.join(first, ["kind", "surrogate"])
                  .join(known.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real")), ["kind", "surrogate"], "left"))
        if settled is not None:
            judged = judged.join(settled.select("kind", "surrogate", F.lit(True).alias("taken")), ["kind", "surrogate"], "left")
        else:
            judged = judged.withColumn("taken", F.lit(None).cast("boolean"))
        free = (F.col("owner") == F.col("value")) & F.col("real").isNull() & F.col("taken").isNull()
        judged = fixed(judged.select("kind", "value", "surrogate", "attempt", free.alias("free")))
        done = judged.where("free").select("kind", "value", "surrogate")
        settled = done if settled is None else settled.union(done)
        open_ = judged.where("not free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return settled


def _pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` plus ``__text``, with surrogates, and ``__n``, the number of replacements."""
    def find(texts: pa.Array) -> list[pa.Array]:
        each = [sorted({(kind, value) for _, _, kind, value in entities(t or "")}) for t in texts.to_pylist()]
        return [pa.array([[{"kind": k, "value": v} for k, v in e] for e in each],
                         pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]

    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    found = fixed(append_columns(rows, "found array<struct<kind:string,value:string>>", find, "text")
                  .select("doc_id", "mark", F.inline("found")))
    replacements = (found.join(assign_surrogates(found, key), ["kind", "value"])
                    .groupBy(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"))
                    .agg(F.collect_set(F.struct("kind", "value", "surrogate")).alias("__found")))
    joined = docs.join(replacements, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__mark")), "left")

    def replace(texts: pa.Array, known: pa.Array) -> list[pa.Array]:
        out, counts = [], []
        for text, pairs in zip(texts.to_pylist(), known.to_pylist()):
            parts, at, n = [], 0, 0
            if pairs:
                new = {(p["kind"], p["value"]): p["surrogate"] for p in pairs}
                for begin, end, kind, value in entities(text):
                    parts += [text[at:begin], new[kind, value]]
                    at, n = end, n + 1
            out.append("".join([*parts, (text or "")[at:]]))
            counts.append(n)
        return [pa.array(out, pa.string()), pa.array(counts, pa.int64())]

    return append_columns(joined, "__text string, __n bigint", replace, "text", "__found").drop("__id", "__mark", "__found")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, its text with surrogates for personal data, and how many there are."""
    done = _pseudonymised(docs.select("doc_id", "text"), key).withColumn("n_replaced", F.col("__n")).drop("__n")
    return replace_text(done, "__text")
