"""Replacing personal data by made-up data of the same kind.

Each detected value gets a replacement that depends on the value and a secret key alone,
so one person or address keeps one replacement throughout the corpus. Replacements keep
the format of the value, the script of a name and the gender that goes with it. Two
values never share a replacement: all values of the corpus are checked against each
other, and those that collide draw again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from secrets import token_hex
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "ip": re.compile(rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"),
    "phone": re.compile(
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)"
    ),
    "card": re.compile(r"(?<!\w)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\w)"),
}
KINDS = (*_PATTERNS, "name")

#: Titles that announce a name, with the gender they state.
_TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m",
    "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Господин": "m",
    "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}
#: Characters of words; vowel signs and accents that stand by themselves belong to them.
_W = r"\w\u0300-\u036F\u0900-\u0DFF\u0E00-\u0E7F"
_CAPITAL = r"[^\W\d_a-zß-ÿ]"
_NAME = re.compile(
    rf"\b({'|'.join(_TITLES)})\b\.? ((?:{_CAPITAL}[{_W}]+ ){{0,2}})({_CAPITAL}(?:[{_W}]|-(?=\w))+)"
)
#: Given names that stand for a person without a title, if a surname follows. Names that are also
#: everyday words, months or places are left out.
_COMMON = {
    "m": frozenset(
        "Aaron Adam Alan Albert Alejandro Alexander Alfred Andreas Andrew Anthony Antonio Arthur Benjamin Bernard "
        "Brian Carlos Charles Christopher Daniel David Dennis Diego Donald Edward Eric Fernando Francisco François "
        "Frederick Friedrich George Gerald Gregory Hans Harold Heinrich Henri Henry Jacques James Javier Jean Jeffrey "
        "Jerry Johann John Jonathan José Joseph Juan Jürgen Karl Kenneth Klaus Larry Lawrence Louis Luis Manuel "
        "Matthew Michael Michel Miguel Nicholas Patrick Paul Pedro Peter Philippe Pierre Ralph Raymond Richard Robert "
        "Roger Ronald Samuel Scott Stefan Stephen Steven Thomas Timothy Walter Werner William Wolfgang "
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Юрий Γιάννης Γιώργος Κώστας Νίκος".split()
    ),
    "f": frozenset(
        "Alice Amanda Amy Andrea Angela Ann Anna Anne Barbara Beatriz Brigitte Camille Carmen Carol Catherine "
        "Christina Christine Claudia Cynthia Deborah Diana Donna Dorothy Elena Elisabeth Elizabeth Emily Emma "
        "Françoise Gisela Hannah Heather Helen Ingrid Isabel Isabelle Jacqueline Janet Jennifer Jessica Joan Julia "
        "Julie Karen Katherine Kathleen Kimberly Laura Linda Lisa Lucía Margaret Maria Marie Martha Mary Melissa "
        "Michelle Monika Nancy Nathalie Nicole Pamela Patricia Pilar Rachel Rebecca Ruth Sabine Sandra Sarah Sharon "
        "Sophie Stephanie Susan Teresa Theresa Ursula Virginia María "
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия Ελένη Κατερίνα Μαρία Σοφία".split()
    ),
}
_GENDER = {name: gender for gender, names in _COMMON.items() for name in names}
_WHOLE_NAME = re.compile(rf"(?<![{_W}-])({_CAPITAL}[{_W}]+) (?:[A-Z]\. )?({_CAPITAL}(?:[{_W}]|-(?=\w))+)")
#: Ranks that stand between a title and a surname, where a given name would.
_RANKS = frozenset(
    "President Vice Prime Minister Justice Judge Speaker Secretary Chairman Ambassador Doctor Professor Doktor "
    "Präsident Richter Président Ministre Juge Docteur Professeur Presidente Ministro Juez Doctora Profesor".split()
)
_GIVEN = {
    "latin": {"m": "Adam Bruno Daniel Felix Hugo Jonas Leo Martin Oscar Simon".split(),
              "f": "Alma Clara Elena Emma Helen Julia Laura Maria Nora Sofia".split()},
    "cyrillic": {"m": "Антон Борис Виктор Глеб Денис Егор Иван Павел".split(),
                 "f": "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split()},
    "greek": {"m": "Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Σπύρος".split(),
              "f": "Άννα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split()},
}
_SYLLABLES = {
    "latin": "ba be bo da del di fa fen ga go ha hol ka kel la len lo ma men mi na nor pa per ra ro sa sen ta tor".split(),
    "cyrillic": "ба бе во га го да де за ко ла ли ма ме на но па ро са та то".split(),
    "greek": "βα γα δο θε κα λα μα νι πα ρο σα τα".split(),
}
#: What made-up given names end in.
_ENDINGS = {"latin": {"m": "n", "f": "a"}, "cyrillic": {"m": "н", "f": "а"}, "greek": {"m": "ς", "f": "α"}}
#: Other scripts have neither capitals nor endings here: first and last of their plain letters.
_LETTERS = {
    "hebrew": "את", "arabic": "بي", "devanagari": "कह", "bengali": "কন", "tamil": "கஹ", "thai": "กฮ",
    "georgian": "აჰ", "kana": "アワ", "hangul": "가힣", "han": "一龥",
}
_BLOCKS = {
    "latin": "Aɏ", "greek": "Ͱ\u03FF", "cyrillic": "Ѐ\u052F", "hebrew": "\u0590\u05FF", "arabic": "\u0600\u06FF",
    "devanagari": "\u0900\u097F", "bengali": "\u0980\u09FF", "tamil": "\u0B80\u0BFF", "thai": "\u0E00\u0E7F",
    "georgian": "\u10A0\u10FF", "kana": "\u3040\u30FF", "han": "\u4E00\u9FFF", "hangul": "\uAC00\uD7AF",
}


class Entity(NamedTuple):
    """A piece of personal data in a text; given names are of kind ``given m`` or ``given f``."""

    start: int
    end: int
    kind: str
    value: str


def _script(word: str) -> str | None:
    """The script of a word by its first letter; None for one that is not known here."""
    return next((name for name, (low, high) in _BLOCKS.items() if low <= word[0] <= high), None)


def _mentions(text: str, surnames: set[str], given: dict[str | tuple[str, str], str]) -> Iterator[Entity]:
    """Names wherever they come up: later mentions without a title are the same person."""
    known = sorted(surnames.union(x for x in given if isinstance(x, str)), reverse=True)
    name = rf"(?:{'|'.join(map(re.escape, known))})(?![{_W}])"
    for m in re.finditer(rf"(?<![{_W}]){name}(?: (?:[A-Z]\. )?{name})*", text):
        at, words = m.start(), m[0].split(" ")
        for i, word in enumerate(words, 1):
            if word[1:] == "." and word not in given:
                at += len(word) + 1
                continue
            # A word that is both is a given name only in front of another name.
            if word in given and (i < len(words) or word not in surnames):
                kind = given.get((word, words[-1]), given[word])
            else:
                kind = "name"
            yield Entity(at, at + len(word), kind, word)
            at += len(word) + 1


def find_entities(text: str) -> list[Entity]:
    """Personal data in ``text`` in order, without overlaps."""
    found: list[Entity] = []
    digits = re.search(r"\d", text)
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else digits:
            found += [Entity(m.start(), m.end(), kind, m[0]) for m in pattern.finditer(text)]
    surnames: set[str] = set()
    #: Kinds of given names, also by the surname that they came with.
    given: dict[str | tuple[str, str], str] = {}
    for m in _NAME.finditer(text):
        at, kind = m.start(2), f"given {_TITLES[m[1]]}"
        for name in m[2].split():
            if name not in _RANKS:
                found.append(Entity(at, at + len(name), kind, name))
                given.setdefault(name, kind)
                given.setdefault((name, m[3]), kind)
            at += len(name) + 1
        surnames.add(m[3])
    at = 0
    while m := _WHOLE_NAME.search(text, at):
        # The second word may be the first of the next pair.
        at = m.end(1)
        if gender := _GENDER.get(m[1]):
            given.setdefault(m[1], f"given {gender}")
            given.setdefault((m[1], m[2]), f"given {gender}")
            surnames.add(m[2])
            at = m.end()
    if surnames:
        found += _mentions(text, surnames, given)
    order = {kind: i for i, kind in enumerate((*_PATTERNS, "given m", "given f", "name"))}
    kept: list[Entity] = []
    for entity in sorted(found, key=lambda x: (x.start, order[x.kind], -x.end)):
        if not kept or entity.start >= kept[-1].end:
            kept.append(entity)
    return kept


def _random(key: bytes, *parts: object) -> np.random.Generator:
    seed = blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), key=key, digest_size=16).digest()
    return np.random.Generator(np.random.PCG64(int.from_bytes(seed, "little")))


def _same_shape(text: str, draw: np.random.Generator) -> str:
    """Other letters and digits in the places of those in ``text``."""
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(draw.integers(10)))
        elif c.isalpha():
            new = chr(97 + draw.integers(26))
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _valid_card(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def _made_up_name(kind: str, value: str, draw: np.random.Generator, attempt: int) -> str:
    """A name in the script of ``value``; a given one goes with its gender. Unknown scripts are masked."""
    script = _script(value)
    if script in _LETTERS:
        low, high = map(ord, _LETTERS[script])
        return "".join(map(chr, draw.integers(low, high + 1, max(2, min(len(value), 4)) + attempt)))
    if script is None:
        return "█" * 4 + "".join(map(str, draw.integers(10, size=4 + attempt)))
    if kind == "name":
        return "".join(draw.choice(_SYLLABLES[script], 3 + attempt)).capitalize()
    gender = kind[-1]
    if not attempt:
        return str(draw.choice(_GIVEN[script][gender]))
    return "".join(draw.choice(_SYLLABLES[script], 1 + attempt)).capitalize() + _ENDINGS[script][gender]


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of ``value`` at this ``attempt``; never the value itself.

    Later attempts make longer ones, so there is always a free one.
    """
    draw = _random(key, kind, value, attempt)
    longer = "0" * max(0, attempt - 8)
    while True:
        if kind == "email":
            local, _, domain = value.partition("@")
            # A domain keeps one replacement too, under names that nobody can register.
            host = _same_shape(domain.partition(".")[0], _random(key, "domain", domain.lower()))
            new = f"{_same_shape(local + 'x' * attempt, draw)}@{host}.example.{('com', 'net', 'org')[len(domain) % 3]}"
        elif kind == "ip":
            new = ".".join(str(x) for x in draw.integers(1, 255, 4))
        elif kind == "phone":
            country = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
            new = country + _same_shape(value[len(country) :] + longer, draw)
        elif kind == "card":
            new = _same_shape(value + longer, draw)
            wanted = _valid_card(re.sub(r"\D", "", value))
            ends = (new[:-1] + str(x) for x in range(10))
            new = next(x for x in ends if _valid_card(re.sub(r"\D", "", x)) == wanted)
        else:
            new = _made_up_name(kind, value, draw, attempt)
        if new != value:
            return new


def replace_entities(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, dict[str, int]]:
    """``text`` with replacements, and how many of each kind."""
    parts: list[str] = []
    counts: dict[str, int] = {}
    at = 0
    for start, end, kind, value in find_entities(text):
        parts += text[at:start], surrogate(kind, value, key, attempts.get((kind, value), 0))
        counts[kind] = counts.get(kind, 0) + 1
        at = end
    return "".join([*parts, text[at:]]), counts


Batches = Iterator[pa.RecordBatch]


def _found(batches: Batches) -> Batches:
    for rows in batches:
        found = [
            (key.as_py(), kind, value)
            for key, text in zip(rows.column("key"), rows.column("text"), strict=True)
            for kind, value in {(x.kind, x.value) for x in find_entities(text.as_py() or "")}
        ]
        types = rows.schema.field("key").type, pa.string(), pa.string()
        columns = [pa.array([x[i] for x in found], types[i]) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "kind", "value"])


def _drawer(key: bytes) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for rows in batches:
            asked = zip(*(rows.column(x).to_pylist() for x in ("kind", "value", "attempt")), strict=True)
            new = pa.array([surrogate(kind, value, key, attempt) for kind, value, attempt in asked], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, new], names=[*rows.schema.names, "new"])

    return run


def settled_attempts(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values that must not use their first draw.

    Of values with the same replacement, the one that needed fewest attempts, then the
    smallest, keeps it; the others draw again until all replacements differ.
    """
    schema = "kind string, value string, attempt int, new string"
    entities = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    drawn = saved(entities.mapInArrow(_drawer(key), schema), "surrogates")
    while True:
        first = F.min(F.struct("attempt", "value")).alias("first")
        shared = drawn.groupBy("kind", "new").agg(first, F.count("*").alias("n")).where("n > 1")
        shared = saved(shared.select("kind", "new", "first"), "collisions")
        if shared.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        marked = drawn.join(shared, ["kind", "new"], "left")
        again = F.col("value") != F.col("first.value")
        lost = marked.where(again).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        kept = marked.where(~F.coalesce(again, F.lit(False))).select("kind", "value", "attempt", "new")
        drawn = saved(kept.union(lost.mapInArrow(_drawer(key), schema)), "surrogates")


def _replacer(key: bytes) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for rows in batches:
            texts, numbers = [], []
            for text, moved in zip(rows.column("text"), rows.column("moved").to_pylist(), strict=True):
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in moved or ()}
                text = text.as_py()
                new, counts = (text, {}) if text is None else replace_entities(text, key, attempts)
                texts.append(new)
                numbers.append([counts.get(kind, 0) for kind in KINDS])
            columns = zip(*numbers, strict=True) if numbers else [()] * len(KINDS)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(texts, pa.string()), *(pa.array(x, pa.int64()) for x in columns)],
                names=["key", "text", *(f"n_{x}" for x in KINDS)],
            )

    return run


def with_surrogates(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` of every row of ``docs`` with personal data replaced, and counts by kind.

    ``secret`` keys the replacements: without it nobody can link them to the values.
    Mail and network addresses, phone and card numbers are found anywhere. Names are found
    after a title, after one of some 200 common given names, and wherever the same given name
    or surname comes up again in the text. They keep their script; names in scripts that are
    not known here are masked. Different
    given names get different replacements, and so do surnames, so whole names never
    become the same. Null texts stay
    null and texts without personal data stay exactly as they are. Repeated rows and null keys are
    treated row by row. Other columns are left out.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    hidden = blake2b(secret.encode(), digest_size=32).digest()
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = saved(rows.mapInArrow(_found, f"key {kind}, kind string, value string"), "personal-data")
    moved = found.join(settled_attempts(found, hidden), ["kind", "value"]).groupBy("key")
    moved = saved(moved.agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("moved")), "redrawn")
    joined = rows.join(moved.withColumnRenamed("key", "k"), F.col("key").eqNullSafe(F.col("k")), "left")
    counts = ", ".join(f"n_{x} long" for x in KINDS)
    out = joined.select("key", "text", "moved").mapInArrow(_replacer(hidden), f"key {kind}, text string, {counts}")
    return out.toDF(key, text, *(f"n_{x}" for x in KINDS))


def documents_with_surrogates(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Without a ``secret`` a random one is drawn, so that nobody can link the replacements; they
    then differ from run to run.
    """
    return with_surrogates(read_table(spark, data_dir, "documents"), secret or token_hex())
