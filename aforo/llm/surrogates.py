"""Replacing personal data by surrogates of the same form.

An entity's surrogate is drawn with a secret key from the entity alone, so one
person or address gets the same surrogate in every document, and nobody without
the key can tell which. It keeps the type, the script, the length and the
separators; a card number stays valid, and a name keeps its gender. Given and
family names are drawn apart, so a person named in full and then by the family
name alone stays one. Over all documents no two entities share a surrogate, and
none but a given name is a real entity of the table: those that would are drawn
again.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.rows import free_name, text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import materialize, read_table

KEY_SETTING = "spark.aforo.surrogates.key"

# Forms of address before a name, by the gender they tell.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Sra", "госпожа"],
}
GIVEN = {
    ("latin", "m"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon"],
    ("latin", "f"): ["Anna", "Clara", "Diana", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("cyrillic", "m"): ["Андрей", "Борис", "Виктор", "Иван", "Максим", "Павел"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fel", "gor", "hal", "kin", "lor", "man", "ner", "pol", "ros", "sten", "tal", "ver", "win", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зим", "кол", "лав", "мир", "нов", "пет", "рос", "сам", "тар", "фед"],
}
ALPHABETS = {
    "latin": "abcdefghijklmnopqrstuvwxyz",
    "cyrillic": "абвгдежзийклмнопрстуфхцчшщыэюя",
    "greek": "αβγδεζηθικλμνξοπρστυφχψω",
}

_NAME = r"[^\W\d_a-zа-я][^\W\d_]+"
_ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
# Between the digits of a number; an address after it is not part of it.
_GAP = rf"[ -](?!{_ADDRESS})"
_GENDER_OF = {title: gender for gender, titles in TITLES.items() for title in titles}
ENTITY = re.compile(
    # Tried only where a run of such letters begins, so long words are read once.
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    rf"|(?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:(?:{_GAP}|\.)?\d{{2,4}}){{2,4}}(?!\d|[\w.+-]*+@))"
    rf"|(?<![\w.])(?P<address>{_ADDRESS})"
    rf"|(?<![\w-])(?P<card>\d(?:(?:{_GAP})?\d){{12,18}})(?![\w-])"
    r"|\b(?P<key>AKIA[0-9A-Z]{16})\b"
    r"|(?i:token|secret(?:[_-]?access)?(?:[_-]?key)?|password|passwd|api[_-]?key)[\"']?\s*[=:]\s*[\"']?(?P<secret>[\w+/-]{6,})"
    rf"|\b(?P<title>{'|'.join(_GENDER_OF)})\b\.? (?:(?P<given>{_NAME}) )?(?P<family>{_NAME})"
)
KINDS = ["email", "phone", "address", "card", "key", "secret", "given", "family"]
# The country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# The zero that is dialled only inside a country, or a digit.
DIALLED = re.compile(r"\(0\)|\d")
# A text without any of these has no entity.
HINTS = re.compile(r"[\d@]|[=:]")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and gender (of names, else empty) of each entity."""
    if not HINTS.search(text) and not any(title in text for title in _GENDER_OF):
        return []
    found = []
    for match in ENTITY.finditer(text):
        gender = _GENDER_OF.get(match["title"] or "", "")
        found += [(*match.span(kind), kind, gender) for kind in KINDS if match[kind] is not None]
    return found


def same_entity(kind: str, gender: str, value: str) -> str:
    """What is equal for all spellings of one entity."""
    if kind in ("phone", "card"):
        value = "".join(filter(str.isdigit, value.replace("(0)", "") if kind == "phone" else value))
    elif kind in ("email", "given", "family"):
        value = value.lower()
    if kind == "family":
        # Women and men of one family: Иванова, Иванов.
        value, gender = value.removesuffix("а") if gender == "f" else value, ""
    return f"{kind}:{gender}:{value}"


def _script(letter: str) -> str:
    return next((s for s, (a, b) in {"cyrillic": "Ѐӿ", "greek": "ͰϿ"}.items() if a <= letter <= b), "latin")


def _valid_card(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def draw_surrogate(key: bytes, kind: str, gender: str, value: str, draw: int = 0) -> str:
    """The surrogate of ``value``; each ``draw`` gives another one."""
    entity = same_entity(kind, gender, value)
    key = key if len(key) <= 64 else hashlib.blake2b(key).digest()

    def numbers() -> Iterator[int]:
        block = 0
        while True:
            yield from hashlib.blake2b(f"{draw}:{block}:{entity}".encode(), key=key).digest()
            block += 1

    stream = numbers()

    def pick(choices: str | list[str]) -> str:
        return choices[(next(stream) * 256 + next(stream)) % len(choices)]

    def alike(text: str) -> str:
        """Digits for digits, letters for letters of the same script and case."""
        hexadecimal = kind == "secret" and not set(text.lower()) - set("0123456789abcdef")
        out = []
        for c in text:
            letters = "abcdef" if hexadecimal else ALPHABETS[_script(c)]
            new = pick("0123456789") if c.isdigit() else pick(letters) if c.isalpha() else c
            out.append(new.upper() if c.isupper() else new)
        return "".join(out)

    if kind == "address":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind in ("given", "family"):
        script = "cyrillic" if _script(value[0]) == "cyrillic" else "latin"
        syllables = "".join(pick(SYLLABLES[script]) for _ in range(draw + 3 * (kind == "family")))
        if kind == "given":
            return (syllables + pick(GIVEN[script, gender])).capitalize()
        return syllables.capitalize() + ({"m": "ов", "f": "ова"}[gender] if script == "cyrillic" else "")
    if kind == "email":
        host, _, top = value.rpartition(".")
        return f"{alike(host)}.{top}"
    if kind == "phone":
        digits = entity.rpartition(":")[2]
        country = COUNTRY.match(digits)[0]
        new = iter(country + alike(digits[len(country) :]))
        return DIALLED.sub(lambda found: found[0] if found[0] == "(0)" else next(new), value)
    if kind == "key":
        return value[:4] + alike(value[4:])
    if kind == "card":
        new, valid = alike(value), _valid_card("".join(filter(str.isdigit, value)))
        ends = (new[:-1] + d for d in "0123456789")
        return next(n for n in ends if _valid_card("".join(filter(str.isdigit, n)))) if valid else new
    return alike(value)


def draws_needed(entities: DataFrame, key: bytes) -> DataFrame:
    """Which entities (``same``, ``kind``, ``gender``, ``value``) need another than
    their first surrogate, and which ``draw`` gives one that no other entity has."""

    def surrogate(kinds: pd.Series, genders: pd.Series, values: pd.Series, draws: pd.Series) -> pd.Series:
        rows = zip(kinds, genders, values, draws, strict=True)
        return pd.Series([same_entity(k, g, draw_surrogate(key, k, g, v, d)) for k, g, v, d in rows], dtype=object)

    draw = F.pandas_udf(surrogate, "string")
    current = entities.withColumn("draw", F.lit(0))
    while True:
        made = materialize(current.withColumn("new", draw("kind", "gender", "value", "draw")))
        first = made.groupBy("new").agg(F.min(F.struct("draw", "same")).alias("first"), F.count(F.lit(1)).alias("n"))
        shared = made.join(first.where("n > 1"), "new").where(F.col("same") != F.col("first.same")).select("same")
        # A few given names serve all; the family name beside them is nobody's.
        real = made.where("kind != 'given'").join(entities.select(F.col("same").alias("new")), "new", "left_semi").select("same")
        again = materialize(shared.union(real).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return made.where("draw > 0").select("same", "draw")
        current = made.join(again, "same", "left").select(
            *entities.columns, (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")
        )


def replace_entities(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace the entities in ``text`` and add ``replaced``, their number.

    Every row stays; a null text stays null. A column named ``replaced`` is replaced.
    """
    docs = docs.drop("replaced")
    digest, draws, out = (free_name(docs, n) for n in ("_digest", "_draws", "_out"))

    def entities_of() -> Callable[[str], list[dict]]:
        def find(value: str) -> list[dict]:
            spans = ((k, g, value[a:b]) for a, b, k, g in find_entities(value))
            return [{"same": same_entity(k, g, v), "kind": k, "gender": g, "value": v} for k, g, v in spans]

        return find

    found = per_task(entities_of, "array<struct<same:string,kind:string,gender:string,value:string>>")(text_of(text))
    mentions = materialize(docs.select(F.xxhash64(text).alias(digest), F.explode(found).alias("e")).select(digest, "e.*"))
    entities = mentions.groupBy("same").agg(F.min(F.struct("kind", "gender", "value")).alias("e")).select("same", "e.*")
    redrawn = draws_needed(entities, key)
    if redrawn.isEmpty():
        marked = docs.withColumn(draws, F.lit(None).cast("map<string,int>"))
    else:
        by_text = (
            mentions.select(digest, "same").distinct().join(redrawn, "same")
            .groupBy(digest).agg(F.map_from_entries(F.collect_list(F.struct("same", "draw"))).alias(draws))
        )
        marked = docs.withColumn(digest, F.xxhash64(text)).join(by_text, digest, "left").drop(digest)

    def replace(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, redraws in batches:
            new, counts = [], []
            for value, redraw in zip(texts, redraws, strict=True):
                spans, parts, end = find_entities(value or ""), [], 0
                for start, stop, kind, gender in spans:
                    entity = value[start:stop]
                    draw = dict(redraw or {}).get(same_entity(kind, gender, entity), 0)
                    parts += [value[end:start], draw_surrogate(key, kind, gender, entity, draw)]
                    end = stop
                new.append("".join([*parts, value[end:]]) if spans else value)
                # A given name belongs to the family name after it.
                counts.append(sum(kind != "given" for _, _, kind, _ in spans))
            yield pd.DataFrame({"text": pd.Series(new, dtype=object), "replaced": counts})

    replaced = F.pandas_udf(replace, "text string, replaced int").asNondeterministic()
    return marked.withColumn(out, replaced(text, draws)).select(
        *[F.col(f"{out}.text").alias(c) if c == text else c for c in docs.columns], f"{out}.replaced"
    )


def secret_key(spark: SparkSession) -> bytes:
    """The session's key for surrogates; without one, a key for this run only."""
    named = spark.conf.get(KEY_SETTING, None)
    return named.encode() if named else secrets.token_bytes(32)


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for the personal data in them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return replace_entities(docs, secret_key(spark))
