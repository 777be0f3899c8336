"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses, access tokens and
names of persons get replacements drawn with a secret key.  A replacement keeps
the format (grouping, length, letter case), the script, the gender of a first
name and the validity of a card's check digit.

Persons are found by a listed first name, a title or an introduction before a
capitalised name.  Each part of a name has a replacement of its own, so where a
document later says only the surname or the first name, the matching part stands.

The same value gets the same replacement in every document, and two values
never share one: the replacements of all distinct values are checked against
each other and against all values found, and those that clash are drawn again.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.names import (FIRST_NAMES, GENDER, INNER_PARTICLES, INTRODUCTIONS, NO_SURNAMES, PARTICLES, TITLES,
                                 TWO_SURNAMES)
from failcast.llm.tables import materialise, read_columns, slices, texts_of

SYLLABLES = {"latin": "ba be bo da de do ga ha ka la le li lo ma me mo na ne no ra re ri ro sa se so ta te ti to va vi".split(),
             "cyrillic": "ба бе бо да де до га ка ла ле ли ло ма ме мо на не но ра ре ри ро са се со та те ти то ва ви".split()}

# Phone numbers of 8 to 15 digits with a country or a leading 0, national forms without, and what follows a word for phone.
PHONES = [
    r"(?<![\w+])(?:\+|00[ ]?)(?:3[34](?:[ .-]?\(0\))?(?:[ ./-]?[0-9]){9}|1(?:[ ./-]?\(?[0-9]\)?){10})(?![0-9])",
    r"(?<![\w+])(?:\+|00[ ]?(?=[1-9]))[0-9](?:[ ./-]{0,3}\(?[0-9]\)?){7,14}(?![0-9])",
    r"(?<![\w+])(?<![0-9][.,/:-])0[1-9](?:(?P<between>[ .-]?)[0-9]{2})(?:(?P=between)[0-9]{2}){3}(?![0-9])",  # 06 12 34 56 78
    r"(?<![\w+])(?<![0-9][.,/:-])(?=(?:[^0-9\n]{0,3}[0-9]){8})(?:\(0[1-9][0-9]{1,4}\)|0[1-9][0-9]{1,4})[ ./-]{1,3}[0-9]{2,8}"
    r"(?:[ /-][0-9]{1,4}){0,4}(?![0-9])",  # 030 12 34 56-78
    r"(?<![\w+])(?<![0-9][.,/:-])01[5-7][0-9]{8,9}(?![0-9])",
    r"(?<![\w+])(?<![0-9][.,/:-])(?:[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})(?![0-9])",  # 612 34 56 78
    r"(?<![\w+])(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9-])",
    r"(?=[0-9]{7,15}(?![0-9]))(?<=\b(?i:tel|tél|telf|tfno|phone|call|mobile|fax|handy|telefon|téléphone|teléfono|móvil)[.:]{0,2}[ ]?)[0-9]+",
]
# In order of precedence; a match of an earlier kind is not looked at again.
NUMBERED = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,}",
    "token": r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{32,}(?![A-Za-z0-9])",
    "card": r"(?<![0-9.])[0-9](?:[ -]?[0-9]){12,18}(?![0-9.]*[0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "phone": "|".join(PHONES),
}
NUMBER_OR_ADDRESS = regex.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in NUMBERED.items()))
# A capitalised word, such as McDonald, O'Brien or SCHMIDT; parts joined by hyphens are words of their own.
CAPITALISED = r"\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{L}[\p{L}\p{M}]++)?+"
NAME_WORD = regex.compile(rf"(?<![\p{{L}}\p{{M}}\p{{N}}_]){CAPITALISED}")
BEFORE_NAME = regex.compile(rf"(?<![\p{{L}}\p{{M}}\p{{N}}_'’]){CAPITALISED}(?=-\p{{Lu}}|\.?[ \xa0]\p{{L}})")
INTRODUCTION = regex.compile(rf"\b{INTRODUCTIONS}(?=[ \xa0]\p{{Lu}})")
NEXT_NAME = regex.compile(rf"\.?[ \xa0]((?:\p{{Lu}}\.[ \xa0-]?)*\p{{Lu}}\.(?=[ \xa0])|{CAPITALISED}(?:-{CAPITALISED})*|\p{{Ll}}+(?=[ \xa0]))")
HINT = re.compile("[0-9@]")
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]
LIKE = {char: alphabet for alphabet in ALPHABETS for char in alphabet}
HEX = set("0123456789abcdef"), set("0123456789ABCDEF")


class Draws:
    """Numbers that follow from a key, a value and the number of earlier attempts."""

    def __init__(self, key: bytes, *of: object):
        self.seed = hashlib.blake2b(repr(of).encode("utf-8", "surrogatepass"), key=key).digest()
        self.bits = int.from_bytes(self.seed, "little")

    def below(self, n: int) -> int:
        if self.bits < 1 << 64:
            self.seed = hashlib.blake2b(self.seed).digest()
            self.bits = int.from_bytes(self.seed, "little")
        self.bits, at = divmod(self.bits, n)
        return at

    def like(self, text: str) -> str:
        """Other characters of the same sort: digits for digits, capitals for capitals of the same script."""
        return "".join([a[self.below(len(a))] if (a := LIKE.get(c)) else c for c in text])


def check_digit_fits(digits: str) -> bool:
    """Whether a card number passes the Luhn test."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of ``value`` at this attempt."""
    draw = Draws(key, kind, value, attempt)
    if kind == "email":
        user, domain = value.rsplit("@", 1)
        host, end = domain.rsplit(".", 1)
        return f"{draw.like(user)}@{Draws(key, 'domain', domain.lower(), attempt).like(host)}.{end}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind == "token":
        for digits in HEX:
            if digits.issuperset(value):
                return "".join(sorted(digits)[draw.below(16)] for _ in value)
        return draw.like(value)
    if kind == "phone":
        start = regex.match(r"(?:\+|00 ?)(?:1|3[34]|\d{1,3}(?=[ ./(-]))(?:[ .-]?\(0\))?|\(?0|", value).end()  # country and leading 0 stay
        return value[:start] + draw.like(value[start:])
    if kind == "card":
        new = draw.like(value)
        valid = check_digit_fits("".join(filter(str.isdigit, value)))
        ends = [new[:-1] + d for d in "0123456789"]
        ends = [x for x in ends if check_digit_fits("".join(filter(str.isdigit, x))) == valid]
        return ends[draw.below(len(ends))]
    parts = SYLLABLES["cyrillic" if regex.search(r"\p{Cyrillic}", value) else "latin"]
    return "".join(parts[draw.below(len(parts))] for _ in range(4 + attempt // 5))


@functools.lru_cache(maxsize=8)
def other_first_names(key: bytes) -> dict[str, str]:
    """Another first name of the same script and gender for each; no two get the same."""
    new = {}
    for names in FIRST_NAMES.values():
        dealt = sorted(names, key=lambda x: hashlib.blake2b(x.encode(), key=key).digest())
        new |= zip(dealt, dealt[1:] + dealt[:1])
    return new


def first_name(word: str) -> str | None:
    """The listed first name that ``word`` is, in whatever case."""
    return word if word in GENDER else name if word.isupper() and (name := word.capitalize()) in GENDER else None


def goes_on(text: str, at: int) -> bool:
    """Whether another part of a name follows."""
    m = NEXT_NAME.match(text, at)
    return bool(m) and text[at] != "." and (m[1].lower() in PARTICLES or m[1][0].isupper() and m[1].lower() not in NO_SURNAMES)


def full_name(text: str, at: int, first: bool, most: int) -> list[tuple[int, int, str]]:
    """The parts of a name from ``at`` on, after a first name or not; ``most`` surnames at most."""
    found, surnames, particle = [], 0, False
    while surnames < most and (m := NEXT_NAME.match(text, at)):
        word, start = m[1], m.start(1)
        low = word.lower()
        if text[at] == "." and (first or found):
            break  # the sentence ends
        if word.endswith("."):
            if surnames:
                break
            found.append((start, m.end(), "initial"))
        elif low in PARTICLES or particle and low in INNER_PARTICLES or surnames and low == "y":
            particle = True
        elif word in TITLES and not found:
            pass
        elif word[0].islower() or low in NO_SURNAMES:
            break
        else:
            middle = not surnames and not particle and first_name(word.split("-")[0]) and goes_on(text, m.end())
            found += [(*x.span(), "first name" if middle and first_name(x[0]) else "name")
                      for x in NAME_WORD.finditer(text, start, m.end())]
            surnames += not middle
            particle = False
        at = m.end()
    return found if surnames else []


def persons(text: str) -> list[tuple[int, int, str]]:
    """The parts of names of persons in ``text``, also where only a part of a name found elsewhere in it stands."""
    found, end = [], 0
    for m in BEFORE_NAME.finditer(text):
        if m.start() < end:
            continue
        if given := first_name(m[0]):
            start, firsts = m.end(), [(*m.span(), "first name")]
            while text[start:start + 1] == "-" and (more := NAME_WORD.match(text, start + 1)):  # Jean-Pierre
                firsts.append((*more.span(), "first name" if first_name(more[0]) else "name"))
                start = more.end()
            name = full_name(text, start, True, 2 if given in TWO_SURNAMES else 1)
            name = name and firsts + name
        elif m[0] in TITLES:
            name = full_name(text, m.end(), False, 2)
        else:
            continue
        if name:
            found += name
            end = name[-1][1]
    for m in INTRODUCTION.finditer(text):
        found += full_name(text, m.end(), False, 2)
    if not found:
        return []
    kinds = {text[a:b].lower(): kind for a, b, kind in sorted(found, key=lambda x: x[2], reverse=True) if kind != "initial" and b - a > 1}
    for m in NAME_WORD.finditer(text):
        word = m[0].lower()
        if word not in kinds and word[-1] in "sауы":  # Schmidts Haus
            word = word[:-1]
        if word in kinds:
            found.append((m.start(), m.start() + len(word), kinds[word]))
    return found


def kind_of(match: regex.Match) -> str:
    return next(kind for kind in NUMBERED if match[kind] is not None)


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Where personal data stands in ``text``: start, end and kind, in order and without overlaps.

    Only lines with a digit or an ``@`` are searched for numbers and addresses.
    """
    found, at = [], 0
    if HINT.search(text):
        for line in text.splitlines(keepends=True):
            if HINT.search(line):
                found += [(at + m.start(), at + m.end(), kind_of(m)) for m in NUMBER_OR_ADDRESS.finditer(line)]
            at += len(line)
    if names := persons(text):
        apart, end = [], 0
        for x in sorted([*found, *names], key=lambda x: (x[0], -x[1])):
            if x[0] >= end:
                apart.append(x)
                end = x[1]
        found = apart
    return found


def value_of(kind: str, text: str) -> str:
    """What the replacement of ``text`` depends on: names are the same in any case."""
    return text.lower() if kind == "name" else text


def in_case_of(old: str, new: str) -> str:
    return new.upper() if old.isupper() and len(old) > 1 else new[:1].upper() + new[1:]


def find_entities(docs: DataFrame) -> DataFrame:
    """The distinct personal data of each row of ``docs`` (doc_id, text): doc_id, kind, value.

    Listed first names and initials are not among them: their replacements follow from the key alone.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [(doc_id, *x) for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part, "text"))
                    for x in {(kind, value_of(kind, text[a:b])) for a, b, kind in personal_data(text)
                              if kind not in ("first name", "initial")}]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                  names=["doc_id", "kind", "value"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, kind string, value string")


def assign_surrogates(entities: DataFrame, key: bytes, most_attempts: int = 100) -> DataFrame:
    """One surrogate per distinct (kind, value): kind, value, surrogate; no two are equal, and none is a value.

    Raises if values are left without one after ``most_attempts``.
    """
    left = values = materialise(entities.select("kind", "value").distinct(), "entities")
    done = None
    for attempt in range(most_attempts):

        def draw(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist())
                new = [surrogate(kind, value, key, attempt) for kind, value in pairs]
                yield pa.record_batch([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "surrogate"])

        drawn = left.select("kind", "value").mapInArrow(draw, "kind string, value string, surrogate string")
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value")) == 1
        drawn = drawn.withColumn("free", first)
        taken = values.select(F.col("value").alias("surrogate"))
        taken = taken.union(done.select("surrogate")) if done else taken
        drawn = drawn.join(taken.distinct().withColumn("taken", F.lit(True)), "surrogate", "left")
        drawn = materialise(drawn.selectExpr("kind", "value", "surrogate", "free AND taken IS NULL AS free"), "surrogates")
        new = drawn.where("free").select("kind", "value", "surrogate")
        done, left = done.union(new) if done else new, drawn.where("NOT free")
        if left.isEmpty():
            return done
    raise ArithmeticError(f"values are left without a surrogate after {most_attempts} attempts")


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with surrogates in place of personal data; all columns and rows are kept.

    With the same ``key`` later runs give the same surrogates, except to values that
    clash; without one, a key is drawn for this run.  Null texts stay null.
    """
    key = key or secrets.token_bytes(32)
    found = materialise(find_entities(docs), "found-entities")
    pairs = found.join(assign_surrogates(found, key), ["kind", "value"])
    names = docs.columns
    of, new_values = (f"{x}{'_' * max(map(len, names))}" for x in ("of", "new"))  # longer than any name there is
    by_doc = pairs.groupBy(F.col("doc_id").alias(of)).agg(
        F.to_json(F.map_from_entries(F.collect_set(F.struct("value", "surrogate")))).alias(new_values))
    joined = docs.join(by_doc, docs["doc_id"].eqNullSafe(by_doc[of]), "left").drop(of)
    at = names.index("text")

    def replaced(text: str, known: dict[str, str]) -> str:
        parts, end = [], 0
        for a, b, kind in personal_data(text):
            old = text[a:b]
            if kind == "first name":
                new = in_case_of(old, other_first_names(key)[first_name(old)])
            elif kind == "initial":
                new = Draws(key, kind, old).like(old)
            else:
                new = known[value_of(kind, old)]
                new = in_case_of(old, new) if kind == "name" else new
            parts += [text[end:a], new]
            end = b
        return "".join([*parts, text[end:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            new = [replaced(text, json.loads(known)) if known else text
                   for text, known in zip(part.column("text").to_pylist(), part.column(part.num_columns - 1).to_pylist())]
            columns = part.columns[:-1]
            columns[at] = pa.array(new, columns[at].type)
            yield pa.record_batch(columns, names=names)

    return joined.mapInArrow(replace, docs.schema)


def surrogate_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
