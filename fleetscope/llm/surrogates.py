"""Personal data replaced by keyed surrogates of the same kind and format.

A surrogate is a keyed permutation of the values that have the entity's format, so the same
entity always gets the same surrogate, and two entities never share one.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, whole_text

ROUNDS = 6

#: Session setting that holds the key. Surrogates of different keys can't be matched to each other.
KEY_SETTING = "fleetscope.surrogates.key"

# Titles before a name, by the gender they tell, if any.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа"],
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н"],
    "": ["Dr", "Prof", "Doctor", "Professor"],
}

# Offices that follow a title in place of a name.
OFFICES = "President Speaker Chairman Chairwoman Chair Minister Chancellor Secretary Justice Judge Ambassador Mayor Director".split()

# Given names by gender and script. Each is replaced by another of its own list.
GIVEN_NAMES = [
    "Anna Maria Laura Sophie Emma Julia Clara Elena Marta Alice Nora Ingrid Camille Lucia Helen Ruth".split(),
    "John Peter Paul Lukas David Martin Thomas Carlos Hugo Simon Louis Karl Diego Robert James Felix".split(),
    "Анна Мария Ольга Елена Ирина Наталья Татьяна Светлана".split(),
    "Иван Пётр Сергей Андрей Михаил Алексей Дмитрий Николай".split(),
]

# Letters that stand in for each other, lower case; names keep vowels and consonants apart.
LETTERS = ["abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
SOUNDS = [
    *("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñ", "ąęėįųūőűăāēī", "ćčďđğłľńňřśšşťţźżž", "ıß"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "ΐΰ", "βγδζθκλμνξπρστφχψ", "ς"),
    *("ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת"),
    "王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗梁宋郑谢韩唐冯于董萧程曹袁邓许傅沈曾彭吕",
    "伟芳娜秀英敏静丽强磊军洋勇艳杰娟涛明超兰霞平刚桂文华建国玉红春梅海燕志鹏婷雪",
]
DIGITS, HEX = "0123456789", "0123456789abcdef"

# A name begins with a capital, or with a letter of a script that has none; there, one letter can be a name.
# Vowel signs and accents that are characters of their own belong to the name.
CHARACTERS = [chr(i) for i in range(sys.maxunicode + 1)]
SMALL = "".join(c for c in CHARACTERS if c.islower() and c.title() != c)
CAPITAL = "".join(filter(str.isupper, CHARACTERS))
MARKS = "".join(c for c in CHARACTERS if unicodedata.category(c) in ("Mn", "Mc"))
PART = rf"[^\W\d_][\w{MARKS}'-]*"
NAME = rf"(?![{SMALL}])(?!(?:{'|'.join(OFFICES)})\b)(?:[^\W\d_][\w{MARKS}'-]+|(?![{CAPITAL}])[^\W\d_])"
CALLED = "|".join([*(t for ts in TITLES.values() for t in ts), *(n for names in GIVEN_NAMES for n in names)])
INITIALS = "".join(sorted({name[0] for name in CALLED.split("|")}))
PERSON = rf"(?P<title>{'|'.join(t for ts in TITLES.values() for t in ts)})\b\.?\s(?P<person>{NAME}(?:\s{NAME})?)"
# Most entities begin either at one of a few letters and signs, or at the start of a word with a digit or capital. Each group
# asks for that once, so that other places cost two short looks and not one for every kind.
FOUND = re.compile(
    r"""(?<![\w.+-])(?P<email>[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)+)"""
    # Key words may end a longer name, as in DB_PASSWORD or accessToken, and may stand in quotes.
    r"""|(?=[abgpstABPST:-])(?:(?i:password|passwd|pwd|(?:secret|token|api)(?:[_-]?access)?[_-]?key|secret|token)"""
    r"""(?:\\?["'])?\s{0,3}[=:]\s{0,3}(?:\\?["'])?"""
    # Code that gets a secret from elsewhere, and names of types, are none.
    r"""(?![A-Za-z_$][A-Za-z_.$]*\(|(?:string|number|boolean|object|undefined|required|optional)(?:[\s"',;|)\]}]|$))"""
    r"""(?P<secret>[^\s"']{5,}[^\s"'\\])"""
    r"""|gh[oprsu]_(?P<token>[A-Za-z0-9]{20,})\b|[Bb]earer\s(?P<bearer>[\w.~+/-]{16,})"""
    r"""|://(?P<login>[^\s:/@]{1,64}:[^\s/@]{1,128})@"""
    r"""|-----BEGIN\s(?:[A-Z]+\s){0,3}PRIVATE\sKEY-----(?P<private_key>[^-]{16,}))"""
    rf"""|(?<!\w)(?=[\d+(A-Z{INITIALS}]|[a-f][0-9A-Fa-f]{{0,3}}:)(?:AKIA(?P<access_key>[0-9A-Z]{{16}})\b"""
    r"""|(?=[0-9A-Fa-f]{1,4}:)(?<![:.])(?P<ipv6>(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])"""
    r"""|(?=\d{3}-)(?<!-)(?P<social>\d{3}-\d{2}-\d{4})(?![\w-])"""
    r"""|(?<!\.)(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)"""
    r"""|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w-])"""
    r"""|(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"""
    r"""|(?P<iban>[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: \d{4}){3,7}(?: \d{1,3})?))\b"""
    rf"""|{PERSON}|(?P<named>(?:{'|'.join(n for names in GIVEN_NAMES for n in names)})\s{NAME}))"""
)

# A text without any of these signs has no entity. Arrow looks for them in one pass, many times faster than ``FOUND``,
# which sees more closely. A sign may be looser than its entity, never stricter. Here, \W is all but ASCII letters, digits and _.
DIGIT = f"[{''.join(filter(str.isdecimal, CHARACTERS))}]"
SIGNS = "|".join(
    [
        "@",
        r"(?i:password|passwd|pwd|key|secret|token)\W{0,5}[=:]",
        r"AKIA|gh[oprsu]_|[Bb]earer\W|-----BEGIN\W",
        r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:",
        rf"\+{DIGIT}|{DIGIT}-{DIGIT}{{4}}|{DIGIT}\.{DIGIT}{{1,3}}\.{DIGIT}|{DIGIT}(?:[ -]?{DIGIT}){{12}}",
        rf"[A-Z]{{2}}{DIGIT}{{2}}(?:[A-Z0-9]{{11}}| {DIGIT}{{4}} )",
        rf"(?:{CALLED})\.?\W[A-Z\x{{80}}-\x{{10FFFF}}]",
    ]
)


def mixed(values: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """A keyed permutation of the lists whose i-th value is below ``sizes[i]``, or its inverse: a Feistel network over even and odd places."""
    values = list(values)
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        moved = range(step % 2, len(values), 2)
        others = values[1 - step % 2 :: 2]
        stream = hashlib.shake_256(repr((key, kind, step, sizes, others)).encode()).digest(4 * len(values))
        for i in moved:
            by = int.from_bytes(stream[4 * i : 4 * i + 4])
            values[i] = (values[i] + (-by if back else by)) % sizes[i]
    return values


@lru_cache(maxsize=10_000)
def stride(count: int, key: bytes, kind: str) -> int:
    """A keyed number below ``count`` whose multiples reach every other number modulo ``count``."""
    by = 1 + int.from_bytes(hashlib.sha256(repr((key, kind, count)).encode()).digest()) % (count - 1)
    while math.gcd(by, count) != 1:
        by = by % (count - 1) + 1
    return by


def permuted(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of such lists that leaves none as it is.

    The mixed list, read as a number, moves on by a fixed stride and is mixed back. Sixteen
    places are enough for that, however long the list.
    """
    values = mixed(values, sizes, key, kind)
    places = [i for i, size in enumerate(sizes) if size > 1][:16]
    if places:
        carry = stride(math.prod(sizes[i] for i in places), key, kind)
        for i in places:
            carry, values[i] = divmod(values[i] + carry, sizes[i])
    return mixed(values, sizes, key, kind, back=True)


def small(character: str) -> str:
    """The small letter of a capital, if each is the other's only form; else the character itself."""
    lower = character.lower()
    return lower if len(lower) == 1 and lower.upper() == character else character


@lru_cache(maxsize=100_000)
def alphabet_of(character: str, alphabets: tuple[str, ...]) -> str:
    """The characters that can stand in for a small letter or digit.

    Those outside ``alphabets`` are replaced within their block of 256 code points, by others of the same script and kind.
    """

    def sort(c: str) -> tuple:
        return unicodedata.name(c, "").split(" ")[0], unicodedata.category(c), small(c.upper()) == c if len(c.upper()) == 1 else False

    listed = next((a for a in alphabets if character in a), None)
    if listed or not character.isalnum():
        return listed or ""
    block = ord(character) & ~0xFF
    return "".join(c for c in map(chr, range(block, block + 256)) if sort(c) == sort(character) and not any(c in a for a in alphabets))


def in_format(text: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """Permute the letters and digits of ``text`` within their alphabets. Upper case stays upper case; other signs stay."""
    forms = [small(character) for character in text]
    own = [alphabet_of(form, tuple(alphabets)) for form in forms]
    places = [i for i, alphabet in enumerate(own) if alphabet]
    values = permuted([own[i].index(forms[i]) for i in places], [len(own[i]) for i in places], key, kind)
    out = list(text)
    for i, value in zip(places, values, strict=True):
        new = own[i][value]
        out[i] = new.upper() if text[i] != forms[i] else new
    return "".join(out)


def until(fits: Callable[[str], bool], text: str, step: Callable[[str], str]) -> str:
    """Permute again until the result fits. As ``text`` fits itself, this is a permutation of what fits."""
    text = step(text)
    while not fits(text):
        text = step(text)
    return text


def checksum(number: str) -> int:
    """What the check digit of a card number is off by."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def iban(text: str, key: bytes) -> str:
    """Another account of the same country. Check digits stay as right, or as wrong, as they were."""

    def right(account: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in account + text[:2] + "00")) % 97

    old = text[4:].replace(" ", "")
    new = in_format(old, [DIGITS, *LETTERS], key, "iban" + text[:2])
    signs = iter(f"{(right(new) + int(text[2:4]) - right(old)) % 100:02}{new}")
    return text[:2] + "".join(c if c == " " else next(signs) for c in text[2:])


def name(part: str, key: bytes) -> str:
    """Another name: of the same list if it is listed, else of the same sounds and not a listed one."""
    for names in GIVEN_NAMES:
        if part in names:
            shift = 1 + int.from_bytes(hashlib.sha256(key + names[0].encode()).digest()[:4]) % (len(names) - 1)
            return names[(names.index(part) + shift) % len(names)]
    return until(lambda new: not any(new in names for names in GIVEN_NAMES), part, lambda x: in_format(x, SOUNDS, key, "name"))


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in text.split(".")], [256] * 4, key, kind)))
    if kind == "card":
        return until(lambda new: checksum(new) == checksum(text), text, lambda x: in_format(x, [DIGITS], key, kind))
    if kind == "phone":
        country, rest = re.fullmatch(r"(\+\d{1,3}(?=\D)|)(.*)", text, re.S).groups()
        return country + in_format(rest, [DIGITS], key, kind)
    if kind == "email":
        address, ending = text.rsplit(".", 1)
        return in_format(address, [DIGITS, *LETTERS], key, kind) + "." + ending
    if kind == "iban":
        return iban(text, key)
    if kind == "ipv6":
        return in_format(text, [HEX], key, kind)
    if kind == "person":
        return re.sub(PART, lambda m: name(m[0], key), text)
    if re.fullmatch("[0-9a-f]{12,}", text):
        return in_format(text, [HEX], key, kind)
    if re.fullmatch("[0-9A-F]{12,}", text):
        return in_format(text.lower(), [HEX], key, kind).upper()
    return in_format(text, [DIGITS, *LETTERS], key, kind)


def replaced(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """``text`` with its entities replaced, and how many there were of each kind.

    A name that a title gives away is replaced wherever the text repeats it.
    """
    kinds: Counter[str] = Counter()
    people: set[str] = set()

    def change(found: re.Match) -> str:
        kind = found.lastgroup
        kinds["person" if kind == "named" else kind] += 1
        begin = found.start(kind) - found.start()
        if kind in ("person", "named"):
            people.update(re.findall(PART, found[kind]))
            return found[0]
        return found[0][:begin] + surrogate(kind, found[kind], key) + found[0][begin + len(found[kind]) :]

    text = FOUND.sub(change, text)
    if people:
        again = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})(?![\w{MARKS}])")
        text = again.sub(lambda m: surrogate("person", m[0], key), text)
    return text, dict(kinds)


def with_signs(texts: pd.Series) -> list[bool]:
    """Which texts may have an entity."""
    return pc.match_substring_regex(pa.array(texts, pa.string()), SIGNS).to_pylist()


def replacing(key: bytes):
    """A function from a text column to a struct of the text with surrogates (``text``) and the counts (``entities``)."""

    @F.pandas_udf("text string, entities map<string, int>")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [replaced(text, key) if signs else (text, {}) for text, signs in zip(texts, with_signs(texts), strict=True)]
            yield pd.DataFrame(rows, columns=["text", "entities"])

    return lambda column: change(whole_text(column))


def session_key(spark: SparkSession) -> bytes:
    """The key that the session sets. Where there is none, one is drawn at random and kept for the session, known to nobody."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key.encode()


def with_surrogates(docs: DataFrame, text_column: str = "text", length_column: str | None = None) -> DataFrame:
    """``docs`` with surrogates in the text column; null texts stay null, and the other columns as they are.

    A ``length_column``, where given, gets the new text's number of characters.
    """
    change = replacing(session_key(docs.sparkSession))
    text = F.when(F.col(text_column).isNotNull(), change(text_column)["text"])
    out = docs.withColumn(text_column, text)
    return out.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType)) if length_column else out


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and how many entities of each kind they had.

    Null and empty texts come out empty, with no entities.
    """
    changed = replacing(session_key(spark))("text").alias("changed")
    return table(spark, folder, "documents").select("doc_id", changed).select("doc_id", "changed.*")
