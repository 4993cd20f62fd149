"""Surrogates for personal data: realistic replacements under a key.

Detected entities are replaced by others of their own kind and format: digits by digits,
vowels by vowels of the same script, given names by given names of the same gender, card
numbers keep whether they pass their check digit and addresses whether they are public.
Each replacement is a keyed permutation of all values that share the format.  So one
entity has the same surrogate wherever it occurs, two entities never share one, no table
of surrogates is kept, and without the key none leads back.  A candidate that falls
outside its group (a private address for a public one, say, or a letter string that is a
known given name) is permuted again until it fits, which keeps the mapping one to one.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with
from roastery.llm.word_arrays import text_slices

# Given names by script and gender.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "William", "David", "Thomas", "Daniel", "Paul", "Mark", "Peter", "Hans", "Carlos", "Pierre", "Juan", "Karl",
     "Kevin", "Brian", "Steven", "Andrew", "Joshua", "Richard", "Joseph", "Charles", "Matthew", "Anthony", "Stefan", "Jürgen", "Klaus", "Wolfgang", "Luis", "José",
     "Miguel", "Antonio", "Javier", "Jean", "Michel", "François", "Louis", "Nicolas"),
    ("Mary", "Anna", "Linda", "Susan", "Sarah", "Karen", "Nancy", "Laura", "Emma", "Julia", "Maria", "Sofia", "Claire", "Marie", "Elena", "Petra",
     "Patricia", "Jennifer", "Elizabeth", "Barbara", "Jessica", "Lisa", "Emily", "Ashley", "Sabine", "Ursula", "Monika", "Katharina", "Carmen", "Lucía", "Isabel", "Ana",
     "Pilar", "Teresa", "Nathalie", "Isabelle", "Sophie", "Camille", "Chloé", "Hélène"),
    ("Иван", "Пётр", "Алексей", "Дмитрий", "Сергей", "Андрей", "Михаил", "Николай"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"),
)
# Letters that stand in for one another: vowels and consonants of each script.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "ßçñýÿœæøšžč",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
DIGITS, HEX, LOWER = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
# Phrases that a name follows.
INTRODUCTIONS = (
    "my name is", "i am", "i'm", "this is", "signed", "name", "ich heiße", "mein name ist", "ich bin", "je m'appelle", "je suis",
    "me llamo", "mi nombre es", "soy", "меня зовут",
)
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Господин|Госпожа"

# Countries by the length of their bank accounts.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC",
}
_PRINTED = "|".join(
    rf"(?:{countries})\d{{2}}(?: [A-Z0-9]{{4}}){{{size // 4 - 1}}}" + (f" [A-Z0-9]{{{size % 4}}}" if size % 4 else "") for size, countries in ACCOUNT_LENGTHS.items()
)
# Of other lengths, only groups with a digit belong to the account.
_GROUP = " (?=[A-Z]*[0-9])[A-Z0-9]"

_NUMBERS = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"
    r"|(?P<cloud_key>\bAKIA[0-9A-Z]{16}\b)"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    rf"|(?P<account>\b(?:{_PRINTED}|[A-Z]{{2}}\d{{2}}(?:[A-Z0-9]{{11,30}}|(?:{_GROUP}{{4}}){{3,7}}(?:{_GROUP}{{1,3}})?))\b)"
    r"|(?P<card>(?<![\w+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w))"
    r"|(?P<social>\b\d{3}-\d{2}-\d{4}\b)"
)
_MARKS = re.compile(r"[\d@]+")
_MARKS_AND_KEYS = re.compile(r"[\d@]+|AKIA")
_LETTER_GROUPS = re.compile(r"(?: [A-Z]{1,4}\b\S*)+")
_SPACE = re.compile(r"\s")
_SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "api_key", "api-key", "apikey")
_WORDS = re.compile(
    rf"(?i:\b(?:{'|'.join(_SECRET_WORDS)})\b[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?)(?P<secret>[^\s\"',;]{{6,}})"
    rf"|\b(?:{TITLES})\b\.? (?P<name>[^\W\d_a-z][^\W\d_]+(?:[ -][^\W\d_a-zà-ÿ][^\W\d_]+)?)"
)
# Without a title, a name is a known given name before a surname, or capitalised words after an introduction.
_SURNAME = r"(?:[ -][A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+){1,2}"
_INTRODUCED = re.compile(rf":?,? (?P<name>[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+{_SURNAME})")
_KNOWN = frozenset(name for names in GIVEN_NAMES for name in names)
_TITLED = tuple(t + end for t in re.sub(r"(\w)\?", "", TITLES).split("|") + ["Herrn", "Señora", "Sra"] for end in ". ")


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring words that hold a digit, an at sign or the start of a cloud key, with the short upper-case words after them.

    No entity reaches beyond one: bank accounts start with a digit in their first word,
    and their other groups may be letters only.
    """
    start = stop = None
    for mark in (_MARKS_AND_KEYS if "AKIA" in text else _MARKS).finditer(text):
        if stop is not None and mark.start() < stop:
            continue
        low = mark.start()
        while low > (stop or 0) and not text[low - 1].isspace():
            low -= 1
        space = _SPACE.search(text, mark.end())
        if stop is None or low > stop + 1:
            if stop is not None:
                yield start, stop
            start = low
        stop = space.start() if space else len(text)
        groups = _LETTER_GROUPS.match(text, stop)
        stop = groups.end() if groups else stop
    if stop is not None:
        yield start, stop


def _untitled(text: str, low: str) -> set[str]:
    """Names that no title precedes; ``low`` is the text in lower case, place for place."""
    found = set()
    for given in _KNOWN.intersection(text.split()):
        found.update(re.findall(rf"\b{given}{_SURNAME}", text))
    for phrase in INTRODUCTIONS:
        at = low.find(phrase)
        while at >= 0:
            match = _INTRODUCED.match(text, at + len(phrase))
            if match and not (at and low[at - 1].isalnum()):
                found.add(match["name"])
            at = low.find(phrase, at + 1)
    return found


def _mentions(names: set[str]) -> re.Pattern | None:
    """Whole-word mentions of these names or their surnames, longest first."""
    words = [name.split(" ") for name in names]
    known = names | {" ".join(w[i:]) for w in words for i in range(1, len(w))} | {word for w in words for word in w[1:]}
    return re.compile(rf"\b(?P<name>{'|'.join(map(re.escape, sorted(known, key=lambda n: (-len(n), n))))})\b") if known else None


def luhn(digits: str) -> bool:
    """Whether a card number passes its check digit."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def address_range(address: str) -> str:
    a, b = map(int, address.split(".")[:2])
    if a in (0, 127) or a >= 224 or (a, b) == (169, 254):
        return "special"
    return "private" if a == 10 or (a, b) == (192, 168) or (a == 172 and 16 <= b < 32) else "public"


class Surrogates:
    """Replacements under one secret key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _shuffled(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """A keyed permutation of the numbers below ``size``, or its inverse: an eight-round Feistel network, repeated until in range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = (value & mask, value >> half) if back else (value >> half, value & mask)
            for turn in reversed(range(8)) if back else range(8):
                message = f"{tweak}|{size}|{turn}|{right}".encode()
                digest = hashlib.blake2b(message, key=self.key, digest_size=min(64, half // 8 + 9)).digest()
                left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
            value = right << half | left if back else left << half | right
            if value < size:
                return value

    def _permute(self, value: int, size: int, tweak: str) -> int:
        """The number after ``value`` on a keyed round through all numbers below ``size``, so none leads to itself."""
        return self._shuffled((self._shuffled(value, size, tweak, back=True) + 1) % size, size, tweak)

    def _exchange(self, symbols: list[str], alphabets: list[str], kind: str, fits: Callable[[list[str]], bool] = lambda _: True) -> list[str]:
        """Other symbols from the same alphabets, permuted as one number until they fit."""
        size = value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            size = (size or 1) * len(alphabet)
            value = value * len(alphabet) + alphabet.index(symbol)
        tweak = f"{kind}|{hashlib.blake2b('|'.join(alphabets).encode(), digest_size=8).hexdigest()}"
        while symbols:
            value, rest, symbols = self._permute(value, size, tweak), 0, []
            rest = value
            for alphabet in reversed(alphabets):
                rest, at = divmod(rest, len(alphabet))
                symbols.append(alphabet[at])
            symbols.reverse()
            if fits(symbols):
                break
        return symbols

    def _text(self, text: str, kind: str, alphabet_of: Callable[[str], str | None], fits: Callable[[str], bool] = lambda _: True) -> str:
        """Exchange the characters that have an alphabet; the others and upper case stay in place."""
        small = [c.lower() if len(c.lower()) == 1 else c for c in text]
        at = [i for i, c in enumerate(small) if alphabet_of(c)]

        def placed(symbols: list[str]) -> str:
            out = list(text)
            for i, c in zip(at, symbols, strict=True):
                upper = c.upper()
                out[i] = upper if text[i] != small[i] and len(upper) == 1 else c
            return "".join(out)

        return placed(self._exchange([small[i] for i in at], [alphabet_of(small[i]) for i in at], kind, lambda s: fits(placed(s))))

    @staticmethod
    def _alike(c: str) -> str | None:
        return DIGITS if c in DIGITS else next((group for group in LETTERS if c in group), None)

    def _name(self, word: str) -> str:
        for number, names in enumerate(GIVEN_NAMES):
            if word in names:
                return names[self._permute(names.index(word), len(names), f"given{number}")]
        return self._text(word, "name", self._alike, lambda s: all(s not in names for names in GIVEN_NAMES))

    def replace(self, kind: str, entity: str) -> str:
        """The surrogate of one entity."""
        number = lambda c: DIGITS if c in DIGITS else None
        if kind == "name":
            return re.sub(r"[^\W\d_]+", lambda m: self._name(m.group()), entity)
        if kind == "email":
            stem, dot, ending = entity.rpartition(".")
            return self._text(stem, f"email.{ending.lower()}", self._alike) + dot + ending
        if kind == "address":
            octets = [str(i) for i in range(256)]
            own = [str(int(o)) for o in entity.split(".")]
            value = int.from_bytes(bytes(map(int, own)))
            while True:
                value = self._permute(value, 1 << 32, kind)
                found = ".".join(octets[b] for b in value.to_bytes(4))
                if address_range(found) == address_range(entity):
                    return found
        if kind == "card":
            valid, digits = luhn(re.sub(r"\D", "", entity)), lambda s: re.sub(r"\D", "", s)
            return entity[0] + self._text(entity[1:], f"card{entity[0]}", number, lambda s: luhn(entity[0] + digits(s)) == valid)
        if kind == "phone":  # the country code stays
            code = re.match(r"\+\d{1,3}[ .(-]|\+1(?=\d{10}$)|", entity).group()
            return code + self._text(entity[len(code) :], "phone", number)
        if kind == "secret" and all(c in HEX for c in entity):
            return self._text(entity, kind, lambda c: HEX)
        lead = {"cloud_key": 4, "account": 2}.get(kind, 0)
        return entity[:lead] + self._text(entity[lead:], kind, lambda c: DIGITS if c in DIGITS else LOWER if c in LOWER else None)

    def text(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and (kind, keyed digest of the entity, surrogate) of each in turn."""
        found: list[tuple[str, str, str]] = []

        def swap(match: re.Match) -> str:
            kind = match.lastgroup
            entity = match[kind]
            other = self.replace(kind, entity)
            found.append((kind, hashlib.blake2b(entity.lower().encode(), key=self.key, digest_size=12).hexdigest(), other))
            start, stop = match.start(kind) - match.start(), match.end(kind) - match.start()
            return match[0][:start] + other + match[0][stop:]

        def numbers(section: str) -> str:
            parts, at = [], 0
            for start, stop in _regions(section):
                for match in _NUMBERS.finditer(section[start:stop]):
                    parts += [again(section[at : start + match.start()]), swap(match)]
                    at = start + match.end()
            return "".join(parts) + again(section[at:])

        # Secrets and names first: a number inside a secret is no number of its own.
        low = text.lower()
        if len(low) != len(text):
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        worded = any(w in low for w in _SECRET_WORDS) or any(t in text for t in _TITLED)
        matches = list(_WORDS.finditer(text)) if worded else []
        # Who is named once is replaced wherever the name or surname stands.
        mentions = _mentions({m["name"] for m in matches if m["name"]} | _untitled(text, low))
        again = lambda part: mentions.sub(swap, part) if mentions else part
        parts, at = [], 0
        for match in matches:
            parts += [numbers(text[at : match.start()]), swap(match)]
            at = match.end()
        return "".join(parts) + numbers(text[at:]), found


def with_surrogates(documents: DataFrame, key: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, text with surrogates and the entities found, for every document.

    ``entities`` holds each entity's kind, keyed digest and surrogate in reading order of
    the text's sections.  Null texts stay null; equal texts get equal surrogates; rows are independent.
    Names are found after a title or an introduction ("my name is"), or by a known given
    name before a surname; other names stay, so review texts that rely on them.
    """
    chosen = documents.select(*keep, F.col("text").alias("_text"))
    schema = schema_with(chosen.drop("_text"), "text string, entities array<struct<kind: string, entity: string, surrogate: string>>")
    kinds = pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "entity", "surrogate")]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = [(None, []) if t is None else surrogates.text(t) for t in part.column("_text").to_pylist()]
                entities = [[dict(zip(("kind", "entity", "surrogate"), e, strict=True)) for e in x[1]] for x in found]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array(entities, kinds)], names=schema.names)

    return chosen.mapInArrow(replace, schema)


def session_key(spark: SparkSession) -> bytes:
    """The secret key that the session sets as ``spark.roastery.surrogateKey``, or a new random one.

    Set a key of your own to get the same surrogates in later runs; whoever knows it can
    lead surrogates back.
    """
    given = spark.conf.get("spark.roastery.surrogateKey", None)
    return given.encode() if given else secrets.token_bytes(32)


def clashes(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity, over all documents; there should be none."""
    found = replaced.select(F.explode("entities").alias("e")).select("e.kind", "e.entity", F.lower("e.surrogate").alias("surrogate")).distinct()
    return found.groupBy("kind", "surrogate").count().where("count > 1")
