"""Replacing personal data by surrogates of the same type.

Detected entities keep their length, format, script and letter case; names keep
their form of address and gender.  Replacement is a keyed permutation of all
values of a format (a Feistel network over its digits and letters): equal values
get equal surrogates everywhere, which keeps coreference, and different values
get different ones, without a table of everything that was seen.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Variants of the key that are tried for surrogates without collisions.
KEYS_TRIED = 4
# Alphabets that letters are replaced within, so that a surrogate keeps its script and can be pronounced.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäöü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
# Common given names by gender and script; a listed name is replaced by another of its list.
GIVEN_NAMES = (
    "Alice Anna Carmen Charlotte Claire Clara Elena Emily Emma Eva Grace Hannah Isabel Julia Laura Lucia Maria Marie "
    "Martha Mary Nina Olivia Sarah Sofia Sophie",
    "Adam Alexander Antonio Carlos Charles Daniel David Felix Hans Henry Jack James John Jorge Juan Louis Lukas Michael "
    "Oliver Paul Peter Pierre Robert Thomas William",
    "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Софья Татьяна",
    "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей",
)
ADDRESSED = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mademoiselle Mme Señor Señora Señorita Sr Sra Don Doña "
    "господин госпожа"
).split()

# A word that names a secret, then = or : in any spelling, and the secret with or without quotes.
_SECRET = (
    r"(?:[Tt][Oo][Kk][Ee][Nn]|[Kk][Ee][Yy]|[Ss][Ee][Cc][Rr][Ee][Tt])\\?[\"']?\s*[:=]+>?\s*\\?[\"']?"
    r"(?P<secret>[\w.+/~=-]{16,}+(?!@[\w-]+\.))"
)
_HEX = "[0-9A-Fa-f]{1,4}"
_IP6 = (
    rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{6}}\d{{1,3}}(?:\.\d{{1,3}}){{3}}"
    rf"|(?=[:]*[0-9A-Fa-f])(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:(?:{_HEX}:){{0,5}}\d{{1,3}}(?:\.\d{{1,3}}){{3}}|{_HEX}(?::{_HEX}){{0,6}})?)"
    r"(?![\w:]|\.\d)"
)
# National numbers begin with a 0: pairs with one separator, an area code and one or two groups, or digits only.
_NATIONAL = (
    r"(?<![\w.+/-])0[1-9](?:(?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}|\d{1,3}(?:[ /-]\d{5,8}|[ .-]\d{3,4}[ .-]\d{3,4}"
    r"|(?: \d\d){3,4})|\d{8,9})(?![\w-])"
)
_NUMBERS = (
    rf"(?=[\dA-Fa-f:])(?P<ip6>{_IP6})"
    r"|(?=[\d+(])(?:"
    r"(?P<ip>(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d))"
    # Before phones, since a card may begin like a national number.
    r"|(?P<card>(?<![\w.-])\d{4}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{4,5})(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w+])(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(0\) ?)?\d{1,4}(?:[ ./-]?\d{2,4}){2,5}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    rf"|{_NATIONAL})"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])))"
)
_IBAN = r"(?P<iban>[A-Z]{2}(?<!\w..)\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
_EMAIL = r"(?P<email>(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"
WITHOUT_EMAIL = re.compile("|".join((_SECRET, _NUMBERS, _IBAN)))
ENTITY = re.compile("|".join((_SECRET, _EMAIL, _NUMBERS, _IBAN)))
# Small words inside a name, which stay; and capitalised words that end one, as in headings.
PARTICLES = "de del der den da das do dos di du la las los van von zu zum zur ter ten bin ibn al el".split()
NO_NAMES = (
    "The A An And Or But Of In On At To For From With By As Is Was Are Has Had Will He She It They We You I Who When "
    "Der Die Das Und Le La Les Et El Los Las Y"
).split()
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џά-ώ]"
_WORD = rf"(?:{_CAPITAL}\.(?= )|{_CAPITAL}[^\W_]*(?:['’-](?!s\b)[^\W_]+)*)"
_SMALL = rf"(?:(?:{'|'.join(PARTICLES)}) )*"
_NEXT = rf"(?: {_SMALL}(?!(?:{'|'.join(NO_NAMES + ADDRESSED)})\b(?!\. {_CAPITAL}[^\W_])){_WORD})"
# Both begin with plain letters, which lets the search skip from one to the next; what stands before is checked after.
ADDRESSED_NAME = re.compile(rf"(?:{'|'.join(ADDRESSED)})\.? (?:(?:{'|'.join(ADDRESSED)})\.? )*({_SMALL}{_WORD}{_NEXT}*)")
LISTED_NAME = re.compile(rf"((?:{'|'.join(' '.join(GIVEN_NAMES).split())})(?:-{_WORD})?{_NEXT}+)")
# Verbs that persons do, after or before a name, and words that a name follows in letters.
DEEDS = (
    "said says asked told wrote writes met meets called calls replied answered added explained thanked joined visited emailed "
    "phoned lives works agreed signed married"
).split()
BEFORE_NAMES = (*DEEDS, *"Dear Hello Hi Regards, Sincerely, Yours, Signed, named".split())
# What a capitalised pair with a given name ends in when it names a place or thing: Paul Street, Grace Period.
THINGS = (
    "Airport Avenue Award Bay Beach Boulevard Bridge Church City College County Court Creek Day Drive Foundation Garden Gardens "
    "Hall Hill Hospital House Island Lake Lane Library Museum Park Period Place Prize River Road School Square Station Street "
    "Theatre Tower University Valley Village Way"
).split()
_PAIR = rf"(?!(?:{'|'.join(NO_NAMES + ADDRESSED)})\b){_WORD}{_NEXT}+"
# Names beside what persons do; more may follow after "and".
DOING_NAME = re.compile(rf"\b({_PAIR})(?= (?:{'|'.join(DEEDS)})\b)")
DONE_NAME = re.compile(rf"\b(?:{'|'.join(BEFORE_NAMES)})\s+({_PAIR}(?:(?:, | and ){_PAIR})*)")
DEED = re.compile(rf"\b(?:{'|'.join(BEFORE_NAMES)})(?!\w)")
# One of these is in every entity but names and e-mail addresses.
TELLING = re.compile("[0-9:=]")


class Surrogates:
    """Keyed replacement of single values."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.place = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
        # The last letter often tells the gender: a, o, я stay, and no other letter becomes one of them.
        self.ending = self.place | {
            c: (a, i) for a in ("a", "o", "eiu", "а", "я", "еиоуыэю") for i, c in enumerate(a)
        }
        self.hex = {c: (a, i) for a in ("0123456789", "abcdef") for i, c in enumerate(a)}
        self.given = {n: names for text in GIVEN_NAMES for names in [text.split()] for n in names}

    def _number(self, label: str, below: int) -> int:
        digest = hmac.new(self.key, label.encode(), hashlib.sha512).digest()
        return int.from_bytes(digest, "big") % below

    def permute(self, value: int, sizes: list[int], label: str) -> int:
        """A keyed permutation of the numbers below the product of ``sizes`` that leaves none in place.

        An alternating Feistel network puts all values in a secret circle, in
        which each is replaced by the next.
        """
        half = (len(sizes) + 1) // 2
        low, high = 1, 1
        for s in sizes[:half]:
            low *= s
        for s in sizes[half:]:
            high *= s
        a, b = value % low, value // low
        for r in range(0, ROUNDS, 2):
            a = (a + self._number(f"{label}/{r}/{b}", low)) % low
            b = (b + self._number(f"{label}/{r + 1}/{a}", high)) % high
        b, a = divmod((b * low + a + 1) % (low * high), low)
        for r in range(ROUNDS - 2, -1, -2):
            b = (b - self._number(f"{label}/{r + 1}/{a}", high)) % high
            a = (a - self._number(f"{label}/{r}/{b}", low)) % low
        return b * low + a

    def same_format(self, kind: str, text: str, last: dict[str, tuple[str, int]] | None = None) -> str:
        """``text`` with each digit and letter replaced within its alphabet; all else stays.

        ``last`` has other alphabets for the last character.
        """
        found = [self.place.get(c.lower()) for c in text]
        if last and text:
            found[-1] = last.get(text[-1].lower())
        return self._within(kind, text, found)

    def _within(self, kind: str, text: str, found: list[tuple[str, int] | None]) -> str:
        """``text`` with each character replaced within its alphabet in ``found``."""
        places = [(i, *f) for i, f in enumerate(found) if f]
        if not places:
            return text
        form = "".join(f[0][0] if f else c for f, c in zip(found, text))
        sizes, value = [len(a) for _, a, _ in places], 0
        for _, alphabet, at in reversed(places):
            value = value * len(alphabet) + at
        value = self.permute(value, sizes, f"{kind}/{form}")
        out = list(text)
        for i, alphabet, _ in places:
            value, at = divmod(value, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
        return "".join(out)

    def _ip(self, text: str) -> str:
        if ":" in text:
            return self._within("ip", text, [self.hex.get(c.lower()) for c in text])
        value = 0
        for part in text.split("."):
            value = value << 8 | int(part)
        value = self.permute(value, [1 << 8] * 4, "ip")
        return ".".join(str(value >> s & 255) for s in (24, 16, 8, 0))

    def _email(self, text: str) -> str:
        name, domain = text.rsplit("@", 1)
        labels = domain.split(".")
        # One domain stays one domain; its last label, such as a country, is no personal data.
        return self.same_format("mailbox", name) + "@" + ".".join(
            [self.same_format("domain", x) for x in labels[:-1]] + labels[-1:]
        )

    def _name_part(self, part: str) -> str:
        """The surrogate of one word of a name, wherever it stands, so that a later mention of it gets the same."""
        if part in PARTICLES:
            return part
        listed = part.capitalize() if part.isupper() and len(part) > 1 else part
        names = self.given.get(listed)
        if names:
            turn = 1 + self._number(f"given/{names[0]}", len(names) - 1)
            new = names[(names.index(listed) + turn) % len(names)]
            return new if listed == part else new.upper()
        new = self.same_format("name", part, self.ending)
        while new.capitalize() in self.given:
            new = self.same_format("name", new, self.ending)
        return new

    def name(self, text: str) -> str:
        """A given name becomes another of its gender and script; other names are replaced letter by letter."""
        return "".join(x if x in " -" else self._name_part(x) for x in re.split("([ -])", text))

    def _names(self, text: str, found: list[tuple[str, str, str]]) -> str:
        """``text`` with surrogates for all names and for every mention of their parts."""
        parts: set[str] = set()
        context = (DOING_NAME, DONE_NAME) if DEED.search(text) else ()
        for pattern in (ADDRESSED_NAME, LISTED_NAME, *context):
            for m in pattern.finditer(text):
                if m.start() and text[m.start() - 1].isalnum():
                    continue
                for name in re.split(", | and ", m[1]):
                    if pattern is ADDRESSED_NAME or name.split()[-1] not in THINGS:
                        parts.update(re.split("[ -]", name))
        parts = {p for p in parts if p and p not in PARTICLES}
        if not parts:
            return text
        parts |= {p.upper() for p in parts}
        # Initials count only beside another part.
        initials = {p for p in parts if len(p.rstrip(".")) == 1}
        some, full = ("|".join(map(re.escape, sorted(x, key=len, reverse=True))) for x in (parts, parts - initials or parts))
        mention = rf"(?<!\w)(?:(?:{some})[ -]{_SMALL})*(?:{full})(?:[ -]{_SMALL}(?:{some})(?!\w))*(?!\w)"

        def named(m: re.Match) -> str:
            found.append(("name", m[0], self.surrogate("name", m[0])))
            return found[-1][2]

        return re.sub(mention, named, text)

    def surrogate(self, kind: str, text: str) -> str:
        """The replacement of one entity, never the entity itself unless its format has no other value."""
        if kind == "name":
            return self.name(text)
        if kind == "phone" and text[0].isdigit():
            # National numbers stay national, and no other becomes one.
            return self._within(kind, text, [("0" if text[0] == "0" else "123456789", max(int(text[0]) - 1, 0))] + [
                self.place.get(c) for c in text[1:]
            ])
        one = {"ip": self._ip, "ip6": self._ip, "email": self._email}.get(kind, lambda t: self.same_format(kind, t))
        return one(text)

    def replace(self, text: str | None) -> tuple[str | None, list[tuple[str, str, str]]]:
        """(text with surrogates, [(kind, value, surrogate)])."""
        found: list[tuple[str, str, str]] = []
        if not text:
            return text, found

        def entity(m: re.Match) -> str:
            value = m[m.lastgroup]
            found.append((m.lastgroup, value, self.surrogate(m.lastgroup, value)))
            # What leads to a secret stays.
            return m[0][: len(m[0]) - len(value)] + found[-1][2]

        if "@" in text:
            text = ENTITY.sub(entity, text)
        elif TELLING.search(text):
            text = WITHOUT_EMAIL.sub(entity, text)
        return self._names(text, found), found


FOUND = "array<struct<kind:string,value:string,surrogate:string>>"


def replaced(text: Column, key: str) -> Column:
    """(text, n): the text with surrogates, and how many there are."""

    @F.pandas_udf("text string, n int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for texts in batches:
            rows = [surrogates.replace(t) for t in texts]
            yield pd.DataFrame({"text": [t for t, _ in rows], "n": [len(found) for _, found in rows]})

    return replace(text)


def found_entities(text: Column, key: str) -> Column:
    """What would be replaced in a text, without the text."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        surrogates = Surrogates(key)
        for texts in batches:
            yield pd.Series([_as_rows(surrogates.replace(t)[1]) for t in texts], dtype=object)

    return find(text)


def _as_rows(found: list[tuple[str, str, str]]) -> list[dict[str, str]]:
    return [dict(zip(("kind", "value", "surrogate"), f)) for f in found]


def canonical(kind: Column, value: Column) -> Column:
    """One text for all spellings of a value: the parts of an IP address without leading zeros."""
    return F.when(kind == "ip", F.regexp_replace(value, r"\b0+(?=\d)", "")).otherwise(value)


def collisions(docs: DataFrame, key: str) -> DataFrame:
    """(kind, surrogate, first, last): surrogates that would stand for several different values in ``docs``."""
    found = docs.select(F.explode(found_entities(F.col("text"), key)).alias("e")).select("e.*")
    value = canonical(F.col("kind"), F.col("value"))
    return found.groupBy("kind", "surrogate").agg(F.min(value).alias("first"), F.max(value).alias("last")).filter(
        F.col("first") != F.col("last")
    )


def distinct_key(docs: DataFrame, key: str) -> str:
    """``key``, or the first variant of it under which no two values in ``docs`` share a surrogate.

    Fails after ``KEYS_TRIED`` variants: values that share one under each of them always will.
    """
    for variant in range(KEYS_TRIED):
        tried = f"{key}/{variant}" if variant else key
        clash = collisions(docs, tried).first()
        if clash is None:
            return tried
    raise ValueError(f"different values of kind {clash['kind']} get one surrogate under {KEYS_TRIED} keys")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replacements as ``n_replaced``.

    If two different values would get one surrogate, a variant of ``key`` is used.
    All other columns stay (one named n_replaced is replaced).  Null and empty
    texts stay as they are, with 0 replacements.  Equal rows give equal rows.
    Values in different letter cases are different values.
    """
    names = [c for c in docs.columns if c != "n_replaced"]
    new = docs.withColumn("_replaced", replaced(F.col("text"), distinct_key(docs, key)))
    return new.select(
        *[F.col("_replaced.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in names],
        F.col("_replaced.n").alias("n_replaced"),
    )
