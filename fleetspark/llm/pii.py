"""Replacement of personal data by keyed surrogates of the same type, format, gender and script."""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.tables import ship_package

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"

#: Forms of address that announce a name, with the ending that marks the gender of a surrogate first name.
TITLES = {
    "o": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Pan", "господин", "κύριος", "Κύριος"),
    "a": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Pani", "госпожа", "κυρία", "Κυρία"),
    "e": ("Dr", "Prof"),
}
TITLE = "|".join(t for titles in TITLES.values() for t in titles)
#: Letters of the Latin, Greek and Cyrillic scripts.
LETTERS = [c for c in map(chr, range(0x41, 0x530)) if c.isalpha()]
WORD = rf"[{''.join(c for c in LETTERS if c.isupper())}][^\W\d_]+"
NAME = f"{WORD}(?:-{WORD})?"

#: Where a name may be mentioned without a form of address: two names, one, or a part of one.
MENTION = re.compile(rf"\b(?=({NAME} {NAME})?\b)(?=({NAME})\b)({WORD})\b")

#: Letters that take each other's place in names: vowels and consonants by script, and common accents.
NAME_LETTERS = [f(x) for f in (str.lower, str.upper) for x in (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуэюя", "бвгджзклмнпрстфхцчш", "äöü", "áéíóúâêîôûàèìòù", "αειουηω", "βγδζθκλμνξπρστφχψ", "άέίόύήώ")]


def _other_letters() -> list[str]:
    """The remaining letters by script, case and whether their base letter is a vowel."""
    known, groups = set("".join(NAME_LETTERS)), {}
    for c in LETTERS:
        if c not in known:
            base = unicodedata.normalize("NFD", c)[0].lower()
            groups.setdefault((unicodedata.name(c).split()[0], c.isupper(), base in "aeiouyæœøı"), []).append(c)
    return ["".join(g) for g in groups.values() if len(g) > 1]


NAME_LETTERS += _other_letters()

#: Parts of the names of settings that hold a secret, as in ``ACCESS_TOKEN`` or ``secret-key``.
SECRET = "password|passwd|pwd|token|secret|api[_-]?key"

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

#: What is detected.
ENTITIES = re.compile("|".join((
    rf"(?P<secret>(?i:(?:{SECRET})(?:(?!{SECRET})[\w-])*+)[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?(?P<value>[^\s\"']{{6,}}))",
    r"(?P<accesskey>\bA[KS]IA[A-Z0-9]{16}\b)",
    r"(?P<token>\beyJ[\w-]{6,}(?:\.[\w-]+)*)",
    r"(?P<ipv6>(?<![\w:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){2,6}(?::[\da-fA-F]{1,4}){1,5})(?![\w:]))",
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    rf"(?P<ip>(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d))",
    r"(?P<card>(?<!\d)(?:\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}(?P<space>[ -])\d{6}(?P=space)\d{5})(?!\d))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))",
    r"(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))",
    rf"(?P<person>\b(?P<title>{TITLE})\.? (?P<name>{NAME}(?: {NAME})?))",
)))

#: Spans of text without any of these hold no entity; looking for them is much faster.
HINT = re.compile(rf"[@\d=:]|\bA[KS]IA[A-Z]|\beyJ|\b(?:{TITLE})\b")


def _number(key: bytes, *parts: str, size: int = 16) -> int:
    """A keyed number of ``size`` bytes."""
    digest = hmac.digest(key, "\0".join(parts).encode(), hashlib.sha256)
    return int.from_bytes(digest[:size] if size <= len(digest) else hashlib.shake_256(digest).digest(size), "big")


def permuted(key: bytes, kind: str, text: str, alphabets: Callable[[str], str | None], changed: bool = False) -> str:
    """``text`` with its characters replaced within their alphabets, one-to-one.

    The halves of the replaceable characters are shifted by keyed numbers in turn
    (a Feistel network), so different texts of one format stay different.  Short texts can
    come out as they were; with ``changed`` none does: the first character moves on by one
    between the network and its inverse.
    """
    places = [(i, a) for i, c in enumerate(text) if (a := alphabets(c))]
    shape = "".join("*" if alphabets(c) else c for c in text)
    values, half = [a.index(text[i]) for i, a in places], (len(places) + 1) // 2

    def turn(number: int, sign: int) -> None:
        moved, fixed = (range(half), range(half, len(places))) if number % 2 else (range(half, len(places)), range(half))
        shift = _number(key, kind, shape, "".join(places[i][1][0] for i in range(len(places))), str(number), *(str(values[i]) for i in fixed),
                        size=max(16, len(moved)))  # a byte for each character, so that long texts change to their end
        for i in moved:
            size = len(places[i][1])
            shift, carry = divmod(shift, size)
            values[i] = (values[i] + sign * carry) % size

    for number in range(6):
        turn(number, 1)
    if changed and places:
        values[0] = (values[0] + 1) % len(places[0][1])
        for number in reversed(range(6)):
            turn(number, -1)
    out = list(text)
    for (i, a), v in zip(places, values):
        out[i] = a[v]
    return "".join(out)


def _by_class(c: str) -> str | None:
    return next((a for a in (DIGITS, LOWER, UPPER) if c in a), None)


def _digits(c: str) -> str | None:
    return DIGITS if c in DIGITS else None


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` on a payment card."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _valid_card(text: str) -> bool:
    digits = [c for c in text if c in DIGITS]
    return luhn_digit("".join(digits[:-1])) == digits[-1]


def _card(key: bytes, text: str) -> str:
    """Valid numbers stay valid, and others invalid."""
    if _valid_card(text):
        body = permuted(key, "valid card", text[:-1], _digits)
        return body + luhn_digit("".join(c for c in body if c in DIGITS))
    text = permuted(key, "card", text, _digits)
    while _valid_card(text):  # walks along the permutation, so that different numbers stay different
        text = permuted(key, "card", text, _digits)
    return text


def _secret(key: bytes, text: str) -> str:
    """Secrets of hex digits alone stay such, and others never become such, so the two stay apart."""
    if set(text) <= set(HEX):
        return permuted(key, "secret", text, lambda c: HEX)
    while True:  # walks along the permutation, so that different secrets stay different
        text = permuted(key, "secret", text, _by_class)
        if not set(text) <= set(HEX):
            return text


def _ip(key: bytes, text: str) -> str:
    """Addresses that hosts can have stay such, and others (loopback, multicast, reserved) too."""
    octets = [int(x) for x in text.split(".")]
    host = _is_host(octets)
    while True:  # walks along the permutation, so that different addresses stay different
        octets = list(bytes.fromhex(permuted(key, "ip", bytes(octets).hex(), lambda c: HEX)))
        if _is_host(octets) == host:
            return ".".join(map(str, octets))


def _is_host(octets: list[int]) -> bool:
    return 0 < octets[0] < 224 and octets[0] != 127


def _name_letters(c: str) -> str | None:
    return next((a for a in NAME_LETTERS if c in a), None)


def person(key: bytes, gender: str, name: str) -> str:
    """A name of the same script and pattern of vowels; a first name gets the ending ``gender``, a key of ``TITLES``."""
    first, gap, last = name.rpartition(" ")
    last = permuted(key, "family", last, _name_letters, changed=True)
    if not first:
        return last
    if re.search("[А-Яа-я]", first):
        gender = {"o": "р", "a": "а", "e": "е"}[gender]
    elif re.search("[Α-Ωα-ω]", first):
        gender = {"o": "ος", "a": "α", "e": "η"}[gender]
    return permuted(key, "first", first, _name_letters, changed=True) + gender + gap + last


def people(key: bytes, titled: list[re.Match[str]]) -> dict[str, str]:
    """Surrogates of the full names and family names that follow a form of address in one text.

    A name has one gender: that of the first form of address that shows one.
    """
    genders: dict[str, str] = {}
    for match in titled:
        gender = next(e for e, titles in TITLES.items() if match["title"] in titles)
        if genders.get(match["name"], "e") == "e":
            genders[match["name"]] = gender
    names = {name: person(key, gender, name) for name, gender in genders.items()}
    return {name.rpartition(" ")[2]: new.rpartition(" ")[2] for name, new in names.items()} | names


def mentions(text: str, start: int, stop: int, names: dict[str, str]) -> Iterator[tuple[int, int, str, str]]:
    """Places between ``start`` and ``stop`` that hold one of ``names``, the longest first."""
    while match := MENTION.search(text, start, stop):
        name = next((m for m in match.groups() if m in names), None)
        start = match.start() + len(name or match[3])
        if name:
            yield match.start(), start, "person", names[name]


def surrogate(key: bytes, match: re.Match[str]) -> tuple[str, str]:
    """Type of a detected entity other than a person and its replacement, always the same for the same entity."""
    kind = next(k for k, v in match.groupdict().items() if v is not None)
    text = match[0]
    if kind == "email":
        local, _, domain = text.rpartition("@")
        host, _, top = domain.rpartition(".")
        return kind, f"{permuted(key, 'local', local, _by_class)}@{permuted(key, 'domain', host, _by_class)}.{top}"
    if kind == "secret":
        value = match["value"]
        return kind, text[: -len(value)] + _secret(key, value)
    if kind == "ipv6":
        digits = HEX.upper() if re.search("[A-F]", text) else HEX
        return kind, permuted(key, kind, text if digits == HEX else text.upper(), lambda c: digits if c in digits else None)
    if kind in ("accesskey", "token", "iban"):
        head = {"accesskey": 4, "token": 3, "iban": 2}[kind]
        return kind, text[:head] + permuted(key, kind, text[head:], _by_class)
    return kind, {"card": _card, "ip": _ip}.get(kind, lambda k, t: permuted(k, kind, t, _digits))(key, text)


def replaced(key: bytes, text: str) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and type, keyed fingerprint and surrogate of each entity."""
    out, found, titled, end = [], [], [], 0
    # Entities are only looked for in lines that hold a hint.
    for line in text.splitlines(keepends=True) if HINT.search(text) else ():
        if HINT.search(line):
            for match in ENTITIES.finditer(text, end, end + len(line)):
                if match["person"]:
                    titled.append(match)
                else:
                    found.append((match.start(), match.end(), *surrogate(key, match)))
        end += len(line)
    if titled:
        names = people(key, titled)
        found += [(m.start(), m.end(), "person", m[0][: -len(m["name"])] + names[m["name"]]) for m in titled]
        found.sort()
        gaps = zip([0, *(f[1] for f in found)], [*(f[0] for f in found), len(text)])
        found = sorted(found + [m for start, stop in gaps for m in mentions(text, start, stop, names)])
    at, entities = 0, []
    for start, stop, kind, new in found:
        out += [text[at:start], new]
        at, original = stop, text[start:stop]
        if kind == "ip":  # 010.0.0.1 and 10.0.0.1 are one address
            original = ".".join(str(int(x)) for x in original.split("."))
        entities.append((kind, f"{_number(key, 'entity', kind, original):032x}", new))
    return "".join([*out, text[at:]]), entities


def pseudonymised(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail addresses, phone, card, account and identity numbers, IP addresses, secrets, tokens and
    names after a form of address, with all other mentions of the full or family name in the same text.

    A surrogate has the type and format of the original: characters stay in their
    class, check digits stay right, IP addresses of hosts stay such, names keep
    their script and show the gender of the form of address.  It depends on the entity and
    ``key`` alone, so one entity has one surrogate in the whole corpus, but for the ending
    of a first name, which follows the forms of address in its text.  Within a
    type different entities have different ones by construction; :func:`collisions` checks that.

    Returns ``id``, ``text`` and ``entities``, an array of ``type``, ``entity`` (a keyed
    fingerprint of the original) and ``surrogate``.  Null texts stay null.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    fields = "array<struct<type:string,entity:string,surrogate:string>>"
    kinds = pa.list_(pa.struct([("type", pa.string()), ("entity", pa.string()), ("surrogate", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entities = [], []
            for text in batch.column(1).to_pylist():
                new, found = replaced(key, text) if text else (text, [])
                texts.append(new)
                entities.append([dict(zip(("type", "entity", "surrogate"), e)) for e in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(entities, kinds)], ["id", "text", "entities"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, entities {fields}")


def collisions(replaced_docs: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity, with the number of entities; none are expected."""
    pairs = replaced_docs.select(F.explode("entities").alias("e")).select("e.*").distinct()
    return pairs.groupBy("type", "surrogate").agg(F.count("*").alias("n")).where("n > 1")
