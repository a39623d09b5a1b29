"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the characters and words that
personal data cannot do without: at-signs, plus signs, digits, link schemes,
the country codes of IBANs and words such as "account" that announce an
identifier.  From each anchor a
small parser finds the exact boundaries and checks what it found, so the rest
of the text is never searched.

Kinds, in the order in which spans of equal start are listed:

* ``email``, ``ip``, ``card`` (Luhn), ``phone``;
* ``address``: a link that names a user, as in ``https://user@host/``;
* ``account``: an IBAN (length and check digits), or an identifier after a word
  that announces one.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")

SPANS = "array<struct<kind: string, start: int, end: int>>"

# Words that announce an identifier.
CUES = ("iban", "account", "acct", "passport", "ssn", "api_key", "apikey", "password", "token", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_LINK = re.compile(r"://[^\s/@<>\"]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s<>\"]*)?")
# An identifier in one piece, or in groups of digits between blanks.
_IDENTIFIER = re.compile(
    r"(?:[ _-]?(?i:no|nr|num|number|id|key)\b\.?)?[\"']?(?: ?[:=#]{1,2} ?| )[\"']?"
    r"([A-Za-z0-9][A-Za-z0-9_-]{7,}|(?=[0-9 ]{8})[0-9]{2,}(?: [0-9]{2,})+(?![A-Za-z0-9_-]))"
)

# Days and spans of years look like numbers in groups.
_DATE = re.compile(
    r"(?:(?:19|20)[0-9]{2}[ -][0-9]{1,2}[ -][0-9]{1,2}|[0-9]{1,2}[ -][0-9]{1,2}[ -](?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2}[ -](?:19|20)[0-9]{2})(?![0-9])"
)
_LETTERS_OR_DIGITS = re.compile("[A-Za-z]+|[0-9]+")

# Characters of an IBAN in each country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
# The number of characters is known, so a blank never leads on into the next word.
_IBANS = {
    length: re.compile(rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ \u00a0-]?[A-Za-z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length in set(_IBAN_LENGTHS.values())
}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Automaton whose values name the parser to start at a match."""
    found = ahocorasick.Automaton()
    for character in "0123456789@+":
        found.add_word(character, "digit" if character.isdigit() else character)
    found.add_word("://", "link")
    for country in _IBAN_LENGTHS:
        for digit in "0123456789":
            found.add_word(country + digit, "iban")
            found.add_word(country.lower() + digit, "iban")
    for cue in CUES:
        for spelling in (cue, cue.upper(), cue.capitalize()):
            found.add_word(spelling, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _iban_end(text: str, start: int) -> int | None:
    """Where the IBAN that starts at ``start`` ends, or None if there is none."""
    length = _IBAN_LENGTHS.get(text[start : start + 2].upper())
    if not length or (start and text[start - 1].isalnum()):
        return None
    match = _IBANS[length].match(text, start)
    if not match:
        return None
    found = re.sub("[^A-Za-z0-9]", "", match[0])
    number = "".join(str(int(character, 36)) for character in found[4:] + found[:4])
    return match.end() if int(number) % 97 == 1 else None


def _is_identifier(found: str, announced: bool) -> bool:
    """Whether what follows a cue is an identifier.  It has digits and is no date; if
    it is not ``announced`` by more than a blank, it must also be a long number or
    look random, with letters and digits that change places at least three times."""
    if not any(map(str.isdigit, found)) or _DATE.match(found):
        return False
    parts = _LETTERS_OR_DIGITS.findall(found)
    return announced or len(parts) > 3 or "".join(parts).isdigit()


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a whole text, in code points, end exclusive.

    Matches of one kind never overlap: each starts at the leftmost place after
    the one before.  A match that fails its check is passed over as a whole.
    """
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, anchor in anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                if match := _IP.match(text, last):
                    take("ip", last, match.end(), _is_ip(match[0]))
                else:
                    free["ip"] = _DIGITS.match(text, last).end()
            if last >= free["card"] and (match := _CARD.match(text, last)):
                take("card", last, match.end(), _is_card(match[0]))
        elif anchor == "+":
            if last >= free["phone"] and (match := _PHONE.match(text, last)):
                take("phone", last, match.end(), _is_phone(match[0]))
        elif anchor == "@":
            start = last
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                take("email", start, match.end(), True)
        elif anchor == "link":
            start = last - 2
            while start > free["address"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < last - 2 and (match := _USER_LINK.match(text, last - 2)):
                take("address", start, match.end(), True)
        elif anchor == "iban":
            if last - 2 >= free["account"] and (end := _iban_end(text, last - 2)):
                take("account", last - 2, end, True)
        elif last >= free["account"]:
            match = _IDENTIFIER.match(text, last + 1)
            if match:
                start = match.start(1)
                end = _iban_end(text, start)
                if end or _is_identifier(match[1], text[last + 1 : start] != " "):
                    take("account", start, end or match.end(1), True)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; of
    spans that overlap, the first gives the name."""
    if not text or not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_spans(text: Column | str) -> Column:
    """Array column of the spans of a text; empty for NULL."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts.to_pylist()]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find(text)


def redacted(text: Column | str) -> Column:
    """The text with its personal data replaced by ``<kind>``; NULL stays."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t, find_spans(t)) for t in texts.to_pylist()], pa.string())

    return replace(text)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_spans`` to each row; a column of that name is replaced."""
    return documents.withColumn("personal_spans", personal_spans(text))
