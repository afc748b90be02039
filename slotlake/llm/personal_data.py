"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor: an at-sign, a URL scheme, a digit or a keyword such
as "passport". The parser for that kind then expands the anchor to the full address or number and
validates it. Text without anchors is not rescanned, and no shuffle is needed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotlake.llm.frames import map_text_batches, with_struct_fields
from slotlake.llm.spans import SPANS_SCHEMA, redact

# A parser takes the text, the anchor's start and end offsets, and the end of its previous match.
# It returns ``(start, end, is_valid)``, or None if there is no match.
Match = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Match]

# International bank account number (IBAN) length by country code.
IBAN_LENGTHS = {
    "ae": 23,
    "at": 20,
    "be": 16,
    "bg": 22,
    "br": 29,
    "ch": 21,
    "cy": 28,
    "cz": 24,
    "de": 22,
    "dk": 18,
    "ee": 20,
    "es": 24,
    "fi": 18,
    "fr": 27,
    "gb": 22,
    "gr": 27,
    "hr": 21,
    "hu": 28,
    "ie": 22,
    "il": 23,
    "is": 26,
    "it": 27,
    "lt": 20,
    "lu": 20,
    "lv": 21,
    "mt": 31,
    "nl": 18,
    "no": 15,
    "pl": 28,
    "pt": 25,
    "ro": 24,
    "sa": 24,
    "se": 24,
    "si": 19,
    "sk": 24,
    "tr": 26,
}

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_LONGEST_STREET_NAME = 80

_pattern = partial(re.compile, flags=re.ASCII | re.IGNORECASE)
_DOMAIN = _pattern(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = _pattern(r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++")
_THREE_PARTS = _pattern(r"(?:\.\d++){3}")
_DIGIT_RUN = _pattern(r"\d(?:[ -]?\d)*+")
_INTERNATIONAL_NUMBER = _pattern(r"\+\d[ ().\d-]+\d")
_USER_AND_PASSWORD = _pattern(r"[^\s/:@]++:[^\s/@]++(?=@)")
_COLON_GROUPS = _pattern(r"(?::{1,2}[0-9a-f]++)++")
_HOUSE_AND_STREET = re.compile(r"\b\d{1,5}(?: [A-Z][a-z]+){1,3} [A-Z][a-z]+\Z")
_KEYWORD_SUFFIX = r"(?: (?:number|no\.?|id))?(?: is)?[ :#=]{0,3}"


def _extend_left(text: str, start: int, min_start: int, characters: str) -> int:
    while start > min_start and text[start - 1] in characters:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_email(text: str, at: int, after: int, prev_end: int) -> Match:
    start = _extend_left(text, at, prev_end, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, after)
    return (start, domain.end(), True) if domain and start < at else None


def _parse_ipv4(text: str, at: int, after: int, prev_end: int) -> Match:
    start = _extend_left(text, at, prev_end, string.digits)
    match = _THREE_PARTS.match(text, at)
    if not match or start == at:
        return None
    octets = [octet.lstrip("0") for octet in text[start : match.end()].split(".")]
    return (
        start,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, at: int, after: int, prev_end: int) -> Match:
    match = _DIGIT_RUN.match(text, at)
    digits = _digits(match[0])
    return at, match.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, at: int, after: int, prev_end: int) -> Match:
    number = _INTERNATIONAL_NUMBER.match(text, at)
    return number and (at, number.end(), 9 <= len(_digits(number[0])) <= 15)


def _parse_obfuscated_email(text: str, at: int, after: int, prev_end: int) -> Match:
    name_end = _extend_left(text, at, max(prev_end, at - 1), " ")
    start = _extend_left(text, name_end, prev_end, _MAILBOX_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    return (start, domain.end(), True) if domain and start < name_end else None


def _parse_url_credentials(text: str, at: int, after: int, prev_end: int) -> Match:
    credentials = _USER_AND_PASSWORD.match(text, after)
    return credentials and (after, credentials.end(), True)


def _parse_ipv6(text: str, at: int, after: int, prev_end: int) -> Match:
    start = _extend_left(text, at, prev_end, string.hexdigits)
    groups = _COLON_GROUPS.match(text, at)
    if not groups or start == at:
        return None
    end = groups.end()
    try:
        address = ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return (
        start,
        end,
        not address.is_reserved and _has_word_boundaries(text, start, end),
    )


def _parse_iban(text: str, at: int, after: int, prev_end: int) -> Match:
    length = IBAN_LENGTHS[text[at : at + 2].lower()]
    match = _pattern(rf"..\d\d(?: ?[a-z0-9]){{{length - 4}}}").match(text, at)
    if not match or not _has_word_boundaries(text, at, match.end()):
        return None
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
    return at, match.end(), number % 97 == 1


def _parse_street_address(text: str, at: int, after: int, prev_end: int) -> Match:
    match = _HOUSE_AND_STREET.search(
        text, max(prev_end, at - _LONGEST_STREET_NAME), after
    )
    return match and (
        match.start(),
        after,
        _has_word_boundaries(text, match.start(), after),
    )


def _make_keyword_parser(
    value_pattern: str, min_digits: int, max_digits: int
) -> Parser:
    """Build a parser for an identifier that is only recognisable by a preceding keyword."""
    pattern = _pattern(f"{_KEYWORD_SUFFIX}({value_pattern})")

    def parse(text: str, at: int, after: int, prev_end: int) -> Match:
        match = pattern.match(text, after)
        if not match or not _has_word_boundaries(text, at, match.end()):
            return None
        return *match.span(1), min_digits <= len(_digits(match[1])) <= max_digits

    return parse


def _with_digit_suffixes(prefixes: Iterable[str]) -> list[str]:
    return [prefix + digit for prefix in prefixes for digit in string.digits]


# Lowercase anchors and parser for each kind. Spans with the same start are sorted in this order.
KINDS: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (_with_digit_suffixes(["."]), _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": (_with_digit_suffixes(["+"]), _parse_phone),
    "mailbox": (["[at]", "(at)"], _parse_obfuscated_email),
    "login": (["://"], _parse_url_credentials),
    "ipv6": ([":"], _parse_ipv6),
    "iban": (_with_digit_suffixes(IBAN_LENGTHS), _parse_iban),
    "address": (
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
    "telephone": (
        ["tel:", "sms:", "phone", "telephone", "mobile", "fax"],
        _make_keyword_parser(r"\(?\d[ ().\d-]+\d", 7, 15),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            r"(?!000|666|9)\d{3}[ -]?(?!00)\d\d[ -]?(?!0000)\d{4}", 9, 9
        ),
    ),
    "account": (
        ["account", "acct", "routing", "passport", "customer", "patient"],
        _make_keyword_parser(r"[a-z]{0,3}\d(?:-?[a-z0-9])*+", 6, 20),
    ),
}

# Kinds that can be detected by format alone, regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rank, (kind, (anchors, parse)) in enumerate(KINDS.items()):
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), rank, kind, parse))
    automaton.make_automaton()
    return automaton


def _expand_anchors(automaton: ahocorasick.Automaton, encoded: bytes) -> list[tuple]:
    text = encoded.decode(errors="replace")
    lowered = encoded.lower().decode(errors="replace")
    end_by_kind: dict[str, int] = defaultdict(int)
    spans = []
    for last_index, (anchor_length, rank, kind, parse) in automaton.iter(lowered):
        at = last_index + 1 - anchor_length
        if at >= end_by_kind[kind] and (
            match := parse(text, at, last_index + 1, end_by_kind[kind])
        ):
            start, end_by_kind[kind], is_valid = match
            if is_valid:
                spans.append((start, rank, end_by_kind[kind], kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def _find_spans(texts: list[bytes]) -> dict:
    automaton = _build_automaton()
    return {"spans": [_expand_anchors(automaton, text) for text in texts]}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the personal data ``spans`` in each full text, sorted by start, then ``KINDS`` order.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and no part of it is retried. Spans of different kinds may overlap. Null or empty text
    has no spans. Rows are processed independently, so null or duplicate ids and empty input are
    supported.
    """
    return with_struct_fields(
        docs, map_text_batches(_find_spans, f"spans {SPANS_SCHEMA}")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` with placeholders; ``spans`` holds the original offsets."""
    return find_personal_data(docs).withColumn(
        "text", redact(col("text"), col("spans"))
    )
