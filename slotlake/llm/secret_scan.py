"""Detect credentials using regex patterns and sliding-window entropy.

Everything here is a per-row Spark SQL expression, so no Python worker or shuffle is needed.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slotlake.llm.arrays import let, scan
from slotlake.llm.frames import text_or_empty
from slotlake.llm.spans import redact

# Secret kinds detected by regex. The allowlist does not apply to them.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"
_KEY_ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Entropy is tracked in integer millionths of a bit to avoid floating-point drift on long strings.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``bits`` entropy.

    ``within`` is an optional wider alphabet. If set, the enclosing run of that alphabet is reported
    as the secret, so a key's prefix is included in the span and checked against the allowlist.
    """

    alphabet: str
    window: int
    bits: float
    within: str | None = None


# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, bits=3.0),
    CharacterClass(_KEY_ALPHABET, window=20, bits=3.7),
    CharacterClass(
        string.ascii_letters + string.digits, 16, bits=3.45, within=_KEY_ALPHABET
    ),
    # Single-case keys, including base32, repeat characters more often.
    CharacterClass(
        string.ascii_uppercase + string.digits, 16, bits=3.2, within=_KEY_ALPHABET
    ),
    CharacterClass(
        string.ascii_lowercase + string.digits, 16, bits=3.2, within=_KEY_ALPHABET
    ),
)

# Java regexes for high-entropy strings that are not secrets. A partial match is enough.
ALLOWLIST_PATTERNS = (
    # Plain numbers, UUIDs and the integrity digests of package lock files.
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    # Long words, identifiers and paths.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9])|[+/_-][a-z]*+)++$",
)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy of any window in bits per character, or null if none fits.

    With ``mass`` the sum of ``c log2 c`` over a window's character counts, its entropy is
    ``log2(width) - mass / width``. Each step changes two counts, so only two terms are updated.
    """
    width = char_class.window
    mass_by_count = [
        round(_FIXED_POINT_SCALE * count * math.log2(count or 1))
        for count in range(width + 1)
    ]
    mass_deltas = lit(
        [curr - prev for prev, curr in zip(mass_by_count, mass_by_count[1:])]
    ).cast("array<bigint>")

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        mass_removed = coalesce(get(mass_deltas, get(counts, outgoing) - 1), lit(0))
        mass_added = get(
            mass_deltas, get(counts, incoming) - (incoming == outgoing).cast("int")
        )
        mass = state["mass"] - mass_removed + mass_added
        updated_counts = transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return struct(
            updated_counts.alias("counts"),
            mass.alias("mass"),
            least(state["lowest"], when(step["full"], mass)).alias("lowest"),
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, index: struct(
                code.alias("enters"),
                coalesce(get(codes, index - width), lit(-1)).alias("leaves"),
                (index >= width - 1).alias("full"),
            ),
        )

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0).cast("bigint").alias("mass"),
        lit(None).cast("bigint").alias("lowest"),
    )
    min_mass = aggregate(let(codes, build_steps), initial_state, slide_window)["lowest"]
    return math.log2(width) - min_mass / (_FIXED_POINT_SCALE * width)


def _match_spans(
    kind: str, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return spans of leftmost matches passing ``predicate``. Offsets are cumulative lengths."""
    text = text_or_empty()

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return array_compact(
            zip_with(matches, scan(segment_lengths, operator.add), build_span)
        )

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        rank = lit(KINDS.index(kind))
        span = struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        return when(predicate(value), span) if predicate else span

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(size(matches) > 0, locate_matches(matches)).otherwise(
            array()
        ),
    )


def _high_entropy_spans(char_class: CharacterClass, allowed: Sequence[str]) -> Column:
    def build_pattern(alphabet: str) -> str:
        return f"[{re.escape(alphabet)}]{{{char_class.window},}}"

    def is_not_allowlisted(candidate: Column) -> Column:
        is_allowlisted = lit(False)
        for pattern in allowed:
            is_allowlisted |= candidate.rlike(pattern)
        return ~is_allowlisted

    def is_secret(candidate: Column) -> Column:
        return is_not_allowlisted(candidate) & (
            peak_entropy(candidate, char_class) >= char_class.bits
        )

    def contains_secret(candidate: Column) -> Column:
        substrings = regexp_extract_all(
            candidate, lit(build_pattern(char_class.alphabet)), 0
        )
        return is_not_allowlisted(candidate) & exists(substrings, is_secret)

    if char_class.within:
        return _match_spans(
            "entropy", build_pattern(char_class.within), contains_secret
        )
    return _match_spans("entropy", build_pattern(char_class.alphabet), is_secret)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add ``spans`` for the secrets in each full text, sorted by start and then ``KINDS`` order.

    ``assign`` is a password, token or key assignment with a value of at least six characters; its
    span includes the name. ``access`` is a cloud access key; ``hex`` is 24 or more lowercase hex
    digits. ``entropy`` is a maximal high-entropy run of one of ``char_classes`` that matches no
    ``allowed`` pattern. Spans of different kinds may overlap. Null or empty text has no spans. Rows
    are evaluated independently, so null or duplicate ids and empty input are supported.
    """

    def has_min_length(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
        )

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    all_spans = concat(
        _match_spans("assign", _ASSIGNMENT, has_min_length),
        _match_spans("access", _ACCESS_KEY),
        _match_spans("hex", _HEX_RUN),
        *(_high_entropy_spans(char_class, allowed) for char_class in char_classes),
    )
    distinct_spans = let(
        sort_array(all_spans),
        lambda spans: F.filter(
            spans, lambda span, index: ~span.eqNullSafe(get(spans, index - 1))
        ),
    )
    return docs.withColumn("spans", transform(distinct_spans, resolve_kind))


def redact_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Replace secrets in ``text`` with markers; ``spans`` holds their original offsets."""
    findings = find_secrets(docs, char_classes, allowed)
    return findings.withColumn("text", redact(col("text"), col("spans")))
