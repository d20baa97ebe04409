"""Detect credentials in text using regex patterns and Shannon entropy.

Regex patterns match common secret formats. In addition, every long contiguous string is scanned
with a sliding window and reported if any window has higher entropy than is expected of ordinary
text in that alphabet. The whole scan is a single DataFrame projection with no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from lendlake.llm.corpus import let, text_or_empty, with_fields


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. The captured `group` must be at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII character class and its entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Ordered narrowest to widest. Random 20-character strings have about 3.35, 3.85 and 4.05 bits/char.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 3.0),
    CharacterClass("entropy_upper", "[A-Z0-9]", 3.5),
    CharacterClass("entropy_mixed", "[A-Za-z0-9+/_-]", 3.8),
)

# Known false positives, ignored regardless of entropy. A pattern must match the whole candidate.
ALLOWLIST_PATTERNS = (
    r"(?!.*[A-Z].[A-Z])[A-Za-z/_-]+=*",  # words and camel-case identifiers
    r"[A-Z/_-]+=*",  # constant names
    r"(?!.*[a-z0-9]{16})[a-z0-9/_-]+=*",  # paths and slugs
    r"[0-9+/_-]+",  # numbers
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(1|256|384|512)-.*",  # integrity hashes
    r"(?i).*(example|placeholder|changeme|xxxxxx|abcdefgh|12345678).*",  # placeholders
)

_SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"

# Entropy sums are fixed-point (units of 1 / _SCALE) to avoid accumulating error over long strings.
_SCALE = 1 << 30


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    window: int = 20,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add `secrets`, an array of `(start, end, kind)`, and `redacted_text` to every row.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by kind in the order of `patterns` and `classes`. Spans of different kinds may overlap, in
    which case they are redacted with a single mask. Entropy candidates are runs of the last class,
    whose alphabet must be a superset of the others. `allowlist` suppresses only entropy findings,
    never pattern matches. Rows are scanned independently; empty text produces no spans.
    """
    kinds = F.array(*(lit(rule.kind) for rule in (*patterns, *classes)))

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        )

    def find_spans(text: Column) -> Column:
        span_arrays = [
            _find_secret_pattern_spans(text, pattern) for pattern in patterns
        ]
        span_arrays.append(_find_high_entropy_spans(text, classes, allowlist, window))
        return sort_array(transform(concat(*span_arrays), sort_key))["span"]

    scanned = with_fields(
        docs, struct(let(text_or_empty(), find_spans).alias("secrets"))
    )
    return scanned.withColumn(
        "redacted_text", _redact_spans(text_or_empty(), col("secrets"), mask)
    )


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters.

    The text must be ASCII and at least `window` characters long. The sum of count * log2(count) is
    maintained incrementally: each step updates only the terms for the characters entering and
    leaving the window.
    """
    terms = [
        round(count * math.log2(count or 1) * _SCALE) for count in range(window + 1)
    ]
    term_deltas = F.array(
        *(lit(high - low).cast("long") for low, high in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(codes: Column) -> Column:
        def advance(acc: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = get(codes, index - window)
            prev_counts = acc["counts"]
            decrement = when(
                index >= window, term_deltas[prev_counts[leaving] - 1]
            ).otherwise(0)
            delta = term_deltas[prev_counts[entering]] - decrement
            total = acc["total"] + when(entering == leaving, 0).otherwise(delta)

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == entering).cast("int")
                    - code.eqNullSafe(leaving).cast("int")
                )

            min_total = least(acc["lowest"], when(index >= window - 1, total))
            return make_state(transform(prev_counts, update_count), total, min_total)

        zero_counts = array_repeat(lit(0), array_max(codes) + 1)
        initial = make_state(
            zero_counts, lit(0).cast("long"), lit(terms[-1]).cast("long")
        )
        return aggregate(sequence(lit(0), size(codes) - 1), initial, advance)["lowest"]

    def dictionary_encode(characters: Column) -> Column:
        def to_codes(alphabet: Column) -> Column:
            return transform(characters, lambda char: instr(alphabet, char) - 1)

        return let(array_join(array_distinct(characters), ""), to_codes)

    min_window_total = let(let(split(text, ""), dictionary_encode), find_min_total)
    return math.log2(window) - min_window_total / (window * _SCALE)


def _find_secret_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def classify(match: Column) -> Column:
        secret = regexp_extract(match, rule.pattern, rule.group)
        return when(length(secret) >= rule.min_length, rule.kind)

    return _find_match_spans(text, rule.pattern, classify)


def _find_high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allowlist: Sequence[str],
    window: int,
) -> Column:
    """Return spans of candidates with a high-entropy window, tagged with the first matching class."""
    if not classes:
        return F.array().cast(_SPANS_SCHEMA)

    def has_high_entropy(candidate: Column, rule: CharacterClass) -> Column:
        runs = regexp_extract_all(candidate, lit(f"{rule.alphabet}{{{window},}}"), 0)
        return exists(runs, lambda run: peak_entropy(run, window) >= rule.min_bits)

    def classify(candidate: Column) -> Column:
        kind = coalesce(
            *(when(has_high_entropy(candidate, rule), rule.kind) for rule in classes)
        )
        allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist)
        return when(~candidate.rlike(f"^(?:{allowlist_regex})$"), kind)

    widest_alphabet = classes[-1].alphabet
    return _find_match_spans(text, f"{widest_alphabet}{{{window},}}={{0,2}}", classify)


def _find_match_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of regex matches for which `classify` returns a non-null kind."""

    def make_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(
            start.alias("start"), end.alias("end"), classify(match).alias("kind")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), make_span)
        classified_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
        return when(size(matches) > 0, classified_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-empty array by doubling, in O(n log n), not O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_at_offset(value: Column, index: Column) -> Column:
            return combine(
                value, zeroifnull(get(acc, index - F.pow(2, exponent).cast("int")))
            )

        return transform(acc, combine_at_offset)

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return let(values, scan)


def _redact_spans(text: Column, spans: Column, mask: str) -> Column:
    def redact(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def mask_span(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            masked = concat(slice_text(prev_end, span["start"]), lit(mask))
            return when(span["start"] >= prev_end, masked)

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    max_ends = _prefix_scan(spans["end"], greatest)
    masked = let(
        split(text, ""), lambda chars: let(max_ends, lambda ends: redact(chars, ends))
    )
    return when(size(spans) > 0, masked).otherwise(text)
