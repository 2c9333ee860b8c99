"""Detect and redact credentials in text using only native Spark expressions.

Three regex patterns detect known secret formats, and their matches bypass the allow-list. Other secrets
are detected by entropy: a run of characters from one class is flagged if any window of it has high
Shannon entropy, unless it matches the allow-list.

Positions are zero-based code point offsets with exclusive ends. Null text is treated as empty. Rows are
processed independently and without a shuffle, regardless of their ids and other columns.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    explode,
    instr,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from marketlake.llm.expressions import (
    bind,
    merge_spans,
    null_to_empty,
    prefix_sums,
    span,
)


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. The value in ``group`` must end the match and have at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding ``window`` size and entropy threshold in ``bits``."""

    kind: str
    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# About 99% of random strings one window long reach these thresholds; longer ones have more windows that can.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.25),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.85
    ),
)

# Entropy candidates that contain a match for any of these patterns are ignored.
ALLOW_LIST = (
    r"^[^A-Z0-9]*$|^[^a-z0-9]*$|^[^A-Za-z]*$",  # single character type: words, constants and numbers
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z0-9])|[0-9]++(?![A-Za-z]))[+/_-]*+)++$",  # identifiers, paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"^(?:iVBORw0KGgo|/9j/|R0lGOD)",  # inline PNG, JPEG and GIF images
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class ScannerConfig:
    """Secret detection rules. Findings with the same start offset are returned in rule order."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column | str) -> Column:
        """Return a text's findings (``kind``, ``start``, ``end``), sorted by start. Findings may overlap.

        A finding covers the full match, such as ``token = x``. The secret itself starts at ``value_start``.
        """
        text = null_to_empty(text)
        spans_by_rule = [_match_secret_pattern(text, rule) for rule in self.shapes]
        spans_by_rule += [self._random(text, char_class) for char_class in self.classes]
        kinds = array(*(lit(rule.kind) for rule in (*self.shapes, *self.classes)))

        def to_sort_keys(spans: Column, rank: int) -> Column:
            return transform(
                spans,
                lambda match: array(
                    match["start"], lit(rank), match["end"], match["value_start"]
                ),
            )

        def to_finding(sort_key: Column) -> Column:
            positions = (
                sort_key[0].alias("start"),
                sort_key[2].alias("end"),
                sort_key[3].alias("value_start"),
            )
            return struct(kinds[sort_key[1]].alias("kind"), *positions)

        sort_keys = concat(
            *(to_sort_keys(spans, rank) for rank, spans in enumerate(spans_by_rule))
        )
        return transform(sort_array(sort_keys), to_finding)

    def _random(self, text: Column, char_class: CharacterClass) -> Column:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )

        def is_secret(candidate: Column) -> Column:
            value = candidate["value"]
            return ~value.rlike(allow_pattern) & (
                max_window_entropy(value, char_class) >= char_class.bits
            )

        candidates = _find_regex_matches(
            text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        )
        return F.filter(candidates, is_secret)


def find_secrets(
    docs: DataFrame, scanner: ScannerConfig = ScannerConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets (an empty array if there are none)."""
    # Wrapping the spans in a generator (explode) stops Spark from recomputing them for each downstream use.
    return docs.select("doc_id", explode(array(scanner.spans("text"))).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: ScannerConfig = ScannerConfig(),
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each merged span of secret values in ``text`` with ``mask``, keeping any preceding key name.

    ``length_column``, if given, is recomputed where the text changes. Other rows, including null texts, are unchanged.
    """
    text = col("row.text")

    def redact(spans: Column) -> Column:
        value_spans = transform(
            spans, lambda finding: span(finding["value_start"], finding["end"])
        )
        masked = array_join(_split_around_spans(text, merge_spans(value_spans)), mask)
        return when(size(spans) == 0, text).otherwise(masked)

    rows = docs.select(struct("*").alias("row"))
    rows = rows.select(
        "row", explode(array(bind(scanner.spans(text), redact))).alias("clean")
    )
    row = col("row").withField("text", col("clean"))
    if length_column:
        length = when(col("clean") != text, F.length("clean")).otherwise(
            col("row")[length_column]
        )
        row = row.withField(length_column, length)
    return rows.select(row.alias("row")).select("row.*")


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a candidate's sliding windows.

    A window of w characters with counts c has entropy log2(w) - sum(c * log2(c)) / w. Each slide changes
    at most two counts, so the sum is updated incrementally from those two terms.
    """
    width = char_class.window
    terms = [count * math.log2(count) if count else 0.0 for count in range(width + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def scan_windows(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts, incoming = state["counts"], codes[index]
            outgoing = when(index < width, -1).otherwise(codes[index - width])
            outgoing_delta = when(index < width, 0.0).otherwise(
                deltas[counts[outgoing] - 1]
            )
            net_delta = when(incoming == outgoing, 0.0).otherwise(
                deltas[counts[incoming]] - outgoing_delta
            )
            total = state["total"] + net_delta

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int")
                )

            min_total = when(index >= width - 1, least(state["least"], total))
            return _entropy_state(transform(counts, update_count), total, min_total)

        initial_state = _entropy_state(
            array_repeat(lit(0), len(char_class.alphabet)), lit(0.0), lit(None)
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, slide_window
        )["least"]

    codes = transform(
        split(candidate, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return math.log2(width) - bind(codes, scan_windows) / width


def _entropy_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"),
        total.alias("total"),
        min_total.cast("double").alias("least"),
    )


def _match_secret_pattern(text: Column, rule: SecretPattern) -> Column:
    matches = _find_regex_matches(text, rule.pattern, rule.group)
    return F.filter(matches, lambda match: F.length(match["value"]) >= rule.shortest)


def _find_regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each leftmost, non-overlapping match with ``start``, ``end`` and its trailing group as ``value``.

    Spark does not return match offsets, so they are derived from prefix sums of the match and gap lengths.
    """

    def attach_value(value: Column, match_span: Column) -> Column:
        return match_span.withField("value", value).withField(
            "value_start", match_span["end"] - F.length(value)
        )

    def locate_matches(values: Column) -> Column:
        full_matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = zip_with(
            full_matches, ends, lambda match, end: span(end - F.length(match), end)
        )
        return when(size(values) > 0, zip_with(values, spans, attach_value)).otherwise(
            array()
        )

    return bind(regexp_extract_all(text, lit(pattern), group), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments outside the sorted spans, using a character array so each costs O(its length)."""

    def extract_segments(inputs: Column) -> Column:
        chars = inputs["letters"]
        excluded = inputs["spans"]

        def extract_substring(start: Column, end: Column) -> Column:
            segment_chars = transform(
                sequence(start, end - 1), lambda index: chars[index]
            )
            return when(start < end, array_join(segment_chars, "")).otherwise("")

        starts = array_prepend(excluded["end"], 0)
        ends = array_append(excluded["start"], size(chars))
        return zip_with(starts, ends, extract_substring)

    return bind(
        struct(split(text, "").alias("letters"), spans.alias("spans")), extract_segments
    )
