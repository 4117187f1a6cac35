"""Detect credentials with regex patterns and sliding-window entropy, using only column expressions.

Each character class has its own window and threshold, because a 16-character alphabet has a lower
maximum entropy than a 64-character one. The scan is a single projection with no shuffle or UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.columns import let, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches count if ``group`` meets ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its ``window`` size and entropy threshold (``min_bits`` per character)."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Strings exempt from entropy detection: exact ``values`` and full-match ``patterns``."""

    values: Sequence[str] = ()
    patterns: Sequence[str] = (
        r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
        r"sha(1|256|384|512)-.*",  # integrity hashes
        r"[0-9+/_-]*",  # numbers and dates
        r"(?!.*[A-Z]{2})(?![a-f]*$)[A-Za-z+/_-]*",  # words, camelCase identifiers, paths
        r"(?![A-F]*$)[A-Z+/_-]*",  # constant names
        r"(?i).*(example|placeholder|abcdefgh|01234567).*",  # placeholders and alphabet literals
    )

    def allows(self, candidate: Column) -> Column:
        alternatives = "|".join(f"(?:{pattern})" for pattern in self.patterns) or "(?!)"
        return candidate.isin(list(self.values)) | candidate.rlike(
            rf"\A(?:{alternatives})\z"
        )


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Sums of count * log2(count) use fixed point so rounding errors don't build up as a window slides.
_FIXED_POINT = 10**6


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: AllowList = AllowList(),
) -> DataFrame:
    """Scan ``docs(doc_id, text)`` and return ``doc_id``, ``spans(kind, start, end)``, ``n_random``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    the order in which kinds are listed. Only entropy spans can be suppressed, either by the
    allow-list or by a pattern span that covers them. ``n_random`` counts entropy spans, including
    covered ones, which distinguishes a generated key from ``password=changemeplease``. Null or
    empty texts have no spans, long texts are not truncated, duplicate rows are preserved, and
    empty input returns no rows.
    """

    def find_spans(text: Column) -> Column:
        pattern_spans = [_find_pattern_spans(text, pattern) for pattern in patterns]
        return F.concat(*pattern_spans, find_entropy_spans(text, classes, allow_list))

    def is_pattern(span: Column) -> Column:
        return span.kind.isin([pattern.kind for pattern in patterns])

    def build_result(spans: Column) -> Column:
        ends = F.transform(
            spans, lambda span: F.when(is_pattern(span), span.end).otherwise(0)
        )
        reported = let(
            prefix_scan(ends, F.greatest),
            lambda max_ends: F.filter(
                spans, lambda s, i: is_pattern(s) | (s.end > max_ends[i])
            ),
        )
        entropy_span_count = F.size(
            F.filter(spans, lambda span: ~is_pattern(span))
        ).cast("long")
        return F.struct(reported.alias("spans"), entropy_span_count.alias("n_random"))

    kinds = F.lit([detector.kind for detector in (*patterns, *classes)])
    all_spans = let(F.coalesce(F.col("text").cast("string"), F.lit("")), find_spans)
    keyed_spans = F.transform(
        all_spans,
        lambda s: F.struct(s.start, F.array_position(kinds, s.kind), s.alias("span")),
    )
    results = F.transform(F.array(F.sort_array(keyed_spans)["span"]), build_result)
    return docs.select("doc_id", F.inline_outer(results))


def find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: AllowList
) -> Column:
    """Return the spans of ``text`` covered by high-entropy windows, for each character class.

    A single pass finds candidates: long runs of characters from any class. Each class then scans
    only those candidates. Allow-listed candidates and per-class runs are skipped.
    """
    if not classes:
        return _empty_spans()

    def find_candidates(
        source: Column, alphabet: str, min_length: int, offset: Column
    ) -> Column:
        runs = _find_matches(
            source, f"[{re.escape(alphabet)}]{{{min_length},}}", offset
        )
        return F.filter(runs, lambda run: ~allow_list.allows(run.value))

    def scan_candidate(candidate: Column, char_class: CharacterClass) -> Column:
        runs = find_candidates(
            candidate.value, char_class.alphabet, char_class.window, candidate.start
        )
        return F.flatten(
            F.transform(runs, lambda run: _find_high_entropy_ranges(run, char_class))
        )

    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    candidates = find_candidates(
        text, alphabet, min(c.window for c in classes), F.lit(0)
    )
    return F.flatten(
        F.transform(
            candidates, lambda run: F.concat(*[scan_candidate(run, c) for c in classes])
        )
    )


def _empty_spans() -> Column:
    return F.array().cast("array<struct<kind: string, start: int, end: int>>")


def _span_struct(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _find_matches(text: Column, regex: str, offset: Column) -> Column:
    """Return each match's ``value``, with ``start`` and ``end`` from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, prefix_scan(lengths)).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (offset + end - F.length(value)).alias("start"),
                (offset + end).alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _find_pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = F.regexp_extract(match.value, pattern.regex, pattern.group)
        return F.length(secret) >= pattern.min_length

    matches = F.filter(_find_matches(text, pattern.regex, F.lit(0)), meets_min_length)
    return F.transform(
        matches, lambda match: _span_struct(pattern.kind, match.start, match.end)
    )


def _find_high_entropy_ranges(run: Column, char_class: CharacterClass) -> Column:
    """Slide a window over a run and merge the windows that meet the entropy threshold.

    A window's entropy is ``log2(window) - weight / window``, where ``weight`` sums
    ``count * log2(count)`` over its characters. Each step changes only the counts of the incoming
    and outgoing characters, so only two terms of that sum need updating.
    """
    terms = [
        round(n * math.log2(n or 1) * _FIXED_POINT)
        for n in range(char_class.window + 1)
    ]
    deltas = F.lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )
    exact_limit = (
        char_class.window
        * (math.log2(char_class.window) - char_class.min_bits)
        * _FIXED_POINT
    )
    max_weight = (
        round(exact_limit) + char_class.window
    )  # rounding tolerance so exact ties pass

    def make_state(
        counts: Column, weight: Column, seen: Column, span_end: Column, edges: Column
    ) -> Column:
        names = ("counts", "weight", "seen", "reach", "edges")
        return F.struct(
            *map(Column.alias, (counts, weight, seen, span_end, edges), names)
        )

    def update_count(counts: Column, code: Column, delta: int) -> Column:
        tail = F.slice(counts, code + 2, len(char_class.alphabet))
        return F.concat(F.slice(counts, 1, code), F.array(counts[code] + delta), tail)

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, incoming: Column) -> Column:
            end = acc.seen + 1
            start = acc.seen + 1 - char_class.window
            outgoing = codes[start - 1]

            def add_incoming(counts: Column) -> Column:
                removed_weight = F.when(start > 0, deltas[counts[outgoing]]).otherwise(
                    0
                )
                weight = acc.weight - removed_weight + deltas[counts[incoming]]
                is_high_entropy = (start >= 0) & (weight <= max_weight)
                new_edges = F.concat(acc.edges, F.array(acc.reach, start))
                edges = F.when(
                    (start > acc.reach) & is_high_entropy, new_edges
                ).otherwise(acc.edges)
                span_end = F.when(is_high_entropy, end).otherwise(acc.reach)
                return make_state(
                    update_count(counts, incoming, 1), weight, end, span_end, edges
                )

            remaining_counts = F.when(
                start > 0, update_count(acc.counts, outgoing, -1)
            ).otherwise(acc.counts)
            return let(remaining_counts, add_incoming)

        def build_spans(final_state: Column) -> Column:
            # Edges alternate between the end of one span and the start of the next.
            edges = F.array_append(final_state.edges, final_state.reach)
            return F.zip_with(
                F.filter(edges, lambda _, i: i % 2 == 1),
                F.filter(edges, lambda _, i: (i % 2 == 0) & (i > 0)),
                lambda start, end: _span_struct(
                    char_class.kind, run.start + start, run.start + end
                ),
            )

        zero_counts = F.lit([0] * len(char_class.alphabet))
        empty_edges = F.array().cast("array<int>")
        initial_state = make_state(
            zero_counts, F.lit(0).cast("long"), F.lit(0), F.lit(-1), empty_edges
        )
        return F.aggregate(codes, initial_state, advance_window, build_spans)

    chars = F.split(run.value, "")
    return let(
        F.transform(chars, lambda c: F.instr(F.lit(char_class.alphabet), c) - 1),
        scan_windows,
    )
