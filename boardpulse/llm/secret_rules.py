"""Regex rules for detecting high-confidence secrets and extracting candidates for the classifier."""

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8
PLACEHOLDER = "[REDACTED]"

# High-confidence rules by kind, in tie-break order: the pattern, the capture group holding the secret, and
# that group's minimum length.
BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

_BARE_TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9+/_](?:={1,2}(?![A-Za-z0-9+/_\"']))?"
)
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_ASSIGNMENT_PATTERN = r"[:=][\x20\t]*"
_VALUE_START_PATTERN = re.compile(_ASSIGNMENT_PATTERN + r"""["']?""")
_TRAILING_ASSIGNMENT_PATTERN = re.compile(_VALUE_START_PATTERN.pattern + r"\Z")
# Match the value in a lookahead so that nested assignments are found too.
_QUOTED_VALUE_PATTERN = re.compile(
    _ASSIGNMENT_PATTERN
    + r"""(?=(["'])(?P<value>(?:[^"'\\\n]++|\\.|(?!\1)["'])*\\?)\1)"""
)
# An unquoted value ends at whitespace, a quote or the next assignment.
_UNQUOTED_VALUE_PATTERN = re.compile(
    _ASSIGNMENT_PATTERN
    + r"""["']?(?P<value>(?:(?![,;&?][A-Za-z_][\w.-]*[:=])[!#-&(-~])++)"""
)
_TRAILING_PUNCTUATION = ".,;:)]}>"
_BLANKS_PATTERN = re.compile(r"[\x20\t]+")
_PLAIN_WORD_PATTERN = re.compile(r"(?<= )[A-Za-z][a-z]{7,24}(?=[ ,.])")
_MIN_ASSIGNED_CHARS, _MIN_BARE_CHARS = 8, 16
# Longer secrets are still detected, but are excluded from training to bound the sample's size in bytes.
_MAX_EXAMPLE_CHARS = 200

# Matches a superset of the rules and candidates, so a single regex pass filters out most texts.
_PREFILTER_PATTERN = "|".join(
    [
        *(f"(?:{pattern})" for pattern, _, _ in BASE_RULES.values()),
        f"""{_ASSIGNMENT_PATTERN}(?:["'].{{{_MIN_ASSIGNED_CHARS}}}|[!-~]{{{_MIN_ASSIGNED_CHARS}}})""",
        f"[A-Za-z0-9+/_.-]{{7}}(?:{_MIXED_CHARS_PATTERN.pattern})",
        f"(?:{_MIXED_CHARS_PATTERN.pattern})[A-Za-z0-9+/_.=-]{{7}}",
    ]
)


class Span(NamedTuple):
    """A finding's kind and code point offsets, with an exclusive end.

    The secret runs from ``value_start`` to ``end``. Any earlier part of the span is the assignment prefix.
    """

    kind: str
    start: int
    end: int
    value_start: int


class Candidate(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Candidate":
        """Extract a candidate, collapsing preceding spaces and tabs so that padding doesn't hide the key name."""
        lookback = CONTEXT_BEFORE
        while (
            len(
                before := _BLANKS_PATTERN.sub(
                    " ", text[max(start - lookback, 0) : start]
                )
            )
            < CONTEXT_BEFORE
            and lookback < start
        ):
            lookback *= 2
        return cls(
            before[-CONTEXT_BEFORE:], text[start:end], text[end : end + CONTEXT_AFTER]
        )

    @property
    def assigned(self) -> bool:
        """Whether the candidate is the value of an assignment rather than a bare token."""
        return bool(_TRAILING_ASSIGNMENT_PATTERN.search(self.before))


def prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the row index and content of every text with a base span or candidate, plus some false positives."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        yield int(row), texts[row].as_py()


def find_base_spans(text: str) -> list[Span]:
    """Return each base rule's leftmost non-overlapping matches, excluding those below its minimum length."""
    return [
        Span(kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def find_candidates(text: str) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(start, candidate)`` for assigned values of 8+ characters and bare tokens of 16+ characters.

    An assignment yields both its full value, including punctuation, and the value's leading token. A bare token
    must also contain a letter next to a digit or a lowercase-to-uppercase transition, to distinguish it from
    a word or number. Results are sorted by start offset, then by descending length.
    """
    value_ranges = {
        match.span("value") for match in _QUOTED_VALUE_PATTERN.finditer(text)
    }
    for match in _UNQUOTED_VALUE_PATTERN.finditer(text):
        value_ranges.add(
            (
                match.start("value"),
                match.start("value")
                + len(match["value"].rstrip(_TRAILING_PUNCTUATION)),
            )
        )
    value_starts = {match.end() for match in _VALUE_START_PATTERN.finditer(text)}
    candidate_ranges = {
        (start, end)
        for start, end in value_ranges
        if end - start >= _MIN_ASSIGNED_CHARS
        and text[start:end].rstrip(_TRAILING_PUNCTUATION)
        != PLACEHOLDER.rstrip(_TRAILING_PUNCTUATION)
    }
    for match in _BARE_TOKEN_PATTERN.finditer(text):
        start, end = match.span()
        if start in value_starts or (
            end - start >= _MIN_BARE_CHARS and _MIXED_CHARS_PATTERN.search(match[0])
        ):
            candidate_ranges.add((start, end))
    for start, end in sorted(
        candidate_ranges, key=lambda bounds: (bounds[0], -bounds[1])
    ):
        yield start, Candidate.at(text, start, end)


def generate_weak_labels(text: str) -> Iterator[tuple[Candidate, bool]]:
    """Label each base span's value as a secret, and the first plain word between it and the next span as benign."""
    value_ranges = sorted(
        {(span.value_start, span.end) for span in find_base_spans(text)}
    )
    for (start, end), (next_start, _) in itertools.pairwise(
        [*value_ranges, (len(text), 0)]
    ):
        if end - start <= _MAX_EXAMPLE_CHARS:
            yield Candidate.at(text, start, end), True
        if word_match := _PLAIN_WORD_PATTERN.search(text, end, next_start):
            yield Candidate.at(text, *word_match.span()), False


def build_span_mask(spans: list[Span], length: int) -> np.ndarray:
    """Return a boolean mask of the characters covered by any span's value."""
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span.value_start : span.end] = True
    return mask
