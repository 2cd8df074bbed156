"""Incremental token counting with a segment tree whose segments align with pre-token boundaries.

A byte-level BPE first splits text into pre-tokens and never merges across them. Some positions are
pre-token boundaries regardless of the wider context, so a text's token count is the sum over the segments
between those positions, and an edit only affects the segments it touches.
"""

import base64
import itertools
import math
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken

# The standard pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Same splits, but matches whitespace in chunks: the regex backtracking stack overflows at a million repetitions.
_STRIDED_PRE_TOKEN_PATTERN = PRE_TOKEN_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)"
)

# Guaranteed pre-token boundaries, detectable from two adjacent characters: before whitespace, and between
# a letter or digit (ASCII, kana, common ideographs) and clause-ending punctuation.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=[ \t\n\r])|(?<=[0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[,./;:+\u3001\u3002\uff0c])"

Edit = tuple[int, int, str]
# A range update: the first and last leaf index, and the sizes of the replacement segments.
Run = tuple[int, int, list[int]]


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE token ranks and the target minimum segment length in characters."""

    ranks: dict[bytes, int]
    segment_chars: int = 256

    @classmethod
    def load(cls, path: str, segment_chars: int = 256) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file. Ranks are serialized with the tasks, so executors don't need the file."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            segment_chars,
        )

    def segmenter(self) -> "Segmenter":
        encoding = tiktoken.Encoding(
            "segments",
            pat_str=_STRIDED_PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        return Segmenter(encoding.encode_ordinary, self.segment_chars)


@dataclass
class SegmentTree:
    """Character and token sums in heap layout: the root is at index 1 and the second half holds the leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from segment sizes, padded with empty segments to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def segment_at(self, position: int) -> tuple[int, int]:
        """Return the leaf index and start offset of the segment containing the character at ``position``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, char_runs: list[Run], token_runs: list[Run]) -> None:
        """Replace runs of segments, given in ascending order, and update their ancestors' sums.

        If any replacement needs more leaves than its run has, the tree is rebuilt once for all runs.
        """
        fits_in_place = all(
            len(values) <= last - first + 1 for first, last, values in char_runs
        )
        update = _update_in_place if fits_in_place else _rebuild_tree
        update(self.chars, char_runs)
        update(self.tokens, token_runs)


@dataclass
class _Region:
    """Segments ``first`` to ``last``, spanning characters ``start`` to ``end``, and the edits within them."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


class Segmenter:
    """Builds and incrementally updates the segment tree of a text."""

    def __init__(self, encode: Callable[[str], list[int]], segment_chars: int):
        self._encode = encode
        self._segment_chars = segment_chars
        self._next_split = re.compile(_SAFE_SPLIT_PATTERN).search

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.over(*self._measure(text, self._segment_chars))

    def resume(self, text: str, chars: list[int], tokens: list[int]) -> SegmentTree:
        """Restore a tree from stored sums, or rebuild it if their sizes are inconsistent with the text."""
        is_consistent = len(chars) == len(tokens) and chars[1:2] == [len(text)]
        return SegmentTree(chars, tokens) if is_consistent else self.build(text)

    def edit(
        self, text: str, tree: SegmentTree, edits: Iterable[Edit]
    ) -> tuple[str, int]:
        """Apply edits to a text and its tree. Return the new text and the number of re-encoded characters.

        Regardless of the number of edits, each character is encoded at most once and the text is assembled once.
        """
        region_edits, char_runs, token_runs = [], [], []
        for region in _find_edit_regions(tree, _normalize_edits(len(text), edits)):
            content = _splice_text(text, region.edits, region.start, region.end)
            avg_chars = math.ceil(len(content) / (region.last - region.first + 1))
            chars, tokens = self._measure(
                content,
                min(max(avg_chars, self._segment_chars), 2 * self._segment_chars),
            )
            region_edits.append((region.start, region.end, content))
            char_runs.append((region.first, region.last, chars))
            token_runs.append((region.first, region.last, tokens))
        tree.replace(char_runs, token_runs)
        return _splice_text(text, region_edits, 0, len(text)), sum(
            len(content) for _, _, content in region_edits
        )

    def _measure(self, text: str, min_chars: int) -> tuple[list[int], list[int]]:
        """Split the text into segments and return their character and token counts."""
        chars, tokens, start = [], [], 0
        while start < len(text):
            split = self._next_split(text, start + min_chars)
            end = split.start() if split else len(text)
            chars.append(end - start)
            tokens.append(len(self._encode(text[start:end])))
            start = end
        return chars, tokens


def _normalize_edits(text_length: int, edits: Iterable[Edit]) -> Iterator[Edit]:
    """Clamp edits to the text bounds, sort them and trim overlaps."""
    clamped = [
        (min(max(start, 0), text_length), end, replacement)
        for start, end, replacement in edits
    ]
    clamped.sort(key=lambda edit: (edit[0], max(edit[:2])))
    for (start, end, replacement), (next_start, _, _) in itertools.pairwise(
        [*clamped, (text_length, 0, "")]
    ):
        yield start, min(max(end, start), next_start), replacement


def _find_edit_regions(tree: SegmentTree, edits: Iterable[Edit]) -> list[_Region]:
    """Group sorted edits into regions of affected segments. Edits that share a segment share a region."""
    regions: list[_Region] = []
    for start, end, replacement in edits:
        # Include an unedited character on each side so the region boundaries remain safe split points.
        first, first_offset = tree.segment_at(max(start - 1, 0))
        last, last_offset = tree.segment_at(max(min(end, tree.chars[1] - 1), 0))
        if not regions or regions[-1].last < first:
            regions.append(_Region(first, first, first_offset, first_offset, []))
        regions[-1].last, regions[-1].end = last, last_offset + tree.chars[last]
        regions[-1].edits.append((start, end, replacement))
    return regions


def _splice_text(text: str, edits: list[Edit], offset: int, stop: int) -> str:
    """Return ``text[offset:stop]`` with the edits applied. Edits must be sorted and within that range."""
    parts = []
    for start, end, replacement in edits:
        parts += [text[offset:start], replacement]
        offset = end
    return "".join([*parts, text[offset:stop]])


def _update_in_place(sums: list[int], runs: list[Run]) -> None:
    for first, last, values in runs:
        sums[first : last + 1] = values + [0] * (last - first + 1 - len(values))
        low, high = first // 2, last // 2
        while low:
            sums[low : high + 1] = [
                sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
            ]
            low, high = low // 2, high // 2


def _rebuild_tree(sums: list[int], runs: list[Run]) -> None:
    segments, next_leaf = [], len(sums) // 2
    for first, last, values in runs:
        segments += sums[next_leaf:first] + values
        next_leaf = last + 1
    sums[:] = _build_sum_tree([value for value in segments + sums[next_leaf:] if value])


def _build_sum_tree(values: list[int]) -> list[int]:
    level = values + [0] * ((1 << max(len(values) - 1, 0).bit_length()) - len(values))
    sums = level
    while len(level) > 1:
        level = list(map(operator.add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]
