"""A SentencePiece BPE model stored as flat NumPy lookup tables for vectorized encoding and decoding."""

import functools
import heapq
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from boardpulse.llm.text import (
    lengths_to_offsets,
    strings_to_buffers,
    strings_from_buffers,
)

SPACE_MARK = "\u2581"
NO_MERGE = np.iinfo(np.int32).max

# A word of n symbols can take n rounds, so words over this length use a heap, which keeps the same merge order.
_MAX_VECTORIZED_LENGTH = 192
_SPACE = ord(" ")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a model with byte fallback and no normalisation other than adding a leading space.

    A symbol is a piece id. ``pairs`` indexes ``left * size + right`` for every mergeable symbol pair, and
    ``ranks`` and ``merged`` hold the merged piece's rank and id, plus a sentinel entry for unmergeable pairs.
    ``surfaces`` holds the bytes of every piece, followed by the same pieces with the first byte removed.
    """

    symbol_of: np.ndarray
    byte_ids: np.ndarray
    pairable: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray
    begin_id: int
    end_id: int
    unknown_id: int

    @property
    def size(self) -> int:
        return len(self.opens_with_space)

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        """Encode each text as token ids, optionally adding BOS and EOS ids. Texts must not be null."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, text_offsets = strings_to_buffers(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        # No piece has a space after a non-space, so words are independent and each distinct word is encoded once.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(strings_from_buffers(data, word_offsets))
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Lists must not be null; null or out-of-range ids decode as unknown."""
        ids = pc.fill_null(pc.list_flatten(sequences), -1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        offsets = lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
        is_visible = (pc.binary_length(self.surfaces).to_numpy() > 0)[ids]
        # A control piece ends a byte sequence, so a UTF-8 continuation byte directly after it is invalid.
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], self.byte_ids[0x80:0xC0])]] = (
            self.byte_ids[0xFF]
        )
        # Strip the leading space added during encoding from the first visible piece of each text.
        visible_idx = np.append(np.flatnonzero(is_visible), len(ids))
        first_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        first_idx = first_idx[first_idx < offsets[1:]]
        ids[first_idx] += self.size * self.opens_with_space[ids[first_idx]]
        data, piece_offsets = strings_to_buffers(self.surfaces.take(ids))
        texts = strings_from_buffers(data, piece_offsets[offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols, word_idx = self._spell(words)
        # Merges cannot cross a symbol that is in no pair. Splitting there also segments scripts without spaces.
        is_unpairable = ~self.pairable[symbols]
        is_segment_start = (
            (np.diff(word_idx, prepend=-1) > 0)
            | is_unpairable
            | np.roll(is_unpairable, 1)
        )
        offsets = np.append(np.flatnonzero(is_segment_start), len(symbols))
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        result = np.full(len(symbols), -1, np.int32)
        self._merge_in_rounds(
            symbols,
            np.flatnonzero(np.repeat(is_short, lengths)),
            lengths[is_short],
            result,
        )
        for segment in np.flatnonzero(~is_short):
            span = slice(offsets[segment], offsets[segment + 1])
            result[span] = self._merge_from_heap(symbols[span])
        is_token = result >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_idx[is_token], minlength=len(words))),
            result[is_token],
        )

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per character, with byte fallback) and each symbol's word index."""
        data, offsets = strings_to_buffers(words)
        char_ids = self.symbol_of.take(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"),
            mode="clip",
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_id_by_byte = char_ids[np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (char_id_by_byte < 0)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        return (
            np.where(char_id_by_byte < 0, self.byte_ids[data], char_id_by_byte)[
                keep_mask
            ],
            word_idx[keep_mask],
        )

    def _pair_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) * self.size + right)

    def _merge_in_rounds(
        self,
        initial_symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge the best-ranked pair of every word in each round, leftmost on ties, until no merges remain.

        ``positions`` locates the words' symbols in ``initial_symbols``. Each final symbol is written to
        ``result`` at the position of its first input symbol.
        """
        symbols = initial_symbols[positions]
        pair_idx = self._pair_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            ends = np.cumsum(lengths)
            pair_idx[ends - 1] = -1
            best = np.minimum.reduceat(
                (self.ranks[pair_idx] << 32) | np.arange(len(pair_idx)), ends - lengths
            )
            has_merge = best >> 32 != NO_MERGE
            merge_idx = best[has_merge] & 0xFFFFFFFF
            is_active = np.repeat(has_merge, lengths)
            result[positions[~is_active]] = symbols[~is_active]
            symbols[merge_idx], is_active[merge_idx + 1] = (
                self.merged[pair_idx[merge_idx]],
                False,
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            pair_idx = pair_idx[active_idx]
            lengths = lengths[has_merge] - 1
            merge_idx += np.cumsum(lengths) + 1 - ends[has_merge]
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            pair_idx[stale_idx] = self._pair_of(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="clip")
            )

    def _merge_from_heap(self, word: np.ndarray) -> list[int]:
        """Apply all merges to one word and return its symbols, with -1 at positions consumed by a merge."""
        # The appended -1 is the sentinel for both ends of the linked list.
        symbols, length = [*word.tolist(), -1], len(word)
        prev_idx = list(range(-1, length))
        next_idx = [*range(1, length + 1), 0]

        @functools.cache
        def lookup_merge(left: int, right: int) -> tuple[int, int]:
            key = left * self.size + right
            pair_idx = (
                self.pairs.get_loc(key)
                if min(left, right) >= 0 and key in self.pairs
                else -1
            )
            return int(self.ranks[pair_idx]), int(self.merged[pair_idx])

        def push_candidate(left: int) -> None:
            if (
                rank := lookup_merge(symbols[left], symbols[next_idx[left]])[0]
            ) != NO_MERGE:
                heapq.heappush(heap, rank * length + left)

        heap: list[int] = []
        for left in range(length - 1):
            push_candidate(left)
        while heap:
            queued_rank, left = divmod(heapq.heappop(heap), length)
            rank, merged = lookup_merge(symbols[left], symbols[right := next_idx[left]])
            if rank == queued_rank:
                (
                    symbols[left],
                    symbols[right],
                    next_idx[left],
                    prev_idx[next_idx[right]],
                ) = (merged, -1, next_idx[right], left)
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:length]
