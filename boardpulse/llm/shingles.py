"""Vectorised word shingling, with hashes for signatures and collision-free ids for exact verification."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from boardpulse.llm.text import lengths_to_offsets

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Shingles:
    """Shingles of ``length`` words for a batch of texts. A shorter text has one shingle, or none if it has no words.

    ``words`` holds each text's words as 1-based indices into ``vocabulary``, right-padded with zeros.
    ``starts`` holds the offset of each shingle, and ``counts`` the number of shingles per text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    length: int

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        word_counts = pc.fill_null(pc.list_value_length(word_lists), 0).to_numpy()
        encoded = pc.dictionary_encode(pc.list_flatten(word_lists))
        text_offsets = lengths_to_offsets(np.maximum(word_counts, length))
        word_ids = np.zeros(text_offsets[-1], np.int64)
        word_ids[_concat_ranges(text_offsets[:-1], word_counts)] = (
            encoded.indices.to_numpy() + 1
        )
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - length + 1, 1), 0
        )
        return cls(
            encoded.dictionary,
            word_ids,
            _concat_ranges(text_offsets[:-1], shingle_counts),
            shingle_counts,
            length,
        )

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each shingle, deterministic across tasks."""
        vocab_hashes = pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        word_hashes = np.concatenate([np.zeros(1, np.uint64), vocab_hashes])[self.words]
        rolling_hashes = np.zeros(max(len(word_hashes) - self.length + 1, 0), np.uint64)
        for offset in range(self.length):
            rolling_hashes *= _GOLDEN
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        rolling_hashes = rolling_hashes[self.starts]
        return (
            ((rolling_hashes ^ (rolling_hashes >> np.uint64(31))) * _MIX)
            >> np.uint64(32)
        ).astype(np.uint32)

    def numbers(self) -> np.ndarray:
        """Return a dense integer id for each shingle. Only identical shingles share an id."""
        ids = np.zeros(len(self.starts), np.int64)
        upper_bound = 1
        base = len(self.vocabulary) + 1
        for offset in range(self.length):
            if upper_bound * base >= 1 << 63:
                ids, upper_bound = pd.factorize(ids)[0], len(ids)
            ids = ids * base + self.words[self.starts + offset]
            upper_bound = upper_bound * base
        return pd.factorize(ids)[0]

    def jaccard(self, left_mask: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity matrix between the texts selected by ``left_mask`` and the rest."""
        num_texts = len(self.counts)
        pair_keys = np.sort(
            self.numbers() * num_texts + np.repeat(np.arange(num_texts), self.counts)
        )
        shingle_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], num_texts
        )
        set_sizes = np.bincount(text_ids, minlength=num_texts)
        left_counts = np.bincount(shingle_ids, left_mask[text_ids])
        total_counts = np.bincount(shingle_ids)
        is_shared = (left_counts > 0) & (left_counts < total_counts)
        column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_ids = text_ids[is_shared[shingle_ids]]
        intersections = np.zeros((left_mask.sum(), (~left_mask).sum()))
        num_columns = int(is_shared.sum())
        for start in range(0, num_columns, _COLUMNS_PER_BATCH):
            batch = slice(
                *np.searchsorted(column_ids, [start, start + _COLUMNS_PER_BATCH])
            )
            incidence = np.zeros(
                (num_texts, min(_COLUMNS_PER_BATCH, num_columns - start)), np.float32
            )
            incidence[text_ids[batch], column_ids[batch] - start] = 1
            intersections += incidence[left_mask] @ incidence[~left_mask].T
        return intersections / np.maximum(
            set_sizes[left_mask][:, None] + set_sizes[~left_mask] - intersections, 1
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )
