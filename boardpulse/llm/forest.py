"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) implemented as sorted Spark tables.

Each tree labels a text with eight one-byte MinHash digits, packed into a 64-bit integer. Sorted by
label, the leaves of a tree form a prefix trie in which every subtree is a contiguous range of rows. Texts
in the same subtree are candidates. The search starts with full labels, estimates recall from the observed
similarities, and shortens the matched prefix until the target recall is reached.

Candidate pairs are never materialized. Each text is assigned a *home* bucket, the largest subtree that
contains it. In a candidate pair, the text with the smaller home (the visitor) is replicated to the home of
the other (the host). A cluster of near-duplicates is thus co-located in a few buckets, and each member is
replicated only a few times.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.linking import repartition_by_tile, replicate_to_tiles
from boardpulse.llm.skew import salted_join, salt_column, collect_salts
from boardpulse.llm.text import chunk_bounds, lengths_to_offsets
from boardpulse.primitives.tasks import (
    Batches,
    group_start_mask,
    map_batches,
    rebatch_by_group,
)
from boardpulse.workspace import materialize

DIGITS = 8
# Roles of a text within a home bucket. A RESIDENT (a visitor from the same bucket) is compared only with
# hosts that have a higher node id. A GUEST (a visitor from another bucket) is compared with all hosts.
HOST, RESIDENT, GUEST = range(3)

_TILE_KEY = ("subtree", "low", "high")
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 13
_COLLISION_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "home", "role", "agreement", "sightings")]
)


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters: the tree count, target recall and maximum leaves on each side of a task's comparison."""

    trees: int = 32
    target_recall: float = 0.999999
    shard_rows: int = 2048

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 < self.target_recall < 1:
            raise ValueError(
                "a forest needs a tree, and a target recall between 0 and 1"
            )

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one label per tree for each text from the concatenated shingle hashes. All counts must be positive."""
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=self.trees * DIGITS, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.empty((len(multipliers), len(counts)), np.uint32)
        offsets = lengths_to_offsets(counts).astype(np.intp)
        for first, length in chunk_bounds(counts, _SHINGLES_PER_BATCH):
            text_slice = slice(first, first + length)
            chunk = hashes[offsets[first] : offsets[first + length]]
            starts = offsets[text_slice] - offsets[first]
            permuted = np.empty_like(chunk)
            for multiplier, row in zip(multipliers, minhashes):
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, out=permuted),
                    starts,
                    out=row[text_slice],
                )
        digits = ((minhashes ^ (minhashes >> 13)) * multipliers[::-1, None]) >> 24
        return np.ascontiguousarray(digits.T, np.uint8).view(np.int64)

    def longest_prefix(
        self, collision_counts: dict[int, int], depth: int, threshold: float
    ) -> int:
        """Return the longest prefix length up to ``depth`` whose estimated recall meets the target, or 1 if none does.

        ``collision_counts`` is a histogram of the collisions at ``depth``, keyed by number of matching digits.
        A pair with similarity s collides in ``trees * s ** depth`` trees on average, which gives an estimate of
        the number of distinct pairs. One pseudocount is added at the threshold so that observing no collisions
        doesn't imply perfect recall.
        """
        similarity = np.array(list(collision_counts), float) / (self.trees * DIGITS)
        is_similar = similarity >= threshold
        pair_counts = np.array(list(collision_counts.values()), float)[is_similar] / (
            self.trees * similarity[is_similar] ** depth
        )
        similarity = np.append(similarity[is_similar], threshold)
        pair_counts = np.append(pair_counts, 1)
        while (
            depth > 1
            and np.average((1 - similarity**depth) ** self.trees, weights=pair_counts)
            > self._allowed_loss
        ):
            depth -= 1
        return depth

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum number of matching digits for a pair at the threshold, within the allowed recall loss."""
        binomial_pmf = np.ones(1)
        for _ in range(self.trees * DIGITS):
            binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), self._allowed_loss, side="right")
        )

    @property
    def _allowed_loss(self) -> float:
        """The false-negative budget per stage, split evenly between prefix matching and signature comparison."""
        return (1 - self.target_recall) / 2


def plan_visits(nodes: DataFrame, forest: LSHForest, threshold: float) -> DataFrame:
    """Use each ``node``'s ``signature`` to find the ``home`` buckets it must be compared in and its ``role`` in each."""
    leaves = nodes.select("node", F.posexplode("signature").alias("tree", "label"))
    sort_cols = ("tree", "label", "node")
    tries = materialize(
        leaves.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    depth = DIGITS
    while True:
        screened = materialize(
            _screen_candidates(
                _find_shared_subtrees(tries, depth).join(nodes, "node"),
                forest,
                threshold,
            )
        )
        collision_counts = (
            screened.where(F.col("node").isNull())
            .groupBy("agreement")
            .sum("sightings")
            .collect()
        )
        next_depth = forest.longest_prefix(dict(collision_counts), depth, threshold)
        if next_depth == depth:
            return (
                screened.where(F.col("node").isNotNull())
                .select("node", "home", "role")
                .distinct()
            )
        depth = next_depth


def _screen_candidates(
    nodes: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Compare full signatures within each node's ``subtrees`` and return bucket assignments and collision counts."""
    home = F.array_max("subtrees")
    min_agreement = forest.least_agreement(threshold)
    nodes_with_home = nodes.withColumns(
        {"home": home["subtree"], "home_size": home["leaves"]}
    )
    members = nodes_with_home.select(
        "node", "signature", "home", "home_size", F.inline("subtrees")
    )

    def screen_batches(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, _TILE_KEY, chunk_rows=1):
            yield from _screen_tiles(tiles.combine_chunks(), min_agreement)

    tiles = repartition_by_tile(
        replicate_to_tiles(members, F.col("leaves"), forest.shard_rows),
        _TILE_KEY,
        "shard",
    )
    return map_batches(
        tiles,
        screen_batches,
        ", ".join(f"{name} long" for name in _COLLISION_SCHEMA.names),
    )


def _find_shared_subtrees(tries: DataFrame, depth: int) -> DataFrame:
    """Return the ``subtrees`` that each node shares with other nodes at ``depth``, with their sizes in ``leaves``."""
    dropped_bits = 8 * (DIGITS - depth)

    def drop_singletons(batches: Batches) -> Batches:
        for batch in batches:
            tree = batch["tree"].to_numpy()
            prefix = batch["label"].to_numpy() >> dropped_bits
            # Always keep the first and last leaf, since their subtrees may span a batch boundary.
            same_subtree = np.concatenate(
                [[True], (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1]), [True]]
            )
            yield batch.filter(same_subtree[1:] | same_subtree[:-1])

    subtree = F.xxhash64("tree", F.shiftright("label", dropped_bits)).alias("subtree")
    leaves = materialize(
        map_batches(tries, drop_singletons, tries.schema).select(
            "node", subtree, salt_column("node")
        )
    )
    subtree_sizes = (
        leaves.groupBy("subtree")
        .agg(F.count("*").alias("leaves"), collect_salts())
        .where("leaves > 1")
    )
    shared_subtrees = salted_join(leaves, subtree_sizes, "subtree", "inner")
    return shared_subtrees.groupBy("node").agg(
        F.collect_list(F.struct("leaves", "subtree")).alias("subtrees")
    )


def _screen_tiles(tiles: pa.Table, min_agreement: int) -> Batches:
    node, home, home_size = (
        tiles[name].to_numpy() for name in ("node", "home", "home_size")
    )
    digits = (
        pc.list_flatten(tiles["signature"])
        .to_numpy()
        .view(np.uint8)
        .reshape(len(node), -1)
    )
    unique_homes, home_idx = np.unique(home, return_inverse=True)
    rank = np.argsort(np.lexsort((node, home, home_size)))
    is_host = np.zeros(len(node), bool)
    assignments = [np.zeros(0, np.int64)]
    collision_counts = np.zeros(digits.shape[1] + 1, np.int64)
    for a, b in _iter_candidate_pairs(tiles):
        agreement = np.bitwise_count((digits[a] == digits[b]).view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        collision_counts += np.bincount(agreement, minlength=len(collision_counts))
        a = a[agreement >= min_agreement]
        b = b[agreement >= min_agreement]
        host_idx = np.where(rank[a] > rank[b], a, b)
        is_host[host_idx] = True
        assignments.append(
            pd.unique((a + b - host_idx) * len(unique_homes) + home_idx[host_idx])
        )
    visitor_idx, target_home_idx = np.divmod(
        pd.unique(np.concatenate(assignments)), len(unique_homes)
    )
    role = np.where(target_home_idx == home_idx[visitor_idx], RESIDENT, GUEST)
    yield _build_collision_batch(
        node=node[is_host], home=home[is_host], role=np.full(is_host.sum(), HOST)
    )
    yield _build_collision_batch(
        node=node[visitor_idx], home=unique_homes[target_home_idx], role=role
    )
    yield _build_collision_batch(
        agreement=np.flatnonzero(collision_counts),
        sightings=collision_counts[collision_counts > 0],
    )


def _iter_candidate_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for the candidate pairs in each tile. Tiles must be sorted by shard."""
    shard, low, high = (tiles[name].to_numpy() for name in ("shard", "low", "high"))
    tile_end = _find_group_ends(tiles, _TILE_KEY)
    shard_end = _find_group_ends(tiles, (*_TILE_KEY, "shard"))
    candidate_start = np.where(low == high, np.arange(len(shard)) + 1, shard_end)
    pair_ends = np.cumsum(tile_end - candidate_start)
    for batch_idx in range(math.ceil(pair_ends[-1] / _PAIRS_PER_BATCH)):
        pair_idx = np.arange(
            batch_idx * _PAIRS_PER_BATCH,
            min((batch_idx + 1) * _PAIRS_PER_BATCH, pair_ends[-1]),
        )
        row_idx = np.searchsorted(pair_ends, pair_idx, side="right")
        yield row_idx, tile_end[row_idx] - (pair_ends[row_idx] - pair_idx)


def _find_group_ends(table: pa.Table, key_cols: tuple[str, ...]) -> np.ndarray:
    """Return the exclusive end index of each row's group in a sorted table."""
    is_start = group_start_mask(table, key_cols)
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]


def _build_collision_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        [columns.get(name, nulls) for name in _COLLISION_SCHEMA.names],
        schema=_COLLISION_SCHEMA,
    )
