"""Approximate nearest neighbours by cosine similarity, with a guaranteed tolerance and no all-pairs comparison.

Centroids partition the vectors into Voronoi cells, and large cells are split into shards of bounded
size. Each vector first searches its own shard. It then probes only the cells whose boundary is close
enough that they could improve on its current matches by more than the tolerance. The number of probes
is not capped: a cell is pruned only if it provably contains no such match.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal
from boardpulse.primitives.tasks import Batches, group_start_mask, map_batches
from boardpulse.primitives.vectors import (
    Centres,
    SparseRows,
    sample_vectors,
    with_nearest_centroid,
)

SHARD_ROWS = 1024

_MIN_CELLS, _MAX_CELLS = 16, 2048
_SAMPLES_PER_CELL = 16
_QUERY_BATCH_SIZE = 2048

_PROBE_SCHEMA = "id long, features array<long>, weights array<double>, to_beat double, shard long, visitor boolean"
_MATCH_SCHEMA = "id long, neighbour long, similarity double"


def nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return up to ``k`` neighbours per unit vector as ``id``, ``place`` (rank), ``neighbour`` and ``similarity``.

    Each similarity is exact for its pair, and at most ``tolerance`` below the brute-force result at that rank.
    """
    total = vectors.count()
    if total < 2:
        matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    else:
        search = _Search(*_plan_shards(vectors, total, shard_rows), k, tolerance)
        assigned = with_nearest_centroid(
            vectors.select("id", "features", "weights"), centre=search.centres
        )
        sharded = _with_shard(assigned, search)
        probes = map_batches(
            _repartition_by_shard(sharded, "id"), search.plan_visits, _PROBE_SCHEMA
        )
        matches = map_batches(
            _repartition_by_shard(probes, "visitor", "id"),
            search.answer_visits,
            _MATCH_SCHEMA,
        )
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    ranked = matches.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )
    return ranked.select("id", F.col("place").cast("long"), "neighbour", "similarity")


def _plan_shards(
    vectors: DataFrame, total: int, shard_rows: int
) -> tuple[Centres, np.ndarray]:
    """Fit centroids on a bounded sample and estimate the number of shards each cell needs."""
    num_cells = min(max(total // shard_rows, _MIN_CELLS), math.isqrt(total), _MAX_CELLS)
    sample = sample_vectors(vectors, total, num_cells * _SAMPLES_PER_CELL)
    centroids = Centres.fit(sample, num_cells)
    sample_counts = np.bincount(
        centroids.remoteness(sample).argmin(axis=1), minlength=centroids.count
    )
    return centroids, sample_counts * total // (sample.num_rows * shard_rows) + 1


def _with_shard(vectors: DataFrame, search: "_Search") -> DataFrame:
    cell = F.col("centre").cast("int")
    first_shard = F.get(typed_literal(search.first_shard.tolist(), "array<long>"), cell)
    num_shards = F.get(typed_literal(search.shards.tolist(), "array<long>"), cell)
    return vectors.withColumn("shard", first_shard + F.pmod(F.hash("id"), num_shards))


def _repartition_by_shard(df: DataFrame, *order_by: str) -> DataFrame:
    return df.repartition("shard").sortWithinPartitions("shard", *order_by)


@dataclass(frozen=True)
class _Search:
    """The two executor-side stages of the search. ``shards`` holds the number of shards per cell."""

    centres: Centres
    shards: np.ndarray
    k: int
    tolerance: float

    @property
    def first_shard(self) -> np.ndarray:
        return np.cumsum(self.shards) - self.shards

    def plan_visits(self, batches: Batches) -> Batches:
        """Route each vector to its home shard and, flagged as ``visitor``, to any that may hold better matches."""
        centroid_distances = self.centres.separation()
        for home_shard, shard_batches in _iter_sorted_groups(batches, "shard"):
            members = pa.Table.from_batches(shard_batches)
            thresholds = np.concatenate(
                [
                    scores[:, -1]
                    for _, _, scores in self._best(members, members.to_batches())
                ]
            )
            row, shard = self._promising(members, thresholds, centroid_distances)
            is_other_shard = shard != home_shard
            row = np.append(np.arange(members.num_rows), row[is_other_shard])
            shard = np.append(
                np.full(members.num_rows, home_shard), shard[is_other_shard]
            )
            for start in range(0, len(row), _QUERY_BATCH_SIZE):
                part = slice(start, start + _QUERY_BATCH_SIZE)
                probes = {
                    name: members[name].take(row[part])
                    for name in ("id", "features", "weights")
                }
                probes |= {
                    "to_beat": thresholds[row[part]],
                    "shard": shard[part],
                    "visitor": shard[part] != home_shard,
                }
                yield from pa.table(probes).to_batches()

    def answer_visits(self, probes: Batches) -> Batches:
        """Match each shard's probes against its members. Members sort first and are buffered; the rest are streamed."""
        for _, shard_batches in _iter_sorted_groups(probes, "shard"):
            for is_visitor, queries in _iter_sorted_groups(shard_batches, "visitor"):
                if not is_visitor:
                    members = pa.Table.from_batches(queries)
                    queries = members.to_batches()
                    member_ids = members["id"].to_numpy()
                for chunk, nearest, scores in self._best(members, queries):
                    row, rank = np.nonzero(
                        scores
                        > (
                            chunk["to_beat"].to_numpy()[:, None]
                            if is_visitor
                            else -np.inf
                        )
                    )
                    columns = [
                        chunk["id"].take(row),
                        member_ids[nearest[row, rank]],
                        np.minimum(scores[row, rank], 1),
                    ]
                    yield pa.record_batch(
                        columns, names=["id", "neighbour", "similarity"]
                    )

    def _promising(
        self, members: pa.Table, thresholds: np.ndarray, separation: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (member row, shard) pairs whose cell may beat the row's threshold by more than the tolerance."""
        radius = np.sqrt(2 * np.clip(1 - thresholds - self.tolerance, 0, 2))[:, None]
        sq_dists = self.centres.remoteness(members)
        own_cell = members["centre"][0].as_py()
        # Distance to a cell boundary = difference in squared distances / (2 * distance between the centroids).
        row, cell = np.nonzero(
            (sq_dists - sq_dists[:, [own_cell]] <= 2 * separation[own_cell] * radius)
            & (radius > 0)
        )
        counts = self.shards[cell]
        shard_offsets = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return (
            np.repeat(row, counts),
            np.repeat(self.first_shard[cell], counts) + shard_offsets,
        )

    def _best(
        self, members: pa.Table, queries: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield query chunks with their top ``k`` member rows and similarities, excluding self and padded with -inf."""
        candidates = SparseRows.of(members)
        member_ids = members["id"].to_numpy()
        for batch in queries:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                similarity = SparseRows.of(chunk).dot(candidates)
                similarity[chunk["id"].to_numpy()[:, None] == member_ids] = -np.inf
                yield chunk, *_pop_top_k(similarity, self.k)


def _pop_top_k(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` largest entries, setting them to -inf in place."""
    rows = np.arange(len(matrix))
    columns = np.zeros((len(rows), k), np.int64)
    values = np.zeros((len(rows), k))
    for rank in range(k):
        columns[:, rank] = matrix.argmax(axis=1)
        values[:, rank] = matrix[rows, columns[:, rank]]
        matrix[rows, columns[:, rank]] = -np.inf
    return columns, values


def _iter_sorted_groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group batches by a sorted column, yielding each value with its rows without buffering them."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in itertools.pairwise(
            [*np.flatnonzero(group_start_mask(batch, [column])), batch.num_rows]
        )
    )
    return itertools.groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())
