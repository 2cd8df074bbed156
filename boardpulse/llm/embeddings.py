"""Near-duplicate vector detection using multi-probe search over spherical k-means cells.

A similar pair can straddle a cell boundary, so each vector is assigned to several of its nearest cells.
The probe count is calibrated so that pairs exactly at the threshold share a cell with the target recall.
Vectors are compared block by block, each pair is emitted only from its first shared cell, and oversized
cells are sharded across tasks.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.corpus import bounded_sample
from boardpulse.llm.linking import (
    Links,
    assign_duplicate_classes,
    build_distinct_nodes,
    find_tile_links,
    replicate_to_tiles,
)
from boardpulse.llm.skew import add_row_id_and_salt
from boardpulse.llm.text import lengths_to_offsets
from boardpulse.primitives.joins import lookup_join
from boardpulse.primitives.tasks import Batches, map_batches
from boardpulse.workspace import materialize

_CELL_KEY = ("space", "cell")
_DIGEST_BYTES = 16
_SAMPLES_PER_CELL = 16
_MIN_SAMPLE_SIZE = 2048
_HOLDOUT_SIZE = 4096
_KMEANS_ITERATIONS = 8
_DOT_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells, shards and blocks.

    One centroid is fitted per ``cell_rows`` vectors of the largest label. The training sample holds at most
    ``sample_values`` scalar values, which also caps the centroid count; all vectors are then assigned to cells.
    A holdout of up to 4,096 additional vectors calibrates the probe count for ``target_recall``.
    Oversized cells are split into shards of about ``shard_values`` scalar values, and a task holds two shards.
    A vector is shuffled once per shard of its cell, so shards are larger than the ``block_rows`` blocks used
    for matrix multiplication.
    """

    target_recall: float = 0.99
    cell_rows: int = 64
    block_rows: int = 1024
    shard_values: int = 1 << 20
    sample_values: int = 1 << 24


@dataclass(frozen=True)
class Cells:
    """Unit-length centroids and the number of nearest cells each vector is assigned to."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, threshold: float, target_recall: float
    ) -> "Cells":
        """Fit spherical k-means on unit vectors and calibrate the probe count on synthetic pairs at the threshold.

        The pairs are generated from holdout vectors. Training vectors pull centroids towards themselves,
        so they would underestimate the probes needed for the rest of the table.
        """
        if num_cells == 1:
            return cls(sample[:1], 1)
        rng = np.random.default_rng(0)
        holdout, sample = np.split(
            rng.permutation(sample), [min(_HOLDOUT_SIZE, len(sample) // 2)]
        )
        centroids = sample[rng.choice(len(sample), num_cells, replace=False)]
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums,
                np.concatenate(
                    [
                        block.argmax(axis=1)
                        for block in _compute_centroid_similarities(sample, centroids)
                    ]
                ),
                sample,
            )
            centroids = np.where(
                sums.any(axis=1, keepdims=True), _l2_normalize(sums), centroids
            )
        noise = rng.normal(size=holdout.shape)
        orthogonal = _l2_normalize(
            noise - (noise * holdout).sum(axis=1, keepdims=True) * holdout
        )
        perturbed = threshold * holdout + math.sqrt(1 - threshold**2) * orthogonal
        min_probes = np.concatenate(
            [
                *map(
                    _min_probes_required,
                    _compute_centroid_similarities(holdout, centroids),
                    _compute_centroid_similarities(perturbed, centroids),
                )
            ]
        )
        # Add a margin of two standard errors so that sampling noise doesn't push recall below the target.
        quantile = min(
            1,
            target_recall
            + 2 * math.sqrt(target_recall * (1 - target_recall) / len(min_probes)),
        )
        return cls(centroids, int(np.quantile(min_probes, quantile, method="higher")))

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's ``probes`` nearest cells, sorted by id."""
        blocks = _compute_centroid_similarities(-vectors, self.centres)
        return np.concatenate(
            [
                np.sort(np.argpartition(block, self.probes - 1)[:, : self.probes])
                for block in blocks
            ]
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (true for the row with that id). Similarities are computed in
    double precision, so there are no false positives; about ``1 - target_recall`` of the links closest to the
    threshold may be missed.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Identical vectors, including duplicate
    rows, always are. A null id is never the ``component_id`` of a component that has a non-null id. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.substring(
        F.unhex(F.sha2(F.to_json(F.struct("label", vector)), 256)), 1, _DIGEST_BYTES
    )
    # "space" is the blocking key: only vectors with the same label and dimension are compared.
    keys = embeddings.select(
        "vec_id",
        F.when(is_valid, digest),
        F.xxhash64("label", F.size(vector)),
        F.size(vector),
    )
    rows = add_row_id_and_salt(keys.toDF("id", "digest", "space", "width"))
    nodes = build_distinct_nodes(rows, "space", "width")

    vectors = embeddings.filter(is_valid).select(
        "label", vector.alias("vector"), digest.alias("digest")
    )
    cells = _fit_cells(vectors, nodes, threshold, settings)
    assignments = _assign_cells(vectors, nodes, cells).withColumn(
        "cell", F.explode("cells")
    )
    cell_sizes = assignments.groupBy(*_CELL_KEY).agg(F.count("*").alias("crowd"))
    oversized_cells = materialize(
        cell_sizes.filter(F.col("crowd") > settings.block_rows)
    )
    shard_rows = F.greatest(
        F.lit(settings.block_rows), settings.shard_values / F.size("vector")
    )
    tiles = replicate_to_tiles(
        lookup_join(assignments, oversized_cells, _CELL_KEY, "node"),
        F.ifnull("crowd", F.lit(1)),
        shard_rows,
    ).drop("crowd")
    tile_links = find_tile_links(
        tiles,
        [*_CELL_KEY, "low", "high"],
        lambda tile: _find_similar_pairs(tile, threshold, settings.block_rows),
    )
    result = assign_duplicate_classes(rows.drop("space", "width"), nodes, tile_links)
    return result.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )


def _fit_cells(
    vectors: DataFrame, nodes: DataFrame, threshold: float, settings: CellSettings
) -> Cells:
    space_stats = nodes.groupBy("space").agg(
        F.count("*").alias("vectors"), F.max("width").alias("width")
    )
    largest = space_stats.agg(F.max(F.struct("vectors", "width"))).first()[0]
    if largest is None:
        return Cells(np.ones((1, 1)), 1)
    target_cells = math.ceil(largest.vectors / settings.cell_rows)
    max_rows = max(1, settings.sample_values // largest.width)
    same_dim_vectors = (
        vectors.filter(F.size("vector") == largest.width)
        .select("label", "vector")
        .distinct()
    )
    train_size = min(max(target_cells * _SAMPLES_PER_CELL, _MIN_SAMPLE_SIZE), max_rows)
    total = nodes.filter(F.col("width") == largest.width).count()
    sample = bounded_sample(
        same_dim_vectors,
        train_size + _HOLDOUT_SIZE,
        *same_dim_vectors.columns,
        total=total
    )
    num_cells = min(
        target_cells, math.ceil(min(sample.num_rows, train_size) / _SAMPLES_PER_CELL)
    )
    return Cells.fit(
        _to_normalized_matrix(sample["vector"], largest.width),
        num_cells,
        threshold,
        settings.target_recall,
    )


def _assign_cells(vectors: DataFrame, nodes: DataFrame, cells: Cells) -> DataFrame:
    """Return each node with its ``vector`` and nearest ``cells``. This is the only materialized copy of the vectors."""
    distinct_vectors = vectors.groupBy("digest").agg(F.first("vector").alias("vector"))
    node_vectors = distinct_vectors.join(nodes, "digest", "left").select(
        "node", "copies", "space", "vector"
    )

    def append_cells(batches: Batches) -> Batches:
        for batch in batches:
            nearest = cells.nearest(
                _to_normalized_matrix(batch["vector"], cells.centres.shape[1])
            ).astype(np.int32)
            offsets = lengths_to_offsets(np.full(len(nearest), cells.probes))
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    return materialize(
        map_batches(
            node_vectors,
            append_cells,
            node_vectors.withColumn("cells", F.lit(None).cast("array<int>")).schema,
        )
    )


def _find_similar_pairs(tile: pa.Table, threshold: float, block_rows: int) -> Links:
    """Yield the similar pairs for each pair of blocks in a tile, skipping those that share a lower-numbered cell."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    vectors = _to_normalized_matrix(tile["vector"], len(tile["vector"][0]))
    shard = tile["shard"].to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(tile.num_rows, -1)
    left_blocks, right_blocks = (
        _split_into_blocks(np.flatnonzero(shard == shard_id), block_rows)
        for shard_id in (low, high)
    )
    block_pairs = (
        itertools.combinations_with_replacement(left_blocks, 2)
        if low == high
        else itertools.product(left_blocks, right_blocks)
    )
    for left, right in block_pairs:
        is_similar = vectors[left] @ vectors[right].T >= threshold
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        a, b = left[rows], right[columns]
        for probe_cells in cells.T:
            shares_earlier_cell = (probe_cells[a] < cell) & (
                probe_cells[a, None] == cells[b]
            ).any(axis=1)
            a = a[~shares_earlier_cell]
            b = b[~shares_earlier_cell]
        yield a, b


def _min_probes_required(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the minimum probe count at which each pair shares a cell, given both vectors' centroid similarities."""
    ranks = [
        np.argsort(np.argsort(-similarities, axis=1), axis=1)
        for similarities in (first, second)
    ]
    return np.maximum(*ranks).min(axis=1) + 1


def _split_into_blocks(rows: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _compute_centroid_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between unit vectors and all centroids, in batches to bound memory use."""
    return (
        block @ centroids.T
        for block in _split_into_blocks(
            vectors, max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
        )
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows.

    Vectors of another dimension are zero-padded or summed by index modulo ``dim``, which only affects cell assignment.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest absolute component first so that squaring doesn't overflow.
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    if (lengths != dim).any():
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        values = np.bincount(
            row_idx * dim + (np.arange(len(values)) - starts[row_idx]) % dim,
            values,
            len(lengths) * dim,
        )
    return _l2_normalize(values.reshape(-1, dim))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
