"""Sparse vectors, stored as rows of ``id``, ``features`` and ``weights``, and k-means clustering over them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.primitives.tasks import Batches, map_batches, extend_schema

_MAX_ITERATIONS = 30
_FEATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SparseRows:
    """``count`` sparse vectors in coordinate (COO) format: ``row``, ``feature`` and ``weight``, sorted by feature."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_entries(
        cls, count: int, row: np.ndarray, feature: np.ndarray, weight: np.ndarray
    ) -> "SparseRows":
        order = np.lexsort((row, feature))
        return cls(count, row[order], feature[order], weight[order])

    @classmethod
    def of(cls, vectors: pa.Table | pa.RecordBatch) -> "SparseRows":
        row = np.repeat(
            np.arange(vectors.num_rows),
            pc.list_value_length(vectors["features"]).to_numpy(),
        )
        feature, weight = (
            pc.list_flatten(vectors[name]).to_numpy()
            for name in ("features", "weights")
        )
        return cls.of_entries(vectors.num_rows, row, feature, weight)

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.row, self.weight**2, self.count)

    def dot(self, other: "SparseRows") -> np.ndarray:
        """Return the pairwise dot products with ``other``, accumulated over blocks of shared features."""
        shared_features = np.intersect1d(self.feature, other.feature)
        products = np.zeros((self.count, other.count))
        for start in range(0, len(shared_features), _FEATURE_BATCH_SIZE):
            block = shared_features[start : start + _FEATURE_BATCH_SIZE]
            products += self._dense(block) @ other._dense(block).T
        return products

    def means(self, labels: np.ndarray, num_groups: int) -> "SparseRows":
        """Return the mean vector of each group. Vectors labelled -1 are ignored."""
        is_labelled = labels[self.row] >= 0
        features, column = np.unique(self.feature[is_labelled], return_inverse=True)
        keys, key_idx = np.unique(
            column * num_groups + labels[self.row[is_labelled]], return_inverse=True
        )
        sums = np.bincount(key_idx, self.weight[is_labelled])
        sizes = np.bincount(labels[labels >= 0], minlength=num_groups)
        return SparseRows(
            num_groups,
            keys % num_groups,
            features[keys // num_groups],
            sums / sizes[keys % num_groups],
        )

    def _dense(self, features: np.ndarray) -> np.ndarray:
        entries = np.arange(
            self.feature.searchsorted(features[0]),
            self.feature.searchsorted(features[-1], "right"),
        )
        column = np.searchsorted(features, self.feature[entries])
        is_match = features[column] == self.feature[entries]
        matrix = np.zeros((self.count, len(features)))
        matrix[self.row[entries[is_match]], column[is_match]] = self.weight[
            entries[is_match]
        ]
        return matrix


@dataclass(frozen=True)
class Centres:
    """Sparse cluster centroids, each retaining every feature of the vectors in its cluster."""

    points: SparseRows

    @classmethod
    def fit(cls, sample: pa.Table, k: int, restarts: int = 1) -> "Centres":
        """Fit up to ``k`` centroids on a sample using k-means++ with a fixed seed. No cluster is empty."""
        vectors = SparseRows.of(sample)
        rng = np.random.default_rng(0)
        runs = [
            _refine_centroids(vectors, _init_centroids(vectors, k, rng))
            for _ in range(restarts)
        ]
        return cls(
            min(
                runs,
                key=lambda centroids: _relative_squared_distances(vectors, centroids)
                .min(axis=1)
                .sum(),
            )
        )

    @property
    def count(self) -> int:
        return self.points.count

    def remoteness(self, vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each vector's squared distance to each centroid, minus the vector's own squared norm."""
        return _relative_squared_distances(SparseRows.of(vectors), self.points)

    def separation(self) -> np.ndarray:
        """Return the pairwise Euclidean distances between centroids."""
        sq_dists = (
            _relative_squared_distances(self.points, self.points)
            + self.points.squared_lengths()[:, None]
        )
        return np.sqrt(np.maximum(sq_dists, 0))


def with_nearest_centroid(
    vectors: DataFrame, **centroids_by_column: Centres
) -> DataFrame:
    """Add a column for each named set of centroids, holding the index of each vector's nearest centroid."""

    def assign_centroids(batches: Batches) -> Batches:
        for batch in batches:
            for name, centroids in centroids_by_column.items():
                batch = batch.append_column(
                    name, pa.array(centroids.remoteness(batch).argmin(axis=1))
                )
            yield batch

    return map_batches(
        vectors, assign_centroids, extend_schema(vectors, *centroids_by_column)
    )


def sample_vectors(vectors: DataFrame, total: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` of the ``total`` vectors. Sampling is hash-based and therefore deterministic."""
    return (
        vectors.filter(F.pmod(F.xxhash64("id"), max(total, 1)) < sample_size)
        .toArrow()
        .sort_by("id")
    )


def _relative_squared_distances(
    vectors: SparseRows, centroids: SparseRows
) -> np.ndarray:
    return centroids.squared_lengths() - 2 * vectors.dot(centroids)


def _init_centroids(rows: SparseRows, k: int, rng: np.random.Generator) -> SparseRows:
    column = np.unique(rows.feature, return_inverse=True)[1]

    def squared_distances(seed: int) -> np.ndarray:
        """Return squared distances to the seed vector, summed so that an identical vector gives exactly 0."""
        seed_weights = np.bincount(column, rows.weight * (rows.row == seed))[column]
        overlap = np.bincount(rows.row, seed_weights**2, rows.count)
        return np.bincount(rows.row, (rows.weight - seed_weights) ** 2, rows.count) + (
            overlap[seed] - overlap
        )

    seeds = [rng.integers(rows.count)]
    min_sq_dists = squared_distances(seeds[0])
    while len(seeds) < k and min_sq_dists.any():
        seeds.append(rng.choice(rows.count, p=min_sq_dists / min_sq_dists.sum()))
        min_sq_dists = np.minimum(min_sq_dists, squared_distances(seeds[-1]))
    labels = np.full(rows.count, -1)
    labels[seeds] = np.arange(len(seeds))
    return rows.means(labels, len(seeds))


def _refine_centroids(vectors: SparseRows, centroids: SparseRows) -> SparseRows:
    """Run Lloyd's algorithm until it converges, would leave a cluster empty or reaches the iteration limit."""
    new_centroids, previous_labels = centroids, None
    for _ in range(_MAX_ITERATIONS):
        labels = _relative_squared_distances(vectors, new_centroids).argmin(axis=1)
        if not np.bincount(labels, minlength=new_centroids.count).all():
            break
        centroids = new_centroids
        if np.array_equal(labels, previous_labels):
            break
        new_centroids = vectors.means(labels, new_centroids.count)
        previous_labels = labels
    return centroids
