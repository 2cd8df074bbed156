"""Deterministic k-means over sparse vectors, independent of row order and partitioning.

MLlib's initialization depends on both, and it may leave a cluster empty.
"""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal
from boardpulse.primitives.aggregates import count_by
from boardpulse.primitives.vectors import (
    Centres,
    SparseRows,
    sample_vectors,
    with_nearest_centroid,
)
from boardpulse.workspace import materialize

SAMPLE_ROWS = 4096

_RESTARTS = 10
_MAX_ITERATIONS = 30
# Clustering has converged when at most this fraction of vectors is closer to another cluster's centroid.
_CONVERGENCE_TOLERANCE = 0.002
# Round distances because further digits would depend on the floating-point summation order.
_DIGITS = 12


def k_means(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Assign each ``id`` to one of ``k`` non-empty clusters, returning ``cluster`` and ``distance`` to its centroid.

    Clusters are numbered from 0 in order of their smallest id. There are fewer than ``k`` only if there
    are fewer than ``k`` distinct vectors. Centroids are initialized from a bounded sample, then refined
    with Lloyd's algorithm over all vectors. Warns if the algorithm does not converge.
    """
    hashed = vectors.select(
        F.xxhash64("features", "weights").alias("id"), "features", "weights"
    )
    total, distinct_cnt = hashed.agg(
        F.count("*"), F.approx_count_distinct("id")
    ).first()
    if not total:
        return vectors.select(
            "id", F.lit(0).cast("long").alias("cluster"), F.lit(0.0).alias("distance")
        )
    # Sample half from all rows to reflect frequency, and half from distinct vectors so common ones don't dominate.
    weighted_sample = sample_vectors(
        vectors.select(*hashed.columns), total, sample_rows // 2
    )
    distinct_sample = sample_vectors(hashed.distinct(), distinct_cnt, sample_rows // 2)
    centroids = Centres.fit(
        pa.concat_tables([weighted_sample, distinct_sample], promote_options="default"),
        k,
        _RESTARTS,
    )
    assigned = materialize(
        with_nearest_centroid(vectors, centre=_run_lloyd(vectors, centroids))
    )
    min_ids = dict(assigned.groupBy("centre").agg(F.min("id")).collect())
    cluster = (
        F.array_position(
            typed_literal(sorted(min_ids, key=min_ids.get), "array<long>"),
            F.col("centre"),
        )
        - 1
    )
    return _with_distance(assigned).select("id", cluster.alias("cluster"), "distance")


def _run_lloyd(vectors: DataFrame, centroids: Centres) -> Centres:
    """Run Lloyd's algorithm until it converges, would leave a cluster empty or reaches the iteration limit."""
    means, reassigned_fraction = _run_lloyd_iteration(vectors, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        next_means, reassigned_fraction = _run_lloyd_iteration(
            vectors, means, centroids
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return centroids
        if len(np.unique(next_means.points.row)) < next_means.count:
            break
        centroids, means = means, next_means
    warnings.warn(
        f"the clusters didn't settle: {reassigned_fraction:.1%} of the vectors are nearer to another mean"
    )
    return centroids


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: Centres, prev_centroids: Centres
) -> tuple[Centres, float]:
    """Return the updated centroids and the fraction of vectors reassigned relative to ``prev_centroids``."""
    assigned = with_nearest_centroid(vectors, centre=centroids, previous=prev_centroids)
    entries = assigned.select(
        "centre", "previous", F.posexplode(F.arrays_zip("features", "weights"))
    )
    is_first_entry = F.col("pos") == 0
    sums = entries.groupBy("centre", "col.features").agg(
        _deterministic_sum(F.col("col.weights")).cast("double"),
        F.count_if(is_first_entry),
        F.count_if(is_first_entry & (F.col("centre") != F.col("previous"))),
    )
    cluster, feature, weight, member_cnt, reassigned_cnt = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    means = SparseRows.of_entries(
        centroids.count,
        cluster,
        feature,
        weight / np.bincount(cluster, member_cnt)[cluster],
    )
    return Centres(means), reassigned_cnt.sum() / member_cnt.sum()


def _explode_features(assigned: DataFrame) -> DataFrame:
    return assigned.select(
        "id",
        "centre",
        F.inline(F.arrays_zip("features", "weights")).alias("feature", "weight"),
    )


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    sums = (
        _explode_features(assigned)
        .groupBy("centre", "feature")
        .agg(_deterministic_sum(F.col("weight")).alias("weight"))
    )
    mean = F.col("weight").cast("double") / F.col("cnt")
    cluster_sizes = F.broadcast(count_by(assigned, "centre"))
    return sums.join(cluster_sizes, "centre").select(
        "centre", "feature", mean.alias("mean")
    )


def _with_distance(assigned: DataFrame) -> DataFrame:
    """Compute Euclidean distances by adjusting the centroid's squared norm for the features present in each vector."""
    centroids = _compute_centroids(assigned)
    mean = F.col("mean")
    squared_norms = centroids.groupBy("centre").agg(
        _deterministic_sum(mean * mean).alias("whole")
    )
    distance = F.sqrt(F.col("whole") - F.col("covered") + F.col("present"))
    return (
        _explode_features(assigned)
        .join(centroids, ["centre", "feature"])
        .groupBy("id", "centre")
        .agg(
            F.sum((F.col("weight") - mean) ** 2).alias("present"),
            _deterministic_sum(mean * mean).alias("covered"),
        )
        .join(F.broadcast(squared_norms), "centre")
        .select("id", "centre", F.round(distance, _DIGITS).alias("distance"))
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of summation order."""
    return F.sum(value.cast("decimal(26,22)"))
