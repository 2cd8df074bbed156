"""Test primitives against brute-force results, using low thresholds to exercise their large-data code paths."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardpulse.primitives import timeline
from boardpulse.primitives.chains import sessionize_rows
from boardpulse.primitives.clustering import k_means
from boardpulse.primitives.components import connected_components, label_grid_components
from boardpulse.primitives.joins import lookup_join
from boardpulse.primitives.neighbours import nearest_neighbours
from boardpulse.primitives.numbering import with_dense_index, with_running_totals
from boardpulse.primitives.tasks import rebatch_by_group
from boardpulse.primitives.throttle import throttle
from boardpulse.session import temporary_settings
from tests.comparing import sort_rows, collect_sorted_rows
from tests.datasets import make_df

VECTOR_SCHEMA = "id long, features array<long>, weights array<double>"


@pytest.fixture
def rng():
    return random.Random(7)


def group_by_label(pairs) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return {frozenset(members) for members in members_by_label.values()}


def brute_force_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_vector_df(spark, matrix: np.ndarray):
    sparse_vectors = [
        ((np.flatnonzero(row) * 7 - 20).tolist(), row[row != 0].tolist())
        for row in matrix
    ]
    return make_df(
        spark,
        VECTOR_SCHEMA,
        [(vector_id, *vector) for vector_id, vector in enumerate(sparse_vectors)],
    )


def test_lookup_join_salts_hot_key_for_large_lookup_table(spark):
    skewed_key = F.when(F.col("id") < 2000, 7).when(F.col("id") >= 2100, F.col("id"))
    df = spark.range(4000).withColumn("key", skewed_key)
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        joined_df = lookup_join(
            df, lookup_df, ["key"], spread_by="id", broadcast_bytes=1000
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        row_partitions = collect_sorted_rows(
            joined_df.select("name", F.spark_partition_id())
        )
    assert (
        len({partition_id for name, partition_id in row_partitions if name == "7"}) == 8
    )


def test_lookup_join_supports_stream_with_large_lookup_table(spark, tmp_path):
    df = spark.range(50).withColumn("key", F.col("id") % 5)
    df.write.parquet(str(tmp_path / "rows"))
    lookup_df = spark.range(3).select(
        F.col("id").alias("key"), F.lit("known").alias("name")
    )
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    writer = lookup_join(
        stream_df, lookup_df, ["key"], spread_by="id", broadcast_bytes=0
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_dense_index_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(-60_000, 60_000, 3)
    indexed_rows = collect_sorted_rows(with_dense_index(df, "id"))
    assert sorted(index for _, index in indexed_rows) == list(range(40_000))
    assert indexed_rows == collect_sorted_rows(
        with_dense_index(df.repartition(3), "id")
    )


@pytest.mark.parametrize("slice_rows", [3, 40, 10_000])
def test_session_row_numbers_continue_across_slices(spark, rng, slice_rows):
    events = [(rng.randrange(3), rng.randrange(-300, 300)) for _ in range(400)] + [
        (1, 50)
    ] * 200
    rows = [
        (*event, row_id)
        for event, row_id in zip(
            events, rng.sample(range(-(2**61), 2**61), len(events))
        )
    ]
    expected, previous = [], None
    for key, ts, row_id in sorted(rows):
        if previous and previous[0] == key and ts - previous[1] <= 5:
            previous = (key, ts, previous[2], previous[3] + 1)
            expected.append((row_id, *previous[2:]))
        else:
            previous = (key, ts, row_id, 0)
    sessions_df = sessionize_rows(
        make_df(spark, "key long, at long, id long", rows), ["key"], 5, slice_rows
    )
    assert collect_sorted_rows(sessions_df) == sorted(expected)


def test_timeline_joins_match_brute_force(spark, rng):
    probes = [(rng.randrange(4), rng.randrange(-100, 100)) for _ in range(400)]
    events = [
        (rng.randrange(3), rng.randrange(-20, 20) * 4, rng.randrange(9))
        for _ in range(60)
    ]
    probes_df = make_df(spark, "key long, at long", probes)
    events_df = make_df(spark, "key long, at long, value long", events)

    def get_latest_value(key, ts):
        return max(
            (event[1:] for event in events if event[0] == key and event[1] <= ts),
            default=(None, None),
        )[1]

    expected = sort_rows(
        (*probe, probes.count(probe), get_latest_value(*probe)) for probe in set(probes)
    )
    assert (
        collect_sorted_rows(
            timeline.asof_join(probes_df, events_df, ["key"], "value", block=8)
        )
        == expected
    )

    def get_next_event_time(key, ts):
        return min(
            (
                event[1]
                for event in events
                if event[0] == key and ts <= event[1] <= ts + 3
            ),
            default=None,
        )

    expected = sort_rows((*probe, get_next_event_time(*probe)) for probe in probes)
    assert (
        collect_sorted_rows(
            timeline.asof_join_forward(probes_df, events_df, ["key"], horizon=3)
        )
        == expected
    )

    counts = defaultdict(int)
    for key, start, value in events:
        counts[value] += sum(
            probe[0] == key and start <= probe[1] < start + 1 + 5 * value
            for probe in probes
        )
    intervals_df = events_df.withColumns(
        {"start": F.col("at"), "end": F.col("at") + 1 + 5 * F.col("value")}
    )
    assert collect_sorted_rows(
        timeline.count_events_in_intervals(
            intervals_df, probes_df, ["key"], ["value"], block=8
        )
    ) == sorted(counts.items())


def test_join_next_event_per_kind_handles_dense_timeline(spark, rng):
    kinds = [0] * 60 + [1] * 30 + [2, 3]
    events = {
        (rng.choice([0] * 9 + [1]), rng.choice(kinds), rng.randrange(-1500, 1500))
        for _ in range(2000)
    }
    expected = {}
    for event, (key, kind, ts) in itertools.combinations(
        sorted(events, key=lambda event: event[2]), 2
    ):
        if key == event[0] and 0 < ts - event[2] <= 150:
            expected.setdefault((*event, kind), ts)
    pairs_df = timeline.join_next_event_per_kind(
        make_df(spark, "key long, kind long, at long", events), "key", "kind", 150
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, ts) for pair, ts in expected.items()
    )


def test_throttle_matches_sequential_scan(spark, rng):
    times_by_key = {
        0: range(-500, 1500),
        1: range(0, 3000, 7),
        2: [rng.randrange(5000) for _ in range(1500)],
        3: [rng.randrange(5000) for _ in range(25)],
        4: [159, 160, 168, 480],
        5: [3],
    }
    expected = []
    for key, times in times_by_key.items():
        for ts in sorted(times):
            if not expected or expected[-1][0] != key or ts >= expected[-1][1] + 10:
                expected.append((key, ts))
    events_df = make_df(
        spark,
        "key long, at long",
        [(key, ts) for key, times in times_by_key.items() for ts in times],
    )
    assert collect_sorted_rows(throttle(events_df, "key", quiet=10)) == expected


def test_rebatch_by_group_does_not_split_groups():
    keys = np.repeat(np.arange(8), [1, 30, 4, 4, 4, 2, 17, 1])
    chunks = list(
        rebatch_by_group(
            iter(pa.table({"key": keys}).to_batches(max_chunksize=4)),
            ["key"],
            chunk_rows=6,
        )
    )
    assert len(chunks) > 2
    assert [
        key for chunk in chunks for key in chunk["key"].to_pylist()
    ] == keys.tolist()
    assert sum(len(chunk["key"].unique()) for chunk in chunks) == 8


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_connected_components_handles_long_paths_stars_and_random_edges(
    spark, rng, task_edges
):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(140)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), task_edges
    )
    assert group_by_label(collect_sorted_rows(components_df)) == brute_force_components(
        edges
    )


def test_grid_components_connect_across_tile_corners(spark, rng):
    nodes = []
    for node in range(450):
        x, y, slot = (
            rng.randrange(-5, 5),
            rng.randrange(59, 69),
            rng.randrange(123, 133),
        )
        first, last = sorted(slot * 10 + rng.randrange(10) for _ in range(2))
        nodes.append((node, rng.randrange(3), x, y, slot, first, last, 1))
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations_with_replacement(nodes, 2)
        if a[1] == b[1]
        and abs(a[2] - b[2]) <= 1
        and abs(a[3] - b[3]) <= 1
        and max(a[5] - b[6], b[5] - a[6]) <= 10
    ]
    schema = "node long, board long, pos_x long, pos_y long, slot long, first long, last long, cnt long"
    actual = collect_sorted_rows(
        label_grid_components(make_df(spark, schema, nodes), "board", reach=10).select(
            "node", "component"
        )
    )
    assert len(actual) == len(nodes)
    assert group_by_label(actual) == brute_force_components(edges)


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_nearest_neighbours_match_brute_force_within_tolerance(spark, tolerance):
    np_rng = np.random.default_rng(3)
    counts = np_rng.poisson(
        30 * np_rng.dirichlet([0.4] * 12, 5)[np_rng.integers(5, size=900)]
    ).astype(float)
    counts[:300] = counts[0]
    counts = np.block(
        [[counts, np.zeros((900, 1))], [np.zeros((1, 12)), np.ones((1, 1))]]
    )
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -1)
    sorted_similarity = -np.sort(-similarity, axis=1)
    actual = collect_sorted_rows(
        nearest_neighbours(
            make_vector_df(spark, unit_vectors), 3, tolerance, shard_rows=40
        )
    )
    assert [row[:2] for row in actual] == list(
        itertools.product(range(len(unit_vectors)), (1, 2, 3))
    )
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    for vector_id, rank, neighbour_id, score in actual:
        assert score == pytest.approx(similarity[vector_id, neighbour_id], abs=1e-12)
        assert score >= sorted_similarity[vector_id, rank - 1] - tolerance - 1e-7


def test_k_means_converges_on_full_dataset_from_small_sample(spark):
    np_rng = np.random.default_rng(5)
    points = np.abs(
        np.eye(4)[np_rng.integers(4, size=600)] + np_rng.normal(0, 0.25, (600, 4))
    )
    points[points < 0.1] = 0
    vectors_df = make_vector_df(spark, points)
    actual = collect_sorted_rows(k_means(vectors_df, 4, sample_rows=40))
    assert actual == collect_sorted_rows(
        k_means(vectors_df.orderBy(F.desc("id")).repartition(3), 4, sample_rows=40)
    )
    labels = np.array([row[1] for row in actual])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row[2] for row in actual] == pytest.approx(
        distances[np.arange(600), labels].tolist()
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.99


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(1000).withColumn("value", F.col("id") % 7).repartition(5)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_totals(
            df, [F.desc("id")], total=F.col("value"), place=F.lit(1)
        )
    assert collect_sorted_rows(totals_df) == [
        (n, n % 7, sum(m % 7 for m in range(n, 1000)), 1000 - n) for n in range(1000)
    ]
