import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardpulse.llm.embeddings import CellSettings, find_near_duplicate_vectors
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import collect_by_id, compute_expected_components, table

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_actual_and_expected(
    spark, vectors: np.ndarray, labels: np.ndarray, settings: CellSettings
) -> tuple[dict, dict]:
    """Return each vector's component id and link count, from the operator and from a brute-force comparison."""
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected = compute_expected_components(
        list(range(len(vectors))), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    df = table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS,
    )
    actual = collect_by_id(find_near_duplicate_vectors(df, settings=settings))
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in actual.items()
    )
    return {
        vec_id: (row["component_id"], row["n_links"]) for vec_id, row in actual.items()
    }, expected


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(9)
    base = l2_normalize(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosine = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.concatenate(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    )
    actual, expected = compute_actual_and_expected(
        spark, vectors, np.zeros(3000, int), CellSettings(cell_rows=16)
    )
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    assert sum(n_links for _, n_links in actual.values()) >= 0.97 * 2000


def test_meets_target_recall_on_table_much_larger_than_sample(spark, tmp_path):
    rng, n_pairs = np.random.default_rng(11), 50_000
    base = l2_normalize(rng.normal(size=(n_pairs, 64)))
    noise = rng.normal(size=(n_pairs, 64))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    vectors = np.concatenate(
        [base, 0.9301 * base + np.sqrt(1 - 0.9301**2) * orthogonal]
    )
    ids = np.arange(2 * n_pairs)
    embeddings = pa.table(
        {"vec_id": ids, "embedding": list(vectors), "label": ids % n_pairs % 3}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet", row_group_size=10_000)
    matches = (
        find_near_duplicate_vectors(spark.read.parquet(str(tmp_path)))
        .where("n_links > 0")
        .toPandas()
    )
    assert (matches["component_id"] == matches["vec_id"] % n_pairs).all()
    recall = len(matches) / len(ids)
    assert recall >= CellSettings().target_recall


@pytest.mark.parametrize("block_rows", [32, 7])
def test_skewed_cell_split_into_shards_and_blocks_counts_each_link_once(
    spark, block_rows
):
    rng = np.random.default_rng(10)
    cluster = rng.normal(size=16) + rng.normal(0, 0.25, (300, 16))
    vectors = rng.permutation(
        np.concatenate(
            [cluster, cluster[:3].repeat(40, axis=0), rng.normal(size=(300, 16))]
        )
    )
    settings = CellSettings(
        target_recall=1, block_rows=block_rows, shard_values=32 * 16
    )
    actual, expected = compute_actual_and_expected(
        spark, vectors, rng.integers(2, size=len(vectors)), settings
    )
    assert actual == expected


def test_invalid_vectors_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    unlinked = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unlinked += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [-1.0, 0.0], 1),
    ]
    linked = [
        (5, [1e300, 0.0], 1),
        (6, [1e-300, 0.0], 1),
        *[(7, [1.0, 0.1], 1)] * 2,
        (None, [2.0, 0.0], 1),
    ]
    linked_3d = [(40, [1.0, 0.0, -1.0], 1), (41, [1.0, 0.1, -1.0], 1)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            table(spark, unlinked + linked + linked_3d, EMBEDDINGS)
        )
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in unlinked]
        + [(vec_id, 4, 5, vec_id == 5) for vec_id, _, _ in linked]
        + [(40, 1, 40, True), (41, 1, 40, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDINGS)).count() == 0
