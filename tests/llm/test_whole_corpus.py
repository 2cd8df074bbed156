"""Test queries with production settings against reference SQL or a direct computation on the same corpus."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardpulse.llm import queries
from boardpulse.llm.license_templates import PHRASES
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_by_id, compute_expected_components, tokenize


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_quality_verdicts_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.quality_verdicts(spark, medium_data),
        queries.QUALITY_VERDICTS_SQL,
        medium_data,
    )


def test_document_classes_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.document_classes(spark, medium_data),
        queries.DOCUMENT_CLASSES_SQL,
        medium_data,
    )


def test_source_mix_allocates_budget_by_weight_and_approximates_targets(
    spark, medium_data
):
    documents = read_parquet_rows(medium_data, "documents")
    mixed = collect_by_id(queries.source_mix(spark, medium_data))
    word_counts = {row["doc_id"]: len(tokenize(row["text"])) for row in documents}
    assert {doc_id: row["size"] for doc_id, row in mixed.items()} == word_counts
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in documents:
        source_sizes[row["source"]] += word_counts[row["doc_id"]]
        sampled_sizes[row["source"]] += mixed[row["doc_id"]]["taken"]
        targets[row["source"]] = mixed[row["doc_id"]]["target"]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    share = max(targets[source] / weights[source] for source in source_sizes)
    assert targets == pytest.approx(
        {
            source: min(share * weights[source], 2 * source_sizes[source])
            for source in source_sizes
        }
    )
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    assert sampled_sizes == pytest.approx(targets, abs=max(word_counts.values()))


def test_embedding_duplicates_match_all_pairs_comparison(spark, medium_data, tmp_path):
    rows = read_parquet_rows(medium_data, "embeddings")
    # The input vectors are far apart, so generate a near-duplicate and a distant noisy copy of each.
    originals = np.array([row["embedding"] for row in rows])
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [
            originals + rng.normal(0, noise * originals.std(), originals.shape)
            for noise in (0, 0.2, 0.7)
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = list(range(len(vectors)))
    labels = np.tile([row["label"] for row in rows], 3)
    embeddings = pa.table(
        {"vec_id": ids, "embedding": vectors.tolist(), "label": labels}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    edges = np.argwhere(
        np.triu((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels), 1)
    ).tolist()
    rows_by_id = collect_by_id(queries.embedding_duplicates(spark, str(tmp_path)))
    components = {
        vec_id: (row["component_id"], row["n_links"])
        for vec_id, row in rows_by_id.items()
    }
    assert len(edges) >= len(rows) and components == compute_expected_components(
        ids, edges
    )


def test_finds_all_license_phrase_occurrences_and_preserves_labels(spark, medium_data):
    documents = read_parquet_rows(medium_data, "documents")
    rows_by_id = collect_by_id(queries.license_labels(spark, medium_data))
    assert len(rows_by_id) == len(documents) and any(
        row["n_base"] for row in rows_by_id.values()
    )
    for document in documents:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (document["text"] or "").encode().lower().decode(),
        )
        matches = {
            start: label
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        row = rows_by_id[document["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
