import itertools
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardpulse.llm import queries
from boardpulse.llm.forest import DIGITS, LSHForest
from boardpulse.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_similar_documents,
)
from boardpulse.llm.shingles import Shingles
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    compute_expected_components,
    make_random_text,
    table,
    tokenize,
)


def make_shingles(text: str | None) -> set:
    words = tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compute_all_pairs_classes(texts: dict[int, str | None]) -> dict:
    shingle_sets = sorted(
        ((make_shingles(text), doc_id) for doc_id, text in texts.items()),
        key=lambda x: len(x[0]),
    )
    edges = [
        (a_id, b_id)
        for (a, a_id), (b, b_id) in itertools.combinations(shingle_sets, 2)
        if a and 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return compute_expected_components(list(texts), edges)


def collect_actual_classes(df) -> dict:
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_id(df).items()
    }


def mutate_words(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", make_random_text(rng, 1)])
    return " ".join(words)


def test_clusters_chains_and_shared_passages_match_brute_force_with_small_shards(spark):
    rng = Random(11)
    base_text = make_random_text(rng, 120)
    passage = make_random_text(rng, 60)
    long_text = make_random_text(rng, 50_000)
    chain_words = make_random_text(rng, 400).split()
    boundary_words = make_random_text(rng, 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(mutate_words(rng, base_text, rng.randint(1, 3)) for _ in range(150)),
        *[base_text] * 60,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(f"{passage} {make_random_text(rng, rng.randint(5, 30))}" for _ in range(80)),
        *(" ".join(boundary_words[:length]) for length in (104, 84, 83)),
        *(
            long_text,
            mutate_words(rng, long_text, 100),
            "two words",
            "x " * 50,
            "x " * 9,
        ),
    ]
    rng.shuffle(texts)
    settings = JaccardSettings(forest=LSHForest(shard_rows=24), shard_shingles=10_000)
    result = find_similar_documents(make_documents_df(spark, texts), settings)
    assert collect_actual_classes(result) == compute_all_pairs_classes(
        dict(enumerate(texts))
    )


def test_query_matches_brute_force(spark, medium_data):
    documents = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = compute_all_pairs_classes(
        dict(zip(documents["doc_id"], documents["text"]))
    )
    assert (
        collect_actual_classes(queries.document_classes(spark, medium_data)) == expected
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    rng = Random(12)
    first, second, third = (make_random_text(rng, 100) for _ in range(3))
    expected = [
        (1, first, "a"),
        (4, second, None),
        (None, third, "a"),
        (7, None, "a"),
        (8, None, "a"),
        (2, "other", "a"),
    ]
    duplicates = [
        (1, first, "a"),
        (2, first, "b"),
        (3, f"{first} more", "a"),
        (None, second, "a"),
        (None, third, "a"),
    ]
    documents = table(spark, expected + duplicates)
    result = drop_near_duplicates(documents)
    assert result.dtypes == documents.dtypes
    assert collect_sorted_rows(result.select("doc_id", "text", "source")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_prefix_collision_rate_matches_independent_digits():
    rng, forest = Random(13), LSHForest()
    originals = [make_random_text(rng, 104).split() for _ in range(400)]
    texts = [" ".join(words[:length]) for words in originals for length in (104, 84)]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = forest.signatures(shingles.hashes(), shingles.counts)
    for depth in (1, 4, DIGITS):
        prefixes = signatures >> 8 * (DIGITS - depth)
        assert (prefixes[::2] == prefixes[1::2]).mean() == pytest.approx(
            0.8**depth, abs=0.015
        )


def test_prefix_is_shortened_only_as_required_by_observed_similarities():
    forest = LSHForest(target_recall=0.999)
    default_len, low_sim_len, high_sim_len = (
        forest.longest_prefix(histogram, DIGITS, 0.8)
        for histogram in ({}, {205: 10**6}, {250: 10**6})
    )
    assert default_len == low_sim_len == 6 and high_sim_len == DIGITS
    assert (1 - 0.8**6) ** forest.trees < 0.0005 < (1 - 0.8**7) ** forest.trees
