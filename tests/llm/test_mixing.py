from collections import Counter, defaultdict
from random import Random

import pytest

from boardpulse.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    build_mix_schedule,
    summarize_schedule,
)
from boardpulse.workspace import materialize
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table, tokenize

SETTINGS = MixSettings(budget_share=1.5, max_epochs=2)
WEIGHTS = {
    "B": 5,
    "a": 2,
    "a10": 1,
    "a2": 5,
    "empty": 2,
    "\uff5e": 1,
    "\U0001f600": 5,
    None: 2,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(8)
    doc_counts = {
        "B": 20,
        "a": 400,
        "a10": 150,
        "a2": 90,
        "\uff5e": 100,
        "\U0001f600": 3,
        None: 60,
    }
    texts = [
        ("x " * rng.randint(1, 60), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [
        (None, "empty"),
        ("", "empty"),
        *((text, "a") for text in EDGE_CASE_TEXTS),
    ]
    return [(doc_id, *entry) for doc_id, entry in enumerate(texts)]


@pytest.fixture(scope="module")
def turns(spark, rows):
    documents = table(spark, rows)
    return materialize(
        build_mix_schedule(
            documents, assign_cyclic_weights(documents, (5, 2, 1)), SETTINGS
        )
    )


def redistribute_budget(source_sizes: dict) -> dict:
    """Allocate the budget by weight, capping sources at their epoch limit and redistributing the excess."""
    targets, uncapped_sources = {}, set(source_sizes)
    while True:
        share = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            WEIGHTS[source] for source in uncapped_sources
        )
        over_cap = {
            source
            for source in uncapped_sources
            if share * WEIGHTS[source] > 2 * source_sizes[source]
        }
        if not over_cap:
            return targets | {
                source: share * WEIGHTS[source] for source in uncapped_sources
            }
        targets |= {source: 2 * source_sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


def test_source_totals_approximate_redistributed_targets(rows, turns):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(tokenize(text))
    targets = redistribute_budget(source_sizes)
    summary = summarize_schedule(turns).collect()
    assert sorted((row.doc_id, row.size) for row in summary) == [
        (row[0], len(tokenize(row[1]))) for row in rows
    ]
    for row in summary:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        -60 < sampled_sizes[source] - target < 60 + 0.01 * target
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < 60


def test_schedules_by_virtual_finish_time_until_budget_is_exhausted(rows, turns):
    schedule = turns.orderBy("position").collect()
    cumulative_sizes = defaultdict(int)
    budget = 1.5 * sum(len(tokenize(text)) for _, text, _ in rows)
    assert [entry.position for entry in schedule] == list(range(2 * len(rows)))
    for entry in schedule:
        cumulative_sizes[entry.source] += entry.size
        assert entry.finish == (
            pytest.approx(cumulative_sizes[entry.source] / entry.target)
            if entry.target
            else None
        )
        assert entry.in_mix == (
            sum(cumulative_sizes.values()) <= budget and entry.target > 0
        )
    finish_times = [entry.finish for entry in schedule if entry.target]
    assert finish_times == sorted(finish_times)


def test_mix_matches_schedule_regardless_of_partitioning(spark, rows, turns):
    documents = table(spark, rows[::-1]).repartition(7)
    mixed = mix_documents(
        documents,
        table(spark, list(WEIGHTS.items()), "source string, weight long"),
        SETTINGS,
    )
    assert mixed.dtypes == documents.dtypes
    assert (
        mixed.select("doc_id").collect()
        == turns.filter("in_mix").orderBy("position").select("doc_id").collect()
    )


def test_handles_duplicates_null_ids_missing_weights_and_oversized_budget(spark):
    weighted_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d " * 100_000, "s"),
        (None, None, "s"),
    ]
    documents = table(
        spark,
        [*weighted_rows, (2, "e", "unlisted"), (3, "f", "zero"), (4, "g", "unusable")],
    )
    source_weights = [
        ("s", 1.0),
        ("s", 2.0),
        ("zero", 0.0),
        ("unusable", float("nan")),
        ("absent", 9.0),
    ]
    mixed = mix_documents(
        documents,
        table(spark, source_weights, "source string, weight double"),
        MixSettings(5, 2),
    )
    assert collect_sorted_rows(mixed.select("doc_id", "text", "source")) == sort_rows(
        weighted_rows * 2
    )


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, [])
    assert (
        mix_documents(
            documents, assign_cyclic_weights(documents, (1,)), SETTINGS
        ).count()
        == 0
    )
