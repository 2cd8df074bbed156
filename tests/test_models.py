"""Tests that validate the models against brute-force results, held-out data and injected effects."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.models import causes, effects, forecast, profiles, scrap, suggestion
from boardpulse.plans import models, sql
from boardpulse.plans.models import CUTOFF
from boardpulse.sources.dataset import Dataset
from boardpulse.workspace import materialize
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from tests.datasets import REPORTS, at, make_df, seconds


def compute_failure_shares(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the IDs, report counts and failure shares of machines with at least 20 reports."""
    counts = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT machine_id, failure_id, count(*) AS cnt FROM fault_parts GROUP BY ALL"
        )
        .df()
    )
    count_matrix = counts.pivot(
        index="machine_id", columns="failure_id", values="cnt"
    ).fillna(0)
    count_matrix = count_matrix[count_matrix.sum(axis=1) >= 20]
    totals = count_matrix.sum(axis=1).to_numpy()
    return list(count_matrix.index), totals, count_matrix.to_numpy() / totals[:, None]


def make_reports_df(spark, counts: dict[tuple[int, int], int]):
    pairs = Counter(counts).elements()
    return make_df(
        spark,
        REPORTS,
        [
            (report_id, *pair, 0, 0, at("2024-03-01"))
            for report_id, pair in enumerate(pairs)
        ],
    )


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_similar_machines_approximate_exact_nearest_neighbours(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    ids, _, shares = compute_failure_shares(data_dir)
    unit_vectors = shares / np.linalg.norm(shares, axis=1, keepdims=True)
    similarity_matrix = unit_vectors @ unit_vectors.T - 2 * np.eye(len(ids))
    actual = collect_sorted_rows(models.similar_machines(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (machine, rank) for machine in ids for rank in (1, 2, 3)
    ]
    for machine, rank, neighbour, similarity in actual:
        exact_similarities = similarity_matrix[ids.index(machine)]
        assert similarity == pytest.approx(exact_similarities[ids.index(neighbour)])
        assert similarity >= np.sort(exact_similarities)[-rank] - 0.02


def test_similar_machines_returns_all_eligible_pairs_for_small_input(spark):
    actual = collect_sorted_rows(
        profiles.find_similar_machines(
            make_reports_df(spark, {(1, 1): 20, (2, 2): 20, (3, 1): 19})
        )
    )
    assert actual == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


@pytest.mark.parametrize("dataset", ["small_data", "medium_data"])
def test_machine_clusters_have_low_within_cluster_variance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    ids, totals, shares = compute_failure_shares(data_dir)
    clusters = collect_sorted_rows(models.machine_profile_clusters(spark, data_dir))
    machines, counts, cluster_ids, distances = map(np.array, zip(*clusters))
    assert (list(machines), list(counts)) == (ids, list(totals))
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4, 5, 6]
    centroids = np.array(
        [shares[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 7)]
    )
    centroid_distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster_ids - 1], abs=1e-10
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids - 1).mean() >= 0.95
    assert (distances**2).sum() <= 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_one_cluster_per_profile_with_few_distinct_profiles(spark):
    reports_df = make_reports_df(
        spark, {(5, 1): 10, (5, 2): 20, (3, 1): 20, (3, 2): 40, (4, 9): 21}
    )
    assert collect_sorted_rows(profiles.cluster_machines(reports_df)) == [
        (3, 60, 1, 0.0),
        (4, 21, 2, 0.0),
        (5, 30, 1, 0.0),
    ]


def test_clustering_distinguishes_profiles_by_one_rare_failure(spark):
    counts = {(machine, failure): 2 for machine in range(8) for failure in range(256)}
    reports_df = make_reports_df(
        spark, counts | {(machine, 1000 + machine): 1 for machine in range(8)}
    )
    assert {
        row[2] for row in collect_sorted_rows(profiles.cluster_machines(reports_df))
    } == {1, 2, 3, 4, 5, 6}


def test_clustering_separates_disjoint_profiles_with_imbalanced_groups(spark):
    rng, counts = random.Random(4), {}
    for machine in range(400):
        counts |= {(machine, failure): rng.randint(1, 2) for failure in range(256)}
    for machine in range(1000, 1180):
        counts |= {
            (machine, 1000 * (1 + machine % 3) + failure): 1 for failure in range(60)
        }
    groups_by_cluster = defaultdict(set)
    for machine, _, cluster_id, _ in collect_sorted_rows(
        profiles.cluster_machines(make_reports_df(spark, counts))
    ):
        groups_by_cluster[cluster_id].add(machine % 3 if machine >= 1000 else "large")
    assert len(groups_by_cluster) == 6 and all(
        len(groups) == 1 for groups in groups_by_cluster.values()
    )


def test_factors_match_python_reference_implementation(spark, awkward_data):
    runs = connect_duckdb(awkward_data).sql(f"""
        WITH {sql.REPORTS}, {sql.RUNS}
        SELECT machine_id, board_type, boards_made, (
            SELECT count(*) FROM reports r
            WHERE r.machine_id = c.machine_id AND event_time >= started_at AND event_time < ended_at
        )
        FROM closed_runs c, period WHERE boards_made > 0 AND started_at >= first_at AND ended_at <= last_at
    """).fetchall()
    factors = [{}, defaultdict(lambda: 1.0)]
    sums = [{}, {}]
    for dim in [0, 1] * 20:
        sums[dim] = defaultdict(lambda: np.zeros(3))
        for run in runs:
            sums[dim][run[dim]] += (
                run[2],
                run[3],
                run[2] * factors[1 - dim][run[1 - dim]],
            )
        factors[dim] = {
            key: defects / exposure if exposure else 0.0
            for key, (_, defects, exposure) in sums[dim].items()
        }
    expected = [
        (kind, str(key), int(boards), int(defects), float(factors[dim][key]))
        for dim, kind in enumerate(["machine", "board_type"])
        for key, (boards, defects, _) in sums[dim].items()
    ]
    data = Dataset(spark, awkward_data)
    fitted_df = effects.fit_machine_and_board_factors(data.reports(), data.runs())
    assert_same_rows(collect_sorted_rows(fitted_df), sort_rows(expected))


def test_suggestions_outperform_most_frequent_failure_baseline(spark, medium_data):
    baseline_sql = (
        f"SELECT mode(failure_id) FROM fault_parts WHERE rated_at < '{CUTOFF}'"
    )
    [(baseline_failure,)] = connect_duckdb(medium_data).sql(baseline_sql).fetchall()
    rows = collect_sorted_rows(models.failure_type_suggestion(spark, medium_data))
    assert len(rows) >= 1000
    assert sum(row[1] == row[2] for row in rows) >= 1.5 * sum(
        row[1] == baseline_failure for row in rows
    )


def test_suggestions_fall_back_from_cell_to_machine_to_plant(spark):
    train_rows = (
        [(1, 7, 0, 0)] * 5
        + [(1, 8, 1, y) for y in range(9)]
        + [(1, 7, 3, 3)]
        + [(2, 9, 0, 0)] * 30
    )
    holdout_rows = [(1, 0, 0, 0), (1, 0, 3, 3), (1, 0, 5, 5), (3, 0, 0, 0)] * 20
    rows = [(*row, at("2024-03-31 23:59:59")) for row in train_rows] + [
        (*row, at("2024-04-01")) for row in holdout_rows
    ]
    reports_df = make_df(
        spark, REPORTS, [(report_id, *row) for report_id, row in enumerate(rows)]
    )
    actual = collect_sorted_rows(suggestion.suggest_failures(reports_df, CUTOFF))
    assert [row[2] for row in actual] == [7, 8, 8, 9] * 20
    assert [row[3] for row in actual[:4]] == pytest.approx(
        [7.4 / 11, 3.6 / 7, 0.6, 30 / 45]
    )
    assert suggestion.suggest_failures(reports_df, dt.date(2024, 3, 1)).isEmpty()


def test_forecast_outperforms_last_week_baseline_without_data_leakage(
    spark, medium_data
):
    reports_df = Dataset(spark, medium_data).reports()
    rows = collect_sorted_rows(forecast.forecast_week(reports_df, CUTOFF))
    predicted, actual, last_week = np.array([row[3:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(last_week - actual).mean()
    train_only_forecast = collect_sorted_rows(
        forecast.forecast_week(
            reports_df.filter(F.col("event_time") < at(str(CUTOFF))), CUTOFF
        )
    )
    assert_same_rows(
        [row[:4] for row in train_only_forecast], [row[:4] for row in rows]
    )


def test_forecast_covers_every_known_machine_and_shift(spark, awkward_data):
    expected = connect_duckdb(awkward_data).sql(f"""
        WITH {sql.REPORTS}
        SELECT machine_id, target, slot, count(*) FILTER (shift_date = target AND shift = slot),
               count(*) FILTER (shift_date = target - 7 AND shift = slot)
        FROM reports, (SELECT DATE '{CUTOFF}' + CAST(range AS INTEGER) AS target FROM range(7)), range(1, 4) s(slot)
        GROUP BY ALL HAVING min(shift_date) < '{CUTOFF}'
    """)
    rows = collect_sorted_rows(models.shift_count_forecast(spark, awkward_data))
    assert [row[:3] + row[4:] for row in rows] == sort_rows(expected.fetchall())
    assert all(0 <= row[3] < float("inf") for row in rows)


def test_forecast_reproduces_constant_series_even_with_short_history(spark):
    for num_shifts in (4, 50):
        event_times = 2 * [
            at(str(CUTOFF)) - seconds(1 + 28800 * lag) for lag in range(num_shifts)
        ]
        rows = [
            (report_id, 1, 1, 0, 0, event_time)
            for report_id, event_time in enumerate(event_times)
        ]
        forecast_df = forecast.forecast_week(
            make_df(spark, REPORTS, rows), CUTOFF
        ).select("forecast")
        assert [
            value for (value,) in collect_sorted_rows(forecast_df)
        ] == pytest.approx([2.0] * 21)


def test_scrap_risk_meets_auc_and_calibration_targets_without_label_leakage(
    spark, medium_data
):
    board_tests_df = Dataset(spark, medium_data).board_tests()
    rows = collect_sorted_rows(models.scrap_prediction(spark, medium_data))
    pos_scores, neg_scores = (
        np.array([risk for _, label, risk in rows if label is target_label])
        for target_label in (True, False)
    )
    assert len(pos_scores) + len(neg_scores) >= 1000
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.75
    assert np.append(pos_scores, neg_scores).mean() == pytest.approx(
        len(pos_scores) / (len(pos_scores) + len(neg_scores)), abs=0.05
    )
    masked_df = board_tests_df.withColumn(
        "scrapped", F.when(F.col("tested_at") < at(str(CUTOFF)), F.col("scrapped"))
    )
    assert [
        row[2]
        for row in collect_sorted_rows(scrap.predict_scrap_risk(masked_df, CUTOFF))
    ] == pytest.approx([row[2] for row in rows])


@pytest.mark.parametrize("verdict", ["scrapped", "false", "CAST(NULL AS BOOLEAN)"])
def test_scrap_risk_scores_every_holdout_board_test(spark, awkward_data, verdict):
    board_tests_df = (
        Dataset(spark, awkward_data)
        .board_tests()
        .withColumn("scrapped", F.expr(verdict))
    )
    rows = collect_sorted_rows(scrap.predict_scrap_risk(board_tests_df, CUTOFF))
    holdout_df = (
        board_tests_df.filter(F.col("tested_at") >= at(str(CUTOFF)))
        .select("test_id", "scrapped")
        .distinct()
    )
    assert [row[:2] for row in rows] == collect_sorted_rows(holdout_df)
    assert all(0 <= risk <= 1 for *_, risk in rows)


def test_injected_causes_rank_first(spark):
    rng = random.Random(2)
    start = at("2024-03-01")
    rows = []
    board_tests = []

    def add_report(
        failure: int,
        day: int,
        machine: int | None = None,
        hour: int | None = None,
        cell=None,
    ) -> None:
        event_time = start + dt.timedelta(
            days=day, hours=rng.randrange(24) if hour is None else hour
        )
        rows.append(
            (
                len(rows),
                machine or rng.randrange(1, 9),
                failure,
                *(cell or rng.choices(range(8), k=2)),
                event_time,
            )
        )

    for day in range(42):
        for failure in [1, 2, 3, 4, 5, 6] * 20 + [7] * (40 - day):
            add_report(failure, day)
        high_temp_shift = (
            (rng.randrange(1, 9), rng.choice([0, 8, 16])) if day >= 28 else None
        )
        for machine, hour in [
            (machine, hour) for machine in range(1, 9) for hour in (0, 8, 16)
        ] * 3:
            readings = (
                rng.gauss(260 if (machine, hour) == high_temp_shift else 243, 4),
                100.0,
                15.0,
                60.0,
            )
            board_tests.append(
                (
                    len(board_tests),
                    machine,
                    start + dt.timedelta(days=day, hours=hour),
                    readings,
                    [],
                    None,
                )
            )
        for _ in range(12 if high_temp_shift else 0):
            add_report(1, day, machine=3)
            add_report(2, day, hour=20)
            add_report(3, day, cell=(0, 7))
            add_report(4, day, machine=rng.choice([5, 6, 7, 8]))
            add_report(5, day, machine=rng.choice([1, 3, 5, 7]))
            add_report(6, day, *high_temp_shift)
    machines_df = make_df(
        spark,
        schemas.MACHINES,
        [(machine, None, 8, 8, 1 + (machine > 4)) for machine in range(1, 9)],
    )
    open_runs = [
        (machine, machine, "AB"[machine % 2], start, None, 9) for machine in range(1, 9)
    ]
    runs_df = make_df(spark, schemas.PRODUCTION_RUNS, open_runs)
    context_dfs = machines_df, runs_df, make_df(spark, schemas.BOARD_TESTS, board_tests)
    ranking_df = materialize(
        causes.rank_causes(make_df(spark, REPORTS, rows), *context_dfs)
    )
    timestamp_outliers = [
        (-1, 1, 1, 0, 0, at("2038-01-19")),
        (-2, 1, 1, 0, 0, at("1970-01-20")),
    ]
    assert_same_rows(
        collect_sorted_rows(
            causes.rank_causes(
                make_df(spark, REPORTS, rows + timestamp_outliers), *context_dfs
            )
        ),
        collect_sorted_rows(ranking_df),
    )
    shares = (
        ranking_df.groupBy("failure_id", "dimension")
        .agg(F.min("excess_share"), F.sum("excess_share"))
        .collect()
    )
    assert all(
        min_share > 0 and total_share == pytest.approx(1)
        for _, _, min_share, total_share in shares
    )
    assert ranking_df.agg(F.max("place")).first()[0] > 20
    assert collect_sorted_rows(
        ranking_df.filter("place = 1 AND significant").select(
            "failure_id", "dimension", "cause"
        )
    ) == [
        (1, "machine", "3"),
        (2, "shift", "3"),
        (3, "board_area", "0,3"),
        (4, "site", "2"),
        (5, "board_type", "B"),
        (6, "solder_temp_c", "high"),
    ]


def test_cause_ranking_handles_edge_case_data(spark, awkward_data):
    ranking = models.root_cause_ranking(spark, awkward_data).collect()
    assert ranking and all(
        row.recent_cnt > row.expected_cnt and np.isfinite(row.score) for row in ranking
    )


def test_cause_ranking_has_few_false_positives_on_stationary_bursty_data(
    spark, empty_data
):
    rng, rows, empty_dataset = random.Random(5), [], Dataset(spark, empty_data)
    for _ in range(8000):
        burst = (
            1,
            rng.randrange(50),
            0,
            0,
            at("2024-01-01") + seconds(rng.randrange(70 * 86_400)),
        )
        rows += [(len(rows) + offset, *burst) for offset in range(rng.randint(1, 12))]
    reports_df = make_df(spark, REPORTS, rows)
    context_dfs = (
        empty_dataset.machines(),
        empty_dataset.runs(),
        empty_dataset.board_tests(),
    )
    significant_by_failure = dict(
        collect_sorted_rows(
            causes.rank_causes(reports_df, *context_dfs)
            .select("failure_id", "significant")
            .distinct()
        )
    )
    assert (
        len(significant_by_failure) > 10 and sum(significant_by_failure.values()) <= 1
    )
    assert causes.rank_causes(
        reports_df, *context_dfs, as_of=dt.date(2023, 12, 31)
    ).isEmpty()


def test_top_recheck_causes_cover_expected_dimensions(spark, large_data):
    top_causes_df = models.recheck_root_causes(spark, large_data).filter("place = 1")
    expected_dimensions = {
        "machine",
        "site",
        "shift",
        "board_area",
        "board_type",
        "solder_temp_c",
    }
    assert expected_dimensions <= {row.dimension for row in top_causes_df.collect()}


def test_scrap_risk_increases_with_finding_count_and_solder_temperature(
    spark, medium_data
):
    cases = [(243.0, 5), (243.0, 50), (243.0, 300), (268.0, 0), (280.0, 0)]
    holdout_rows = [
        (
            -1 - index,
            1,
            at("2024-04-10"),
            (solder_temp, 100.0, 15.0, 60.0),
            [(1, 0, 0)] * num_findings,
            None,
        )
        for index, (solder_temp, num_findings) in enumerate(cases)
    ]
    board_tests_df = (
        Dataset(spark, medium_data)
        .board_tests()
        .union(make_df(spark, schemas.BOARD_TESTS, holdout_rows))
    )
    risk_5_findings, risk_50_findings, risk_300_findings, risk_268c, risk_280c = (
        row[2]
        for row in collect_sorted_rows(
            scrap.predict_scrap_risk(board_tests_df, CUTOFF)
        )[4::-1]
    )
    assert (
        risk_5_findings < risk_50_findings < risk_300_findings and risk_268c < risk_280c
    )
