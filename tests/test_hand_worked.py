"""Tie-breaking and boundary tests using small synthetic datasets with hand-computed expected results."""

import datetime as dt

import pytest

from boardpulse.operators.sequences import find_shift_streaks
from boardpulse.plans import all_queries
from tests.comparing import (
    assert_same_rows,
    sort_rows,
    to_naive_utc,
    collect_sorted_rows,
)
from tests.datasets import REPORTS, at, make_df, seconds, write_dataset

DAY = dt.date(2024, 3, 1)
NOON = at("2024-03-01 12:00")
ONE_MICROSECOND = dt.timedelta(microseconds=1)


def make_report_rows(
    count: int, machine=1, failure=1, cell=(0, 0), time=NOON
) -> list[tuple]:
    return count * [(machine, failure, *cell, time)]


def make_board_row(
    test_id: int, time=NOON, machine=1, findings=(), scrapped=None, warp=None
) -> tuple:
    return (
        test_id,
        machine,
        time,
        (None, None, None, warp),
        findings and list(findings),
        scrapped,
    )


def minutes(count: float) -> dt.timedelta:
    return seconds(60 * count)


def days(count: int) -> dt.timedelta:
    return dt.timedelta(days=count)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], reports=(), **tables: list[tuple]
    ) -> None:
        data_dir = write_dataset(
            tmp_path,
            fault_parts=[(report_id, *row) for report_id, row in enumerate(reports)],
            **tables
        )
        assert_same_rows(
            collect_sorted_rows(all_queries()[query_name](spark, data_dir)),
            sort_rows(expected),
        )

    return assert_query_result


def test_pareto_failures_after_exactly_80_percent_are_not_vital(expect):
    reports = (
        make_report_rows(2, failure=9)
        + make_report_rows(6, failure=5)
        + make_report_rows(2, failure=7)
    )
    expected = [
        (1, 5, 6, 1, 0.6, True),
        (1, 7, 2, 2, 0.8, True),
        (1, 9, 2, 3, 1.0, False),
    ]
    expect("machine_failure_pareto", expected, reports)


def test_top_five_machines_break_ties_by_lowest_id(expect):
    reports = [
        row
        for machine in range(1, 7)
        for row in make_report_rows(1, machine, failure=8)
    ] + make_report_rows(1, 6, failure=3)
    expected = [
        (DAY, 2, 1, 6, "Six", 2, 3, 2 / 7),
        *((DAY, 2, machine + 1, machine, None, 1, 8, 1 / 7) for machine in range(1, 5)),
    ]
    expect(
        "worst_machines_per_shift", expected, reports, machines=[(6, "Six", 9, 9, None)]
    )


def test_weekly_trend_metrics_require_complete_windows(expect):
    reports = (
        make_report_rows(2)
        + make_report_rows(3, time=NOON + days(13))
        + make_report_rows(1, time=NOON + days(14))
    )
    metrics = [
        (2, None, None, 2),
        *[(0, None, None, 2)] * 5,
        (0, 2, None, 2),
        *[(0, 0, None, 2)] * 6,
    ]
    metrics += [(3, 3, 1.5, 5), (1, 4, None, 6)]
    expect(
        "failure_trend",
        [(1, DAY + days(day), *row) for day, row in enumerate(metrics)],
        reports,
    )


def test_lift_requires_at_least_ten_reports_and_twice_the_baseline_share(expect):
    machine_reports = (
        make_report_rows(10, 1, failure=1)
        + make_report_rows(9, 1, failure=2)
        + make_report_rows(11, 1, failure=3)
    )
    baseline_reports = make_report_rows(1, 2, failure=1) + make_report_rows(
        5, 2, failure=4
    )
    expect(
        "machine_failure_lift",
        [(1, 1, 10, 1 / 3, 1 / 6, 2.0), (1, 3, 11, 11 / 30, 0.0, None)],
        machine_reports + baseline_reports,
    )


def test_change_points_break_ties_by_earliest_date(expect):
    reports = (
        make_report_rows(1)
        + make_report_rows(4, time=NOON + days(1))
        + make_report_rows(1, time=NOON + days(2))
    )
    expect("machine_change_points", [(1, DAY + days(1), 3, 1.0, 2.5)], reports)


def test_zones_round_down_and_exclude_out_of_bounds_cells(expect):
    reports = (
        make_report_rows(1, cell=(2, 3))
        + make_report_rows(1, cell=(8, 6))
        + make_report_rows(2, failure=2, cell=(8, 6))
    )
    reports += (
        make_report_rows(1, cell=(9, 0))
        + make_report_rows(1, cell=(0, -1))
        + make_report_rows(1, machine=2)
    )
    expected = [
        (1, 0, 1, 1, 0.5, 2.0),
        (1, 3, 2, 1, 0.5, 2 / 3),
        (2, 3, 2, 2, 1.0, 4 / 3),
    ]
    expect("failure_zone_profile", expected, reports, machines=[(1, None, 9, 9, None)])


def test_defect_regions_connect_diagonally_but_not_through_cells_below_threshold(
    expect,
):
    reports = (
        make_report_rows(3, cell=(0, 1))
        + make_report_rows(4, cell=(1, 0))
        + make_report_rows(2, cell=(2, 0))
        + make_report_rows(3, cell=(3, 0))
    )
    expected = [
        (1, 0, 1, 3, 0, 1, 2, 7),
        (1, 1, 0, 4, 0, 1, 2, 7),
        (1, 3, 0, 3, 3, 0, 1, 3),
    ]
    expect("defect_regions", expected, reports, machines=[(1, None, 9, 9, None)])


def test_defect_rate_deduplicates_runs_and_prorates_boards_across_shifts(expect):
    run = (1, "A", at("2024-03-01 07:00"), at("2024-03-01 11:00"), 400)
    reports = make_report_rows(3, time=at("2024-03-01 08:00")) + make_report_rows(
        1, time=at("2024-03-01 16:00")
    )
    expected = [
        (1, DAY, 1, 100.0, 0, 0.0),
        (1, DAY, 2, 300.0, 3, 10.0),
        (1, DAY, 3, 0.0, 1, None),
    ]
    expect(
        "shift_defect_rate", expected, reports, production_runs=[(1, *run), (2, *run)]
    )


def test_board_type_uses_only_latest_run(expect):
    runs = [(1, 1, "old", NOON - days(1), None, 1), (2, 1, "A", NOON, None, 1)]
    runs += [(3, 1, " b ", NOON, NOON + minutes(5), 1)]
    reports = (
        make_report_rows(1, time=NOON - ONE_MICROSECOND)
        + make_report_rows(2)
        + make_report_rows(4, time=NOON + minutes(5))
    )
    expected = [(7, "OLD", 1, 1, 1), (7, "B", 1, 2, 1), (7, "UNKNOWN", 1, 4, 1)]
    expect(
        "board_type_site_statistics",
        expected,
        reports,
        production_runs=runs,
        machines=[(1, None, 9, 9, 7)],
    )


def test_findings_match_within_one_cell_and_thirty_minutes(expect):
    board_test = make_board_row(
        1, findings=[(1, 5, 5), (1, 5, 5), (2, 5, 5), (3, None, 5)]
    )
    reports = (
        make_report_rows(1, cell=(6, 4), time=NOON + minutes(30))
        + make_report_rows(1, cell=(5, 5))
        + make_report_rows(1, cell=(7, 5))
    )
    reports += make_report_rows(
        1, 1, 2, (5, 5), NOON - ONE_MICROSECOND
    ) + make_report_rows(1, 1, 2, (5, 5), NOON + minutes(30) + ONE_MICROSECOND)
    expect(
        "finding_agreement",
        [(1, 1, 1, 3, 2), (2, 1, 0, 2, 0)],
        reports,
        board_tests=[board_test, board_test],
    )


def test_scrap_share_counts_only_distinct_checked_boards(expect):
    board_tests = [make_board_row(1, scrapped=True, findings=[(1, 0, 0)])] * 2 + [
        make_board_row(2, scrapped=False),
        make_board_row(3, findings=None),
    ]
    expected = [(7, DAY, 2, 3, 1, 2, 1, 0.5), (None, DAY, 2, 1, 0, 0, 0, None)]
    expect(
        "shift_scrap_share",
        expected,
        board_tests=[*board_tests, make_board_row(4, machine=None)],
        machines=[(1, None, 9, 9, 7)],
    )


def test_catalog_audit_checks_grid_bounds_only_for_known_machines(expect):
    reports = (
        make_report_rows(1, cell=(9, 0))
        + make_report_rows(1, cell=(8, 8))
        + make_report_rows(1, machine=3, cell=(99, 0))
    )
    expected = [
        ("machines", 1, "used", 2, 1, to_naive_utc(NOON)),
        ("machines", 2, "unused", 0, 0, None),
    ]
    expected += [
        ("machines", 3, "unknown", 1, 0, to_naive_utc(NOON)),
        ("failures", 1, "unknown", 3, 1, to_naive_utc(NOON)),
    ]
    expect(
        "catalog_usage_audit",
        expected,
        reports,
        machines=[(1, None, 9, 9, None), (2, None, 9, 9, None)],
    )


def test_containment_window_spans_ten_minutes_before_series_to_series_end(expect):
    start = NOON - minutes(10)
    end = NOON + minutes(10)
    reports = (
        make_report_rows(2, failure=10)
        + make_report_rows(1, failure=10, time=end)
        + make_report_rows(4, failure=9)
    )
    reports += make_report_rows(2, failure=8) + make_report_rows(
        1, failure=8, time=end + ONE_MICROSECOND
    )
    excluded = [
        make_board_row(4, start - ONE_MICROSECOND),
        make_board_row(5, end + ONE_MICROSECOND),
        make_board_row(6, scrapped=True),
        make_board_row(7, machine=None),
    ]
    included = [make_board_row(1, start, findings=[(9, None, None)])] * 2 + [
        make_board_row(2, findings=None, scrapped=False)
    ]
    included += [make_board_row(3, end, findings=[(9, 0, 0), (None, 0, 0)])]
    expected = [
        (1, 1, to_naive_utc(start), "9,10", 7, True, False),
        (2, 1, to_naive_utc(NOON), "9,10", 7, False, True),
    ]
    expected += [(3, 1, to_naive_utc(end), "10", 3, False, False)]
    expect("board_containment", expected, reports, board_tests=included + excluded)


def test_best_limit_breaks_ties_by_least_restrictive_threshold(expect):
    samples = [
        (-0.0, False),
        (0.0, False),
        (1.0, True),
        (2.0, False),
        (2.0, False),
        (999.9, True),
    ]
    samples += [(float("nan"), True), (float("inf"), True), (5.0, None)]
    board_tests = [
        make_board_row(test_id, warp=warp, scrapped=scrapped)
        for test_id, (warp, scrapped) in enumerate(samples)
    ]
    upper_limits = [
        (999.9, 1, 0, True),
        (2.0, 1, 2, False),
        (1.0, 2, 2, False),
        (0.0, 2, 4, False),
    ]
    lower_limits = [
        (0.0, 0, 2, False),
        (1.0, 1, 2, True),
        (2.0, 1, 4, False),
        (999.9, 2, 4, False),
    ]
    expected = [
        (
            "warp_um",
            side,
            rank,
            threshold,
            true_positives,
            false_positives,
            true_positives / 2,
            false_positives / 4,
            is_best,
        )
        for side, limits in (("upper", upper_limits), ("lower", lower_limits))
        for rank, (threshold, true_positives, false_positives, is_best) in enumerate(
            limits, 1
        )
    ]
    expect("reading_limit_curve", expected, board_tests=board_tests + board_tests[:3])


@pytest.mark.parametrize("min_shifts", [1, 2, 3, 4])
def test_shifts_and_reports_are_counted_per_cell_streak(spark, min_shifts):
    def get_shift_start(shift: int) -> dt.datetime:
        return at("1970-01-01 00:00") + dt.timedelta(hours=8 * shift)

    shifts_by_cell = {
        (0, 0): [-4, -2, -2, -1, 0, 2, 2, 4, 5, 7, 8, 8, 9, 10, 10, 12],
        (0, 1): [13, 14, 14],
    }
    reports = [
        (1, 1, *cell, get_shift_start(shift))
        for cell, shifts in shifts_by_cell.items()
        for shift in shifts
    ]
    reports += (
        make_report_rows(1, time=get_shift_start(1) - ONE_MICROSECOND)
        + make_report_rows(1, time=None)
        + make_report_rows(1, cell=(0, None))
    )
    streaks = [
        (0, -4, 1, 1),
        (0, -2, 3, 5),
        (0, 2, 1, 2),
        (0, 4, 2, 2),
        (0, 7, 4, 6),
        (0, 12, 1, 1),
        (1, 13, 2, 3),
    ]
    expected = [
        (
            1,
            1,
            0,
            pos_y,
            to_naive_utc(get_shift_start(first_shift)),
            to_naive_utc(get_shift_start(first_shift + length)),
            length,
            cnt,
        )
        for pos_y, first_shift, length, cnt in streaks
        if length >= min_shifts
    ]
    reports_df = make_df(
        spark, REPORTS, [(report_id, *row) for report_id, row in enumerate(reports)]
    )
    assert_same_rows(
        collect_sorted_rows(find_shift_streaks(reports_df, min_shifts)),
        sort_rows(expected),
    )
