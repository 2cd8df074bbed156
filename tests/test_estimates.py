"""Tests that compare approximate aggregations with exact results."""

import pytest

from boardpulse.plans import intake, positions, sql
from tests.comparing import connect_duckdb, sort_rows, collect_sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_affected_cell_estimates_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {sql.REPORTS}
        SELECT grain,
               CAST(CASE grain WHEN 'day' THEN shift_date WHEN 'week' THEN date_trunc('week', shift_date) END AS DATE),
               failure_id, count(*), count(DISTINCT (machine_id, pos_x, pos_y))
        FROM reports, unnest(['day', 'week', 'all']) t(grain) GROUP BY ALL
    """)
    estimates = collect_sorted_rows(positions.affected_cells_approx(spark, data_dir))
    for estimate, expected in zip(estimates, sort_rows(exact.fetchall()), strict=True):
        assert estimate[:-1] == expected[:-1]
        assert abs(estimate[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {sql.MESSAGES}
        SELECT date_trunc('hour', appended_at), list_sort(list(epoch_us(appended_at) // 1000000 - epoch_s))
        FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY 1
    """)
    estimates = collect_sorted_rows(intake.arrival_delay_quantiles(spark, data_dir))
    for estimate, (hour, delays) in zip(estimates, exact.fetchall(), strict=True):
        cnt = len(delays)
        assert estimate[:4] == (
            hour,
            cnt,
            sum(delay < 0 for delay in delays),
            delays[-1],
        )
        assert list(estimate[4:]) == sorted(estimate[4:])
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[4:]):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == value]
            assert any(abs(rank - quantile * cnt) <= 0.005 * cnt + 1 for rank in ranks)
