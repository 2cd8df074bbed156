"""Physical plan tests for predicate pushdown, column pruning, and scan and shuffle counts."""

import datetime as dt
import re

import pytest

from boardpulse import schemas
from boardpulse.operators import serving
from boardpulse.plans import all_queries, machines, shifts
from boardpulse.session import temporary_settings
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import StoredTable
from tests.comparing import physical_plan


def get_executed_plan(spark, query_name: str, data_dir: str) -> str:
    """Run a query and return its executed plan, omitting the initial plans replaced by adaptive query execution."""
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = all_queries()[query_name](spark, data_dir)
        result_df.collect()
        lines = physical_plan(result_df, "simple").splitlines()
    final_plan_lines, initial_plan_depth = [], None
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


def test_chart_pushes_down_shift_filter_and_prunes_columns(spark, small_data):
    plan = physical_plan(shifts.shift_chart(spark, small_data))
    assert "GreaterThanOrEqual(rated_at" in plan and "LessThan(rated_at" in plan
    assert "ReadSchema: struct<failure_id:bigint,rated_at:timestamp>" in plan


def test_lookup_pushes_down_filters_on_upserted_table(spark, small_data, tmp_path):
    table = StoredTable(spark, tmp_path, schemas.STATISTICS)
    for _ in range(2):
        table.upsert(Dataset(spark, small_data).statistics())
    plan = physical_plan(serving.lookup(table.read(), dt.date(2024, 4, 15), 2))
    assert "EqualTo(shift_date,2024-04-15)" in plan and "EqualTo(shift,2)" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_data):
    plan = physical_plan(machines.worst_machines_per_shift(spark, small_data), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_streaks_last_stage_has_one_sort_and_no_aggregate_or_join(spark, small_data):
    plan = physical_plan(all_queries()["persistent_cells"](spark, small_data), "simple")
    last_stage = plan.partition("Exchange")[0]
    assert re.findall(r"\w*(?:Sort|Aggregate|Join)\b", last_stage) == ["Sort"]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("shift_enrichment", 0),
        ("decode_messages", 0),
        ("shift_totals", 1),
        ("sliding_window_counts", 2),
        ("latest_window_undercount", 2),
        ("unusual_shift_mixes", 2),
        ("persistent_cells", 2),
        ("cell_hotspots", 2),
        ("period_rollup", 3),
    ],
)
def test_number_of_shuffles(spark, small_data, name, shuffles):
    plan = physical_plan(all_queries()[name](spark, small_data), "simple")
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "shift_sheet",
        "failure_trend",
        "shift_failure_association",
        "worst_machines_per_shift",
        "machine_failure_lift",
        "shift_control_chart",
        "machine_change_points",
        "failure_zone_profile",
        "shift_defect_rate",
        "shift_count_forecast",
    ],
)
def test_global_aggregates_do_not_rescan_table(spark, small_data, name):
    plan = get_executed_plan(spark, name, small_data)
    assert len(set(re.findall(r"FileScan parquet (\[.*?\]).*fault_parts", plan))) == 1


def test_payloads_are_parsed_once_when_filtered(spark, small_data):
    plan = physical_plan(
        all_queries()["arrival_delay_quantiles"](spark, small_data), "simple"
    )
    assert plan.count("from_json") == 1


def test_decoding_multi_megabyte_file_does_not_shuffle(spark, large_data):
    assert "Exchange" not in physical_plan(
        all_queries()["decode_messages"](spark, large_data)
    )
