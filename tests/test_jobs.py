"""Tests for batch job outputs and idempotency."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.jobs import loading
from boardpulse.operators import messages
from boardpulse.operators.synthetic import generate_reports
from boardpulse.plans import catalogs, inspections, intake, sql
from boardpulse.sources.archive import Archive
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import MessageFolder
from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.datasets import at, make_df


def test_loaded_reports_get_new_sequential_ids(spark, awkward_data):
    loaded_df = intake.fault_parts_load(spark, awkward_data)
    expected_sql = f"""
        WITH {sql.MESSAGES}
        SELECT message_id, machine_id, failure_id, pos_x, pos_y, coalesce(event_time, appended_at) AS rated_at
        FROM decoded WHERE COLUMNS('machine_id|failure_id|pos_.') IS NOT NULL
    """
    assert_matches_sql(loaded_df.drop("report_id"), expected_sql, awkward_data)
    (max_id,) = (
        connect_duckdb(awkward_data)
        .sql("SELECT max(report_id) FROM fault_parts")
        .fetchall()[0]
    )
    ids = [
        report_id for (report_id,) in collect_sorted_rows(loaded_df.select("report_id"))
    ]
    assert ids == list(range(max_id + 1, max_id + 1 + len(ids)))


def test_incremental_load_is_idempotent(spark, small_data, tmp_path):
    messages_df = Dataset(spark, small_data).messages()
    history = StoredTable(spark, tmp_path, loading.HISTORY_WITH_MESSAGE_ID)
    snapshots = []
    for batch_df in (
        messages_df.filter(F.col("appended_at") < at("2024-04-24")),
        messages_df,
        messages_df,
    ):
        loading.load_reports(batch_df, history)
        snapshots.append(collect_sorted_rows(history.read()))
    partial_rows, full_rows, rerun_rows = snapshots
    assert (
        0 < len(partial_rows) < len(full_rows)
        and full_rows[: len(partial_rows)] == partial_rows
        and rerun_rows == full_rows
    )
    assert (
        len({row[0] for row in full_rows})
        == len({row[-1] for row in full_rows})
        == len(full_rows)
    )


def test_validation_quarantines_rejected_payloads_unchanged(
    spark, awkward_data, tmp_path
):
    intake.message_validation(spark, awkward_data, str(tmp_path))
    accepted_df = StoredTable(
        spark, tmp_path / "accepted", loading.ACCEPTED_REPORTS
    ).read()
    rejected_df = StoredTable(
        spark, tmp_path / "quarantine", loading.REJECTED_MESSAGES
    ).read()
    expected_rejected_df = (
        Dataset(spark, awkward_data)
        .messages()
        .join(accepted_df, "message_id", "left_anti")
    )
    assert collect_sorted_rows(rejected_df.drop("verdict")) == collect_sorted_rows(
        expected_rejected_df
    )
    assert 0 < accepted_df.dropna().count() == accepted_df.count()


def test_synthetic_reports_cover_catalogs_and_are_published(
    spark, awkward_data, tmp_path
):
    data = Dataset(spark, awkward_data)
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    reports_df = catalogs.synthetic_reports(spark, awkward_data, topic=topic.path)
    grid_sizes = {
        row.machine_id: (row.max_x, row.max_y)
        for row in data.machines().filter("max_x > 0").collect()
    }
    rows = collect_sorted_rows(reports_df)
    seq_nums_by_date = defaultdict(list)
    for date, seq_num, machine, _, x, y, epoch_s in rows:
        event_time = dt.datetime.fromtimestamp(epoch_s, dt.UTC)
        assert (event_time.date(), event_time.minute, event_time.second) == (
            date,
            41,
            7,
        )
        assert 0 <= x < grid_sizes[machine][0] and 0 <= y < grid_sizes[machine][1]
        seq_nums_by_date[date].append(seq_num)
    assert list(seq_nums_by_date) == [dt.date(2024, 4, day) for day in range(24, 29)]
    assert all(
        50 <= len(seq_nums) <= 79 and seq_nums == list(range(1, len(seq_nums) + 1))
        for seq_nums in seq_nums_by_date.values()
    )
    assert {row[2] for row in rows} == set(grid_sizes)
    assert {row[3] for row in rows} == {
        row.failure_id for row in data.failures().collect()
    }
    fields = reports_df.columns[2:]
    assert collect_sorted_rows(
        messages.decode(topic.read()).select(fields)
    ) == collect_sorted_rows(reports_df.select(fields))


def test_synthetic_reports_are_uniform_and_deterministic(spark, small_data):
    data = Dataset(spark, small_data)
    as_of = at("2024-04-28 13:41:07")
    machines_df = data.machines()
    failures_df = data.failures()
    rows = collect_sorted_rows(generate_reports(machines_df, failures_df, 400, as_of))
    assert rows == collect_sorted_rows(
        generate_reports(
            machines_df.repartition(5),
            failures_df.orderBy(F.desc("failure_id")),
            400,
            as_of,
        )
    )
    assert rows != collect_sorted_rows(
        generate_reports(machines_df, failures_df, 400, as_of, seed=1)
    )
    assert set(Counter(row[0] for row in rows).values()) == set(range(50, 80))
    for values in (
        [row[2] for row in rows],
        [row[3] for row in rows],
        [row[6] // 3600 % 24 for row in rows],
    ):
        counts = Counter(values).values()
        assert max(counts) < 1.35 * min(counts)
    assert generate_reports(machines_df, failures_df, -1, as_of).isEmpty()
    assert generate_reports(
        machines_df.filter("max_x = 0"), failures_df, 5, as_of
    ).isEmpty()


def test_captured_findings_are_published(spark, awkward_data, tmp_path):
    captured_df = inspections.automatic_capture(
        spark, awkward_data, topic=str(tmp_path / "topic")
    )
    published_df = messages.decode_payloads(
        MessageFolder(spark, str(tmp_path / "topic")).read()
    )
    assert (
        collect_sorted_rows(published_df)
        == collect_sorted_rows(captured_df.select("message"))
        != []
    )


def test_restored_archive_lines_round_trip(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines_df = make_df(
        spark,
        schemas.ARCHIVE_LINES,
        [("a.csv", line) for line in ("1,2\n3", "%0A", "%250A\n", "100%")],
    )
    assert collect_sorted_rows(
        Archive(spark, str(tmp_path / "archive")).restore(lines_df).lines()
    ) == collect_sorted_rows(lines_df)
