"""End-to-end tests for the command-line interface."""

import datetime as dt
import json
import shlex

import pytest

from boardpulse import cli
from boardpulse.jobs.setup import open_table
from boardpulse.operators.messages import decode
from boardpulse.operators.serving import build_chart_from_reports
from boardpulse.operators.statistics import with_shift
from boardpulse.plans import all_queries, live_machines, shifts
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import MessageFolder
from boardpulse.streaming.machines import MACHINE_TOTALS
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(line: str) -> str:
        cli.main(shlex.split(line))
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_init_to_chart(spark, small_data, tmp_path, run):
    tables, topic, archive = (
        f"--{name} {tmp_path}/{name}" for name in ("tables", "topic", "archive")
    )
    stream_command = f"stream {topic} {archive} {tables} --checkpoints {tmp_path}/checkpoints --catch-up"

    def get_chart_rows(date: dt.date, source: str = "topic") -> tuple[list, list]:
        output_rows = [
            line.split("\t")
            for line in run(f"chart {tables} --date {date} --shift 2").splitlines()
        ]
        expected_df = build_chart_from_reports(
            decode(MessageFolder(spark, f"{tmp_path}/{source}").read()), date, 2
        )
        return sorted(
            (errortype, int(cnt)) for errortype, cnt in output_rows
        ), collect_sorted_rows(expected_df)

    assert "shift_statistics" in run(f"init --data {small_data} {tables}")
    run(f"submit --submissions {small_data}/submissions.parquet {topic}")
    assert "window_start" in run(stream_command)
    actual, expected = get_chart_rows(dt.date(2024, 4, 26))
    assert actual == expected != []

    # The stream treats backdated reports as late data, so they only reach the statistics through a backfill.
    run(f"synthesize {tables} {topic} --days 2 --as-of 2024-04-20T13:41:07")
    run(stream_command)
    assert get_chart_rows(dt.date(2024, 4, 19))[0] == []
    run(f"backfill {archive} {tables}")
    run(f"replay {archive} --topic {tmp_path}/refilled")
    actual, expected = get_chart_rows(dt.date(2024, 4, 19), "refilled")
    assert actual == expected != []


def test_installation_loads_each_report_once_and_serves_catalogs(spark, tmp_path, run):
    tables = f"--tables {tmp_path}/tables"
    topic = f"--topic {tmp_path}/topic"
    run(f"init {tables}")
    assert "360" in run(f"page {tables} --output {tmp_path}/page")
    run(f"report {topic} --machine 1 --failure 4 --cell 2 3")
    for attempt in range(2):
        run(
            f"load {topic} {tables} --checkpoints {tmp_path}/checkpoints{attempt} --catch-up --batch-size 1"
        )
    stored_df = open_table(spark, f"{tmp_path}/tables", "fault_parts").read()
    assert collect_sorted_rows(stored_df.drop("rated_at")) == [(1, 1, 4, 2, 3)]


def test_watch_and_compact_produce_expected_totals(spark, small_data, tmp_path, run):
    source = f"--topic {small_data}/report_messages.parquet --data {small_data}"
    run(
        f"watch machine-totals {source} --table {tmp_path}/table --checkpoints {tmp_path} --lateness none --catch-up"
    )
    run(f"compact machine-totals --table {tmp_path}/table")
    assert (
        f"{tmp_path}/table/revision=1"
        in run(f"unused --table {tmp_path}/table").splitlines()
    )
    table = StoredTable(spark, f"{tmp_path}/table", MACHINE_TOTALS)
    assert_matches_sql(
        table.read(), live_machines.MACHINE_SHIFT_TOTALS_STREAM_SQL, small_data
    )


def test_query_accepts_arguments_and_writes_output(spark, small_data, tmp_path, run):
    run(
        f"query shift_chart --data {small_data} --set date=2024-02-01 --set shift=3 --output {tmp_path}/out"
    )
    expected = collect_sorted_rows(
        shifts.shift_chart(spark, small_data, dt.date(2024, 2, 1), 3)
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == expected != []


def test_list_prints_all_query_names(run):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(
        all_queries()
    )


@pytest.mark.parametrize(
    "line",
    [
        "chart --tables unused --date 2024-01-15",
        "chart --tables unused --shift 2",
        "query shift_chart --data unused --set colour=red",
        "query shift_chart --data unused --set date=yesterday",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
