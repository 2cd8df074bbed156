"""Test streaming queries across micro-batch boundaries, restarts, crashes and late data."""

import datetime as dt
import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.operators import statistics as counting
from boardpulse.operators.messages import decode_payloads, decode
from boardpulse.plans import intake, live_machines, live_statistics
from boardpulse.sources.archive import Archive
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.files import stream_parquet
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import MessageFolder
from boardpulse.streaming import (
    alerts,
    confirmations,
    distinct,
    machines,
    series,
    statistics,
)
from boardpulse.streaming.intake import start_intake
from boardpulse.streaming.runtime import CATCH_UP, LOSSLESS_CATCH_UP, StreamSettings
from tests.comparing import assert_matches_sql, to_naive_utc, collect_sorted_rows
from tests.datasets import make_arrow_table, at, payload, seconds

DAY = dt.date(2020, 12, 10)


def clock(text: str) -> dt.datetime:
    return at(f"{DAY} {text}")


class StreamHarness:
    """Test harness providing a manually populated topic and output locations for a streaming query."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.topic = MessageFolder(spark, str(base_dir / "topic")).create()
        self.archive = Archive(spark, str(base_dir / "archive"))
        self.checkpoint = str(base_dir / "checkpoint")
        self._numbers = itertools.count()

    def table(self, layout) -> "CrashableTable":
        return CrashableTable(self.spark, self.folder / "table", layout)

    def deliver(self, batch, source_dir: str = "topic") -> None:
        pq.write_table(
            batch, self.folder / source_dir / f"{next(self._numbers)}.parquet"
        )

    def report(self, *event_times: dt.datetime) -> None:
        self.deliver(
            make_arrow_table(
                schemas.MESSAGES,
                [(next(self._numbers), ts, payload(ts)) for ts in event_times],
            )
        )

    def run(self, start, table, settings=LOSSLESS_CATCH_UP, **kwargs):
        query = start(
            topic=self.topic,
            table=table,
            checkpoint=self.checkpoint,
            settings=settings,
            **kwargs,
        )
        query.awaitTermination()
        return query

    def run_in_steps(self, batches, start, table, **kwargs) -> None:
        """Restart the query for each input batch, injecting one crash after the second batch's output is written."""
        for batch_index, (source_dir, batch) in enumerate(batches):
            self.deliver(batch, source_dir)
            if batch_index == 1:
                table.crash = True
                with pytest.raises(
                    StreamingQueryException, match="crashed after writing"
                ):
                    self.run(start, table, **kwargs)
                table.crash = False
            self.run(start, table, **kwargs)


class CrashableTable(StoredTable):
    crash = False

    def append(self, df, label="") -> None:
        super().append(df, label)
        if self.crash:
            raise RuntimeError("crashed after writing")


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_three_batches(messages) -> list:
    batch_size = messages.num_rows // 3 + 1
    return [
        ("topic", messages.slice(offset, batch_size))
        for offset in range(0, messages.num_rows, batch_size)
    ]


@pytest.fixture
def shuffled(awkward_data):
    return pq.read_table(f"{awkward_data}/report_messages.parquet")


def test_late_report_is_dropped_only_from_closed_windows(rig):
    table = rig.table(statistics.WINDOW_COUNTS)
    for batch in (["10:00:10", "10:02:30", "10:20:00"], ["10:01:00", "10:12:30"]):
        rig.report(*map(clock, batch))
        query = rig.run(statistics.start_window_counts, table, CATCH_UP)
    assert {
        f"{row[0]:%H:%M}": row[-1] for row in collect_sorted_rows(table.read())
    } == {
        **dict.fromkeys(["09:56", "09:57", "10:01", "10:02", "10:11", "10:12"], 1),
        **dict.fromkeys(["09:58", "09:59", "10:00"], 2),
        **dict.fromkeys(["10:16", "10:17", "10:18", "10:19", "10:20"], 1),
    }
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsDroppedByWatermark,
        state.numRowsRemoved,
        state.numRowsTotal,
    ) == (8, 7, 7)


def test_closed_shift_retains_total_and_evicts_state(rig):
    table = rig.table(schemas.STATISTICS)
    for batch in (
        ["07:00:00", "08:04:59"],
        ["07:10:00", "08:05:00"],
        ["07:20:00", "08:00:00"],
    ):
        rig.report(*map(clock, batch))
        query = rig.run(statistics.start_shift_totals, table, CATCH_UP)
    assert collect_sorted_rows(table.read()) == [(4, 2, DAY, 1), (4, 3, DAY, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert len(table.read().inputFiles()) == 3


def test_statistics_job_writes_to_three_sinks_and_is_idempotent_on_restart(rig, capsys):
    table = rig.table(schemas.STATISTICS)
    original_conf = rig.spark.conf.getAll
    rig.report(clock("10:00:10"), clock("16:30:00"))
    rig.deliver(make_arrow_table(schemas.MESSAGES, [(-1, clock("10:00"), None)]))
    outputs = []
    for _ in range(2):
        statistics.run_statistics_job(
            rig.topic, rig.archive, table, rig.checkpoint, CATCH_UP
        )
        lines = [
            line
            for file in (rig.folder / "archive").glob("*.csv")
            for line in file.read_text().splitlines()
        ]
        outputs.append((collect_sorted_rows(table.read()), sorted(lines)))
    expected_lines = [
        ",,,,,",
        "2020-12-10T10:00:10.000Z,1,4,2,3,1607594410",
        "2020-12-10T16:30:00.000Z,1,4,2,3,1607617800",
    ]
    assert outputs == 2 * [([(4, 1, DAY, 2), (4, 1, DAY, 3)], expected_lines)]
    assert capsys.readouterr().out.count("|2020-12-10|") == 10
    assert rig.spark.conf.getAll == original_conf

    rig.report(clock("10:00:20"))
    statistics.run_statistics_job(
        rig.topic, rig.archive, table, rig.checkpoint, CATCH_UP
    )
    assert collect_sorted_rows(table.read()) == outputs[0][0]
    assert rig.archive.reports().count() == 4


def test_statistics_job_terminates_when_one_query_is_stopped(rig):
    table = rig.table(schemas.STATISTICS)
    settings = StreamSettings(refresh="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            statistics.run_statistics_job,
            rig.topic,
            rig.archive,
            table,
            rig.checkpoint,
            settings,
        )
        while len(rig.spark.streams.active) < 3 and not future.done():
            time.sleep(0.05)
        rig.spark.streams.active[0].stop()
        future.result(timeout=60)
    assert rig.spark.streams.active == []


def test_statistics_job_raises_and_stops_all_queries_when_one_sink_fails(rig):
    table = rig.table(schemas.STATISTICS)
    table.crash = True
    rig.report(clock("10:00"))
    with pytest.raises(StreamingQueryException, match="crashed after writing"):
        statistics.run_statistics_job(rig.topic, rig.archive, table, rig.checkpoint)
    assert rig.spark.streams.active == []


def test_intake_publishes_submissions_to_topic(rig, awkward_data):
    submissions_df = stream_parquet(
        rig.spark, f"{awkward_data}/submissions.parquet", schemas.SUBMISSIONS
    )
    for _ in range(2):
        start_intake(
            submissions_df, rig.topic, rig.checkpoint, CATCH_UP
        ).awaitTermination()
    assert_matches_sql(
        decode_payloads(rig.topic.read()), intake.REPORT_INTAKE_SQL, awkward_data
    )


def test_custom_window_counts_match_between_stream_and_batch(rig, shuffled):
    table = rig.table(statistics.WINDOW_COUNTS)
    window = counting.SlidingWindow(size_s=1260, slide_s=420)
    rig.run_in_steps(
        split_into_three_batches(shuffled),
        statistics.start_window_counts,
        table,
        window=window,
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        counting.compute_window_counts(decode(rig.topic.read()), window)
    )


def test_older_window_does_not_overwrite_newer_window(rig, shuffled, awkward_data):
    table = rig.table(statistics.LATEST_WINDOWS)
    rig.run_in_steps(
        split_into_three_batches(shuffled), statistics.start_latest_windows, table
    )
    assert_matches_sql(
        table.read(), live_statistics.LATEST_WINDOW_STATISTICS_JOB_SQL, awkward_data
    )


def test_machine_totals_are_independent_of_batch_boundaries(
    rig, shuffled, awkward_data
):
    table = rig.table(machines.MACHINE_TOTALS)
    machines_df = Dataset(rig.spark, awkward_data).machines()
    rig.run_in_steps(
        split_into_three_batches(shuffled),
        machines.start_machine_totals,
        table,
        machines=machines_df,
    )
    assert_matches_sql(
        table.read(), live_machines.MACHINE_SHIFT_TOTALS_STREAM_SQL, awkward_data
    )


def test_machine_status_is_independent_of_arrival_order(rig, shuffled, awkward_data):
    table = rig.table(machines.MACHINE_STATUS)
    rig.run_in_steps(
        split_into_three_batches(shuffled), machines.start_machine_status, table
    )
    assert_matches_sql(
        table.read(), live_machines.MACHINE_STATUS_STREAM_SQL, awkward_data
    )


def test_reports_are_deduplicated_across_batches(rig, shuffled, awkward_data):
    table = rig.table(distinct.DISTINCT_REPORTS)
    rig.run_in_steps(
        split_into_three_batches(shuffled), distinct.start_distinct_reports, table
    )
    assert_matches_sql(
        table.read().drop("hour"),
        live_machines.DISTINCT_REPORTS_STREAM_SQL,
        awkward_data,
    )


def test_series_are_independent_of_arrival_order(rig, shuffled, awkward_data):
    table = rig.table(series.SERIES)
    rig.run_in_steps(split_into_three_batches(shuffled), series.start_series, table)
    assert_matches_sql(
        series.get_current_series(table),
        live_machines.FAILURE_SERIES_STREAM_SQL,
        awkward_data,
    )


def test_late_report_merges_two_series_across_midnight(rig):
    table = rig.table(series.SERIES)
    midnight = clock("00:00")
    before = midnight - seconds(600)
    after = midnight + seconds(600)
    rig.report(*[before, after] * 3)
    rig.run(series.start_series, table)
    assert series.get_current_series(table).count() == 2
    for batch in ([], [midnight]):
        rig.report(*batch)
        rig.run(series.start_series, table)
    assert collect_sorted_rows(series.get_current_series(table)) == [
        (1, 4, to_naive_utc(before), to_naive_utc(after), 7)
    ]


def test_alerts_are_independent_of_batch_boundaries(rig, shuffled, awkward_data):
    table = rig.table(alerts.ALERTS)
    sorted_messages = shuffled.sort_by(
        [("appended_at", "ascending"), ("message_id", "ascending")]
    )
    rig.run_in_steps(
        split_into_three_batches(sorted_messages), alerts.start_alerts, table
    )
    assert_matches_sql(
        table.read().drop("day"), live_machines.MACHINE_ALERTS_STREAM_SQL, awkward_data
    )


def test_recent_counts_and_alert_cooldowns_persist_across_restarts(rig):
    table = rig.table(alerts.ALERTS)
    batches = [
        ["09:55:00"] + 3 * ["10:00:00"],
        2 * ["10:00:00"],
        [],
        ["10:00:00"] + 6 * ["10:29:59"],
        ["10:30:00"],
    ]
    for batch in batches:
        rig.report(*map(clock, batch))
        rig.run(alerts.start_alerts, table)
    alert_rows = collect_sorted_rows(table.read().select("alert_at", "recent_cnt"))
    assert alert_rows == [
        (to_naive_utc(clock("10:00")), 5),
        (to_naive_utc(clock("10:30")), 7),
    ]


def test_out_of_order_reports_do_not_trigger_duplicate_alert(rig):
    table = rig.table(alerts.ALERTS)
    for arrival_time in ("10:00:01", "10:00:00"):
        rig.report(*[clock(arrival_time)] * 5)
        rig.run(alerts.start_alerts, table)
    assert collect_sorted_rows(table.read().select("alert_at")) == [
        (to_naive_utc(clock("10:00:01")),)
    ]


def test_confirmations_are_independent_of_arrival_order_across_streams(
    rig, shuffled, awkward_data
):
    (rig.folder / "tests").mkdir()
    board_tests = pq.read_table(f"{awkward_data}/board_tests.parquet")
    table = rig.table(confirmations.CONFIRMATIONS)
    first, second, third = split_into_three_batches(shuffled)
    batches = [
        ("tests", board_tests.slice(0, 150)),
        first,
        second,
        ("tests", board_tests.slice(150)),
        third,
    ]
    board_tests_df = stream_parquet(
        rig.spark, str(rig.folder / "tests"), schemas.BOARD_TESTS
    )
    rig.run_in_steps(
        batches, confirmations.start_confirmations, table, tests=board_tests_df
    )
    confirmations_df = table.read().drop("at", "hour")
    assert not confirmations_df.filter(F.col("confirmed_at").isNotNull()).isEmpty()
    assert_matches_sql(
        confirmations_df, live_machines.FINDING_CONFIRMATION_STREAM_SQL, awkward_data
    )


def test_console_output_includes_all_updated_rows(rig, capsys):
    table = rig.table(statistics.WINDOW_COUNTS)
    rig.report(*(clock("10:00") + seconds(200 * step) for step in range(60)))
    rig.run(statistics.start_window_counts, table, console=True)
    stored_rows = (
        table.read()
        .select(*(F.col(name).cast("string") for name in table.layout.columns))
        .collect()
    )
    assert len(stored_rows) > 100
    assert sorted(capsys.readouterr().out.splitlines()[1:]) == sorted(
        f"|{'|'.join(row)}|" for row in stored_rows
    )


def test_multi_batch_backlog_is_processed_without_data_loss_or_reopening_closed_shifts(
    rig,
):
    table = rig.table(schemas.STATISTICS)
    rig.report(clock("01:00"), clock("01:01"), clock("09:00"))
    rig.run(statistics.start_shift_totals, table, CATCH_UP)
    for time_of_day in ("23:00", "10:00", "02:00", "11:00"):
        rig.report(clock(time_of_day))
    rig.topic = replace(rig.topic, batch_size=1)
    query = rig.run(statistics.start_shift_totals, table, CATCH_UP)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1, 1]
    assert collect_sorted_rows(table.read()) == [
        (4, 1, DAY, 3),
        (4, 2, DAY, 1),
        (4, 3, DAY, 2),
    ]


def test_max_ahead_prevents_future_dated_message_from_advancing_watermark(rig):
    table = rig.table(schemas.STATISTICS)
    settings = replace(CATCH_UP, max_ahead="1 hour")
    future_messages = [
        (-1, clock("10:00"), payload(at("2038-01-19"))),
        (-2, clock("10:00"), payload(clock("11:00"))),
    ]
    rig.deliver(make_arrow_table(schemas.MESSAGES, future_messages))
    rig.run(statistics.start_shift_totals, table, settings)
    rig.report(clock("10:01"))
    rig.run(statistics.start_shift_totals, table, settings)
    assert collect_sorted_rows(table.read()) == [(4, 2, DAY, 2)]


def test_late_messages_are_archived_but_not_counted(rig, tmp_path):
    next_day = clock("10:00") + dt.timedelta(days=1)
    messages = [
        (1, clock("10:00"), payload(clock("10:00"))),
        (2, next_day, payload(clock("09:00"))),
    ]
    pq.write_table(
        make_arrow_table(schemas.MESSAGES, messages),
        tmp_path / "report_messages.parquet",
    )
    counts_df = live_statistics.late_window_counts_stream(
        rig.spark, str(tmp_path), rig.archive.path
    )
    assert collect_sorted_rows(counts_df.select("cnt")) == [(1,)] * 5
    assert collect_sorted_rows(rig.archive.reports().select("event_time")) == [
        (to_naive_utc(clock("09:00")),),
        (to_naive_utc(clock("10:00")),),
    ]


@pytest.mark.parametrize(
    ("start", "layout"),
    [
        (series.start_series, series.SERIES),
        (distinct.start_distinct_reports, distinct.DISTINCT_REPORTS),
        (confirmations.start_confirmations, confirmations.CONFIRMATIONS),
        (alerts.start_alerts, alerts.ALERTS),
    ],
    ids=["series", "distinct", "confirmations", "alerts"],
)
def test_micro_batch_prunes_partitions_by_time_range(rig, monkeypatch, start, layout):
    now = clock("10:30")
    table = rig.table(layout)
    kwargs = {}
    event_times = [now + dt.timedelta(hours=hours) for hours in (-48, -2, 0, 2, 48)]
    if start is confirmations.start_confirmations:
        (rig.folder / "tests").mkdir()
        board_tests = [
            (test_id, 1, ts, None, [(4, 2, 3)], None)
            for test_id, ts in enumerate(event_times)
        ]
        rig.deliver(make_arrow_table(schemas.BOARD_TESTS, board_tests), "tests")
        kwargs["tests"] = stream_parquet(
            rig.spark, str(rig.folder / "tests"), schemas.BOARD_TESTS
        )
    rig.report(*event_times * 5)
    rig.run(start, table, **kwargs)
    read_paths = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths)
        or original_parquet(reader, *paths),
    )
    rig.report(now)
    rig.run(start, table, **kwargs)
    (partition_col,) = layout.partition_by
    partition_value = (
        int(now.timestamp()) // {"hour": 3600, "day": 86_400}[partition_col]
    )
    assert {
        path.rpartition("/")[2] for path in read_paths if "recent_arrivals" not in path
    } == {f"{partition_col}={partition_value}"}
