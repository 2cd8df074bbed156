"""Test stored tables, database tables, topics and workspaces."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest

from boardpulse import schemas, workspace
from boardpulse.operators import messages, serving
from boardpulse.schemas import TableLayout
from boardpulse.sources import store
from boardpulse.sources.files import Folder
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import MessageFolder, from_kafka_records, open_topic
from tests.comparing import collect_sorted_rows
from tests.datasets import at, make_df

DAY = dt.date(2020, 12, 10)
DAY_BEFORE = dt.date(2020, 12, 9)
EXISTING_ROWS = [(2, 3, DAY, 1), (4, 9, DAY_BEFORE, 1), (4, 20, DAY, 1)]
INCOMING_ROWS = [(4, 7, DAY, 1), (5, 1, DAY, 2)]
EXPECTED_ROWS = [(2, 3, DAY, 1), (4, 7, DAY, 1), (4, 9, DAY_BEFORE, 1), (5, 1, DAY, 2)]


@pytest.fixture
def totals(spark):
    return lambda rows: make_df(spark, schemas.SHIFT_STATISTICS, rows)


@pytest.fixture
def stored(spark, tmp_path, totals):
    table = StoredTable(spark, tmp_path, schemas.STATISTICS)
    table.replace(totals(EXISTING_ROWS))
    return table


@pytest.fixture(params=["stored", "in_database"])
def table(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("date", "shift"), [(None, 1), (DAY, None), (DAY, 4), ("2020-12-10' --", 1)]
)
def test_lookup_requires_valid_date_and_shift(totals, date, shift):
    with pytest.raises(ValueError, match="both a date and a shift"):
        serving.lookup(totals(EXISTING_ROWS), date, shift)


def test_upsert_and_compaction_do_not_modify_existing_data_files(
    stored, totals, tmp_path
):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    stored.upsert(totals(INCOMING_ROWS))
    stored.compact()
    assert collect_sorted_rows(stored.read()) == EXPECTED_ROWS
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    assert [Path(path).name for path in stored.unused_paths()] == [
        "revision=1",
        "revision=2",
    ]


def test_small_writes_are_compacted_without_full_table_rewrite(
    stored, totals, monkeypatch
):
    monkeypatch.setattr(store, "_FOLD_AT", 2)
    for row in [(4, 1, DAY, 1), (5, 8, DAY, 2), (4, 2, DAY, 1), *INCOMING_ROWS]:
        stored.upsert(totals([row]))
    assert {Path(file).parent.name for file in stored.read().inputFiles()} == {
        f"revision={n}" for n in (1, 8, 9)
    }
    assert collect_sorted_rows(stored.read()) == EXPECTED_ROWS


def test_upsert_and_read_avoid_directory_listing_and_obsolete_revisions(
    stored, totals, monkeypatch
):
    stored.upsert(totals(INCOMING_ROWS))
    stored.compact()
    checked_paths, original_has = set(), Folder.has
    monkeypatch.setattr(Folder, "names", lambda _: pytest.fail("listed a folder"))
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_paths.add(name) or original_has(folder, name),
    )
    stored.upsert(totals(INCOMING_ROWS))
    assert collect_sorted_rows(stored.read()) == EXPECTED_ROWS
    assert checked_paths == {
        "_last_begun",
        "revision=3/_manifest",
        "revision=4/_manifest",
    }


def test_crash_while_writing_revision_marker_causes_no_data_loss(spark, stored, totals):
    Folder(spark, stored.path).overwrite_text("_last_begun", "")
    assert collect_sorted_rows(stored.read()) == EXISTING_ROWS
    stored.upsert(totals(INCOMING_ROWS))
    assert collect_sorted_rows(stored.read()) == EXPECTED_ROWS


def test_labelled_append_is_idempotent_across_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path, TableLayout("id long"))
    table.append(spark.range(2), "query-7")
    table.compact()
    table.append(spark.range(2), "query-7")
    table.append(spark.range(1), "query-8")
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_upsert_precedence_columns_override_write_order(spark, tmp_path):
    layout = TableLayout(
        "id long, version long, value string", keys=("id",), precedence=("version",)
    )
    table = StoredTable(spark, tmp_path, layout)
    table.upsert(make_df(spark, layout.schema, [(1, 5, "newer"), (2, 5, "first")]))
    table.upsert(make_df(spark, layout.schema, [(1, 4, "older"), (2, 5, None)]))
    assert collect_sorted_rows(table.read()) == [(1, 5, "newer"), (2, 5, None)]


def test_read_partitions_scans_only_requested_partitions(spark, tmp_path, totals):
    table = StoredTable(
        spark,
        tmp_path,
        TableLayout(schemas.SHIFT_STATISTICS, schemas.SHIFT_KEY, ("shift_date",)),
    )
    for rows in (EXISTING_ROWS, [], INCOMING_ROWS):
        table.upsert(totals(rows))
    partition_df = table.read_partitions(make_df(spark, "wanted date", [(DAY_BEFORE,)]))
    assert {Path(file).parent.name for file in partition_df.inputFiles()} == {
        f"shift_date={DAY_BEFORE}"
    }
    assert collect_sorted_rows(partition_df) == [(4, 9, DAY_BEFORE, 1)]


def test_publish_preserves_message_text_and_assigns_increasing_ids(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    assert isinstance(topic, MessageFolder)
    for texts in (["a\nb", "a\nb"], ["ü"]):
        topic.publish(
            make_df(spark, "message string", [(text,) for text in texts]).repartition(2)
        )
    assert topic.read().select("message_id").distinct().count() == 3
    sorted_rows = messages.decode_payloads(topic.read().orderBy("message_id")).collect()
    assert [row.message for row in sorted_rows] == ["a\nb", "a\nb", "ü"]


def test_kafka_topic_reads_from_earliest_offset(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/reports")
    broker_options = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert topic.read_options() == {
        **broker_options,
        "subscribe": "reports",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**broker_options, "topic": "reports"}
    custom_options = open_topic(
        spark, "kafka://one.example:9092/reports", 500, {"minPartitions": "64"}
    ).read_options()
    assert (
        custom_options["maxOffsetsPerTrigger"],
        custom_options["minPartitions"],
    ) == ("500", "64")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one.example:9092")


def test_kafka_records_get_distinct_message_ids(spark):
    rows = [
        (partition, offset, at("2024-04-22"), b"{}")
        for partition in (0, 1, 65535)
        for offset in (0, 1, 2**40)
    ]
    records_df = make_df(
        spark, "partition int, offset long, timestamp timestamp, value binary", rows
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    assert messages_df.select("message_id").distinct().count() == len(rows)


def test_new_workspace_returns_unique_path_in_shared_folder(spark):
    first_path = workspace.new_workspace(spark)
    second_path = workspace.new_workspace(spark)
    assert first_path != second_path
    assert first_path.startswith(workspace.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
