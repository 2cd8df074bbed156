"""The command line: run an installation's jobs, or any named query over a dataset."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from boardpulse import plans, schemas
from boardpulse.functions.calendar import SHIFTS
from boardpulse.jobs import maintenance, page_data, publishing, setup
from boardpulse.jobs.installation import ReportLoader
from boardpulse.operators import serving
from boardpulse.operators.synthetic import generate_reports
from boardpulse.session import build_session
from boardpulse.sources.archive import Archive
from boardpulse.sources.database import Database
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import KeyedTable, StoredTable
from boardpulse.sources.topics import MessageFolder, Topic, open_topic
from boardpulse.streaming import (
    alerts,
    confirmations,
    distinct,
    machines,
    series,
    statistics,
)
from boardpulse.streaming.runtime import LIVE, StreamSettings

# Each stream that ``watch`` can run, with the layout of the table that it keeps.
_STREAM_JOBS = {
    "window-counts": (statistics.start_window_counts, statistics.WINDOW_COUNTS),
    "latest-windows": (statistics.start_latest_windows, statistics.LATEST_WINDOWS),
    "machine-totals": (machines.start_machine_totals, machines.MACHINE_TOTALS),
    "machine-status": (machines.start_machine_status, machines.MACHINE_STATUS),
    "distinct-reports": (distinct.start_distinct_reports, distinct.DISTINCT_REPORTS),
    "series": (series.start_series, series.SERIES),
    "alerts": (alerts.start_alerts, alerts.ALERTS),
    "confirmations": (confirmations.start_confirmations, confirmations.CONFIRMATIONS),
}

_LOCATION_HELP = {
    "data": "dataset folder with <table>.parquet entries",
    "tables": "folder or JDBC address of the installation's tables",
    "table": "folder of a stored table",
    "topic": "kafka://host:port/topic, or a message folder",
    "archive": "folder of the raw CSV archive",
    "checkpoints": "folder in which the streams record their progress",
    "submissions": "Parquet file or folder of form submissions",
    "output": "folder for the results",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is _list:
        _list()
    else:
        settings = {"spark.checkpoint.dir": args.shared_dir} if args.shared_dir else {}
        args.run(
            SparkSession.getActiveSession() or build_session(args.master, settings),
            args,
        )


def _list() -> None:
    """List the named queries."""
    for name, query in plans.all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a dataset."""
    query = plans.all_queries()[args.name]
    result = query(spark, args.data, **_parse_query_arguments(query, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables and load the catalogs."""
    data = Dataset(spark, args.data)
    catalogs = (
        (data.machines(), data.failures())
        if args.data
        else setup.create_seed_catalogs(spark)
    )
    setup.create_tables(_resolve_table_location(args), *catalogs).show(truncate=False)


def _page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored catalogs as JSON responses, and the machines' grid cells."""
    page_data.write_page_data(spark, _resolve_table_location(args), args.output).drop(
        "response"
    ).show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep every report in the installation's report table, and its statistics equal to a recount of that."""
    loader = ReportLoader(spark, _resolve_table_location(args))
    if args.data:
        loader.load_history(Dataset(spark, args.data).fault_parts())
    loader.start(
        _open_source_topic(spark, args),
        f"{args.checkpoints}/load",
        _build_stream_settings(args),
    ).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report one defect, stamped with the current time."""
    submission = spark.createDataFrame(
        [(None, args.machine, args.failure, *args.cell)], schemas.SUBMISSIONS
    )
    publishing.publish_submissions(submission, _open_topic_from_args(spark, args))


def _submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish form submissions as messages."""
    submissions = spark.read.schema(schemas.SUBMISSIONS).parquet(args.submissions)
    publishing.publish_submissions(submissions, _open_topic_from_args(spark, args))


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish random reports for the last days, drawn from the stored catalogs."""
    boards = (
        setup.open_table(spark, _resolve_table_location(args), "machines")
        .read()
        .withColumnRenamed("id", "machine_id")
    )
    failures = (
        setup.open_table(spark, _resolve_table_location(args), "failures")
        .read()
        .withColumnRenamed("id", "failure_id")
    )
    reports = generate_reports(
        boards, failures, args.days, args.as_of or dt.datetime.now(dt.UTC), args.seed
    )
    publishing.publish_reports(reports, _open_topic_from_args(spark, args))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the main job: archive the topic, print window counts and keep the shift statistics."""
    topic = _open_source_topic(spark, args)
    archive = Archive(spark, args.archive)
    table = _statistics(spark, args)
    statistics.run_statistics_job(
        topic, archive, table, args.checkpoints, _build_stream_settings(args)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the other streams."""
    start, layout = _STREAM_JOBS[args.what]
    inputs = {
        "topic": _open_source_topic(spark, args),
        "table": StoredTable(spark, args.table, layout),
    }
    if args.what in ("machine-totals", "confirmations"):
        if not args.data:
            raise SystemExit(f"{args.what} also needs --data")
        data = Dataset(spark, args.data)
        inputs |= (
            {"tests": data.board_test_stream()}
            if args.what == "confirmations"
            else {"machines": data.machines()}
        )
    for phase in _build_stream_settings(args).phases(inputs["topic"]):
        start(
            **inputs, checkpoint=f"{args.checkpoints}/{args.what}", settings=phase
        ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a stopped stream's table into one revision."""
    StoredTable(spark, args.table, _STREAM_JOBS[args.what][1]).compact()


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths that a stored table no longer needs."""
    for path in StoredTable(spark, args.table, schemas.TableLayout("")).unused_paths():
        print(path)


def _chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how often each failure occurred in one shift."""
    rows = serving.lookup(_statistics(spark, args).read(), args.date, args.shift)
    if args.json:
        found = serving.serialize_shift_records(rows).first()
        print(found.response if found else "[]")
    else:
        for errortype, cnt in serving.to_chart_series(
            rows.orderBy("failure_id")
        ).toLocalIterator():
            print(f"{errortype}\t{cnt}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount the archive, late reports included, into the shift statistics."""
    maintenance.backfill(Archive(spark, args.archive), _statistics(spark, args))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refill a topic from the archive."""
    publishing.publish_reports(
        Archive(spark, args.archive).reports(), _open_topic_from_args(spark, args)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boardpulse", description="Defect analytics for circuit board production."
    )
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    parser.add_argument(
        "--shared-dir",
        help="folder that all executors share, if spark.checkpoint.dir isn't set",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in locations:
            options.add_argument(f"--{name}", required=True, help=_LOCATION_HELP[name])
        if "tables" in locations:
            options.add_argument("--user", help="database user")
            options.add_argument(
                "--password-file",
                type=Path,
                help="file that holds the database password",
            )
        if "checkpoints" in locations:
            options.add_argument(
                "--lateness",
                default=LIVE.lateness,
                help="or 'none'; default: %(default)s",
            )
            options.add_argument(
                "--refresh", default=LIVE.refresh, help="default: %(default)s"
            )
            options.add_argument(
                "--catch-up",
                action="store_true",
                help="work off the messages at hand and stop",
            )
            options.add_argument(
                "--max-ahead",
                help="don't count reports dated more than this after their arrival",
            )
            options.add_argument(
                "--batch-size",
                type=int,
                help="most files, or Kafka messages, in a batch",
            )
        if "topic" in locations:
            options.add_argument(
                "--kafka",
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help="connector option",
            )
        return options

    command(_list)
    options = command(_query, "data")
    options.add_argument("name", choices=plans.all_queries(), metavar="name")
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query argument",
    )
    options.add_argument("--output", help="new folder for the result as Parquet")
    options.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no output folder"
    )
    command(_init, "tables").add_argument(
        "--data", help="dataset with the catalogs; default: a starter set"
    )
    command(_page, "tables", "output")
    command(_load, "topic", "tables", "checkpoints").add_argument(
        "--data", help="dataset with a history to load first"
    )
    options = command(_report, "topic")
    options.add_argument("--machine", required=True)
    options.add_argument("--failure", required=True)
    options.add_argument("--cell", required=True, nargs=2, metavar=("X", "Y"))
    command(_submit, "submissions", "topic")
    options = command(_synthesize, "tables", "topic")
    options.add_argument("--days", type=int, default=5)
    options.add_argument("--as-of", type=dt.datetime.fromisoformat, help="default: now")
    options.add_argument("--seed", type=int, default=0)
    command(_stream, "topic", "archive", "tables", "checkpoints")
    options = command(_watch, "topic", "table", "checkpoints")
    options.add_argument("what", choices=_STREAM_JOBS)
    options.add_argument(
        "--data",
        help="dataset with the machines or board tests, for the streams that use them",
    )
    command(_compact, "table").add_argument("what", choices=_STREAM_JOBS)
    command(_unused, "table")
    options = command(_chart, "tables")
    options.add_argument("--date", type=dt.date.fromisoformat, required=True)
    options.add_argument("--shift", type=int, choices=SHIFTS, required=True)
    options.add_argument(
        "--json", action="store_true", help="print the records as a JSON array"
    )
    command(_backfill, "archive", "tables")
    command(_replay, "archive", "topic")
    return parser


def _parse_query_arguments(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments, each of the first type that the query declares for it."""
    readers = {
        dt.date: dt.date.fromisoformat,
        dt.datetime: dt.datetime.fromisoformat,
        int: int,
    }
    optional = (
        each
        for each in inspect.signature(query).parameters.values()
        if each.default is not each.empty
    )
    kinds = {
        each.name: (*get_args(each.annotation), each.annotation)[0] for each in optional
    }
    arguments = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in kinds:
            raise SystemExit(
                f"{query.__name__} takes {', '.join(kinds) or 'no arguments'}, not {name!r}"
            )
        try:
            arguments[name] = readers.get(kinds[name], str)(text)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return arguments


def _resolve_table_location(args: argparse.Namespace) -> str | Database:
    if not args.tables.startswith("jdbc:"):
        return args.tables
    return Database(
        args.tables,
        args.user,
        args.password_file and args.password_file.read_text().rstrip("\n"),
    )


def _statistics(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    return setup.open_table(spark, _resolve_table_location(args), "shift_statistics")


def _open_topic_from_args(
    spark: SparkSession, args: argparse.Namespace, batch_size: int | None = None
) -> Topic:
    return open_topic(
        spark,
        args.topic,
        batch_size,
        dict(option.partition("=")[::2] for option in args.kafka),
    )


def _open_source_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    topic = _open_topic_from_args(spark, args, args.batch_size)
    return topic.create() if isinstance(topic, MessageFolder) else topic


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    lateness = None if args.lateness == "none" else args.lateness
    return StreamSettings(
        lateness, None if args.catch_up else args.refresh, args.max_ahead
    )
