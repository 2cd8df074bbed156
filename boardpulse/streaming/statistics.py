"""The main streaming job and its sinks: the raw archive, the console and the statistics table.

Counts are held in Spark's state store and emitted as absolute values, so replaying a micro-batch
after a crash is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.operators import statistics
from boardpulse.operators.messages import decode
from boardpulse.operators.statistics import DEFAULT_WINDOW, SlidingWindow
from boardpulse.schemas import SHIFT_KEY, TableLayout
from boardpulse.sources.archive import Archive
from boardpulse.sources.files import adaptive_execution
from boardpulse.sources.store import KeyedTable, StoredTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming import runtime
from boardpulse.streaming.runtime import LIVE, StreamSettings
from boardpulse.workspace import cached

WINDOW_COUNTS = TableLayout(
    "window_start timestamp, window_end timestamp, shift_date date, shift long, failure_id long, cnt long",
    keys=("window_start", *SHIFT_KEY),
)
LATEST_WINDOWS = TableLayout(
    "failure_id long, shift_date date, shift long, window_start timestamp, cnt long",
    keys=SHIFT_KEY,
    precedence=("window_start",),
)


def run_statistics_job(
    topic: Topic,
    archive: Archive,
    table: KeyedTable,
    checkpoints: str,
    settings: StreamSettings = LIVE,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> None:
    """Run the archive, console and shift totals queries until any of them terminates.

    Each query resumes from its own checkpoint directory under ``checkpoints``.
    """
    for phase in settings.phases(topic):
        query_factories = [
            partial(start_archive, topic, archive, f"{checkpoints}/archive", phase),
            partial(start_console, topic, f"{checkpoints}/console", phase, window),
            partial(
                start_shift_totals, topic, table, f"{checkpoints}/statistics", phase
            ),
        ]
        runtime.supervise(query_factories, phase)


def start_archive(
    topic: Topic, archive: Archive, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Append every message to the archive exactly once, including late, duplicate and malformed messages.

    In live mode, micro-batches run back to back instead of on the refresh interval.
    """
    writer = archive.writer(decode(topic.stream()))
    return runtime.start(
        archive.spark, writer, checkpoint, "0 seconds" if settings.refresh else None
    )


def start_console(
    topic: Topic,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Print the window counts updated by each micro-batch."""
    counts = statistics.compute_window_counts(
        _read_countable_reports(topic, settings), window
    )
    return runtime.start_update_stream(counts, print_changes, checkpoint, settings)


def start_shift_totals(
    topic: Topic, table: KeyedTable, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Upsert the totals updated by each micro-batch. A shift is final once the watermark passes its end."""
    totals = statistics.shift_totals(_read_countable_reports(topic, settings))
    return runtime.start_update_stream(totals, table.upsert, checkpoint, settings)


def start_window_counts(
    topic: Topic,
    table: KeyedTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    window: SlidingWindow = DEFAULT_WINDOW,
    console: bool = False,
) -> StreamingQuery:
    """Upsert counts into a ``WINDOW_COUNTS`` table, also printing the updates if ``console`` is set.

    A late report is dropped from closed windows but still counted in those that remain open.
    """

    def upsert_and_print(changes: DataFrame) -> None:
        with cached(changes):
            table.upsert(changes)
            print_changes(changes)

    counts = statistics.compute_window_counts(
        _read_countable_reports(topic, settings), window
    )
    return runtime.start_update_stream(
        counts, upsert_and_print if console else table.upsert, checkpoint, settings
    )


def start_latest_windows(
    topic: Topic,
    table: StoredTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Upsert the latest window's count for each failure and shift into a ``LATEST_WINDOWS`` table."""
    counts = statistics.compute_window_counts(
        _read_countable_reports(topic, settings), window
    )
    return runtime.start_update_stream(
        counts,
        lambda changes: table.upsert(statistics.get_latest_windows(changes)),
        checkpoint,
        settings,
    )


def print_changes(changes: DataFrame) -> None:
    """Print every updated window count without truncation.

    Spark's console sink would collect the whole batch on the driver. Instead, executors format one string
    per window, and the driver fetches them one bounded-size partition at a time.
    """
    line = F.concat_ws(
        "|",
        F.lit(""),
        *(F.col(name).cast("string") for name in changes.columns),
        F.lit(""),
    )
    windows = changes.groupBy("window_start").agg(
        F.array_join(F.sort_array(F.collect_list(line)), "\n").alias("text")
    )
    print(f"|{'|'.join(changes.columns)}|")
    with adaptive_execution(changes.sparkSession):
        for (text,) in (
            windows.sortWithinPartitions("window_start")
            .select("text")
            .toLocalIterator(True)
        ):
            print(text)


def _read_countable_reports(topic: Topic, settings: StreamSettings) -> DataFrame:
    # Filter first so that messages excluded from the counts can't advance the watermark.
    reports = statistics.filter_countable(decode(topic.stream())).select(
        "failure_id", "event_time", "appended_at"
    )
    return settings.watermarked(reports, topic)
