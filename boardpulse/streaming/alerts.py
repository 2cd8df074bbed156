"""Alert on bursts of reports from a machine.

Per-machine state in Spark would cause skew by sending all of a busy machine's messages to one task. Instead,
each batch is processed in parallel time blocks, with a small amount of state stored in two tables: the
arrivals of the last few minutes and the alerts already raised. Batches must be in arrival order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.functions import calendar
from boardpulse.functions.calendar import DAY, MINUTE
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.messages import decode
from boardpulse.primitives import timeline
from boardpulse.primitives.aggregates import all_not_null, count_by
from boardpulse.primitives.joins import lookup_join
from boardpulse.primitives.throttle import throttle
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_labelled_stream
from boardpulse.workspace import cached, materialize

ALERTS = TableLayout(
    "message_id long, machine_id long, alert_at timestamp, recent_cnt long, day long",
    partition_by=("day",),
)

_RECENT_ARRIVALS_LAYOUT = TableLayout("machine_id long, at long, cnt long")
_ARRIVAL_KEY = ["machine_id", "at"]
_SPANS_PER_BLOCK = 24


@dataclass(frozen=True)
class AlertRule:
    """Alert on ``messages`` arrivals in less than ``span``, with a cooldown of ``quiet`` (both in microseconds)."""

    messages: int = 5
    span: int = 5 * MINUTE
    quiet: int = 30 * MINUTE


DEFAULT_RULE = AlertRule()


def start_alerts(
    topic: Topic,
    table: StoredTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rule: AlertRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Append each alert exactly once to an ``ALERTS`` table. Counts and cooldowns persist across restarts."""
    state_table = StoredTable(
        table.spark, f"{checkpoint}/recent_arrivals", _RECENT_ARRIVALS_LAYOUT
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            min_at, max_at = batch.agg(F.min("at"), F.max("at")).first()
            if min_at is None:
                return
            arrivals = count_by(batch, *_ARRIVAL_KEY).withColumn(
                "new_cnt", F.col("cnt")
            )
            arrivals = arrivals.unionByName(
                state_table.read(), allowMissingColumns=True
            )
            # Write alerts before updating state, so a retried batch never sees updated state without its alerts.
            if not table.has_written(label):
                days = timeline.assign_overlapping_blocks(
                    batch, DAY, rule.quiet, rule.quiet
                ).select("block")
                existing_alerts = table.read_partitions(days).filter(
                    F.unix_micros("alert_at") > min_at - rule.quiet
                )
                with cached(_detect_bursts(arrivals, rule)) as bursts:
                    table.append(
                        _build_alerts(batch, bursts, existing_alerts, rule), label
                    )
            state_table.replace(
                arrivals.filter(F.col("at") > max_at - rule.span), label
            )

    reports = decode(topic.stream()).filter(all_not_null("machine_id", "failure_id"))
    messages = reports.select(
        "message_id", "machine_id", calendar.to_epoch_micros("appended_at")
    )
    return start_labelled_stream(
        messages, process_batch, f"{checkpoint}/progress", settings
    )


def _detect_bursts(arrivals: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the timestamps at which new messages meet the threshold, with the count ``before`` those messages."""
    window = Window.partitionBy("machine_id", "block").orderBy("at")
    expired_count = F.zeroifnull(
        F.sum("cnt").over(timeline.older_than_frame(window, rule.span - 1))
    )
    return (
        timeline.assign_overlapping_blocks(
            arrivals, rule.span * _SPANS_PER_BLOCK, reach_ahead=rule.span
        )
        .withColumn("recent", F.sum("cnt").over(window) - expired_count)
        .filter(
            F.col("home")
            & F.col("new_cnt").isNotNull()
            & (F.col("recent") >= rule.messages)
        )
        .select(*_ARRIVAL_KEY, (F.col("recent") - F.col("new_cnt")).alias("before"))
    )


def _build_alerts(
    messages: DataFrame, bursts: DataFrame, existing_alerts: DataFrame, rule: AlertRule
) -> DataFrame:
    """Throttle bursts by the cooldown period and find the message that triggers each remaining alert."""
    existing_alerts = existing_alerts.select(
        "machine_id", calendar.to_epoch_micros("alert_at")
    )
    candidates = throttle(
        bursts.select(*_ARRIVAL_KEY).union(existing_alerts), "machine_id", rule.quiet
    )
    # Exclude the existing alerts, and any alert that a late message would trigger just before one of them.
    in_cooldown = (F.col("machine_id") == F.col("alerted")) & (
        F.abs(F.col("at") - F.col("alerted_at")) < rule.quiet
    )
    candidates = candidates.join(
        existing_alerts.toDF("alerted", "alerted_at"), in_cooldown, "left_anti"
    ).join(bursts, _ARRIVAL_KEY)
    # Only the first few messages per timestamp can trigger an alert, so each task drops the rest before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*_ARRIVAL_KEY).orderBy("message_id")
    )
    return (
        lookup_join(
            messages, materialize(candidates), _ARRIVAL_KEY, spread_by="message_id"
        )
        .filter(F.col("before").isNotNull())
        .withColumn("place", row_number)
        .filter(F.col("place") <= rule.messages)
        .filter(F.col("place") == F.greatest(F.lit(1), rule.messages - F.col("before")))
        .withColumns(
            {
                "alert_at": F.timestamp_micros("at"),
                "recent_cnt": F.col("before") + F.col("place"),
            }
        )
        .withColumn("day", floor_div("at", DAY))
    )
