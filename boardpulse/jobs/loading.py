"""Load topic messages into report tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.functions.grid import DEFECT_LOCATION_COLUMNS
from boardpulse.operators.messages import decode, with_validation_result
from boardpulse.primitives.aggregates import all_not_null
from boardpulse.primitives.numbering import with_dense_index
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import StoredTable
from boardpulse.workspace import materialize

# The report history schema plus the source ``message_id``, which is null for older rows.
HISTORY_WITH_MESSAGE_ID = TableLayout(
    f"{schemas.REPORT_HISTORY.schema}, message_id long"
)
ACCEPTED_REPORTS = TableLayout(
    "message_id long, machine_id long, failure_id long, pos_x long, pos_y long, event_time timestamp"
)
REJECTED_MESSAGES = TableLayout(f"{schemas.MESSAGES}, verdict string")


def filter_complete_reports(messages: DataFrame) -> DataFrame:
    """Return decoded messages with a machine, failure and cell. ``rated_at`` falls back from event to arrival time."""
    complete_reports = decode(messages).filter(all_not_null(*DEFECT_LOCATION_COLUMNS))
    return complete_reports.select(
        "message_id",
        *DEFECT_LOCATION_COLUMNS,
        F.coalesce("event_time", "appended_at").alias("rated_at"),
    )


def load_reports(messages: DataFrame, history_table: StoredTable) -> None:
    """Append new complete messages to a ``HISTORY_WITH_MESSAGE_ID`` table, with ids above the current maximum.

    Each row is written atomically with its message id, so no message is loaded twice even after a crash.
    """
    stored_reports = history_table.read()
    new_reports = materialize(
        filter_complete_reports(messages).join(
            stored_reports, "message_id", "left_anti"
        )
    )
    max_id = stored_reports.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    history_table.append(
        with_dense_index(new_reports, "message_id").withColumn(
            "id", max_id + F.col("index") + 1
        )
    )


def validate_messages(
    messages: DataFrame,
    machines: DataFrame,
    failures: DataFrame,
    accepted: StoredTable,
    rejected: StoredTable,
) -> None:
    """Write valid messages as typed reports and quarantine the rest with their payload and rejection reason."""
    is_valid = F.col("verdict") == "ok"
    validated = with_validation_result(decode(messages), machines, failures)
    # Materialize so both outputs share one read of the topic and each message is written to exactly one.
    validated = materialize(
        validated.withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    accepted.replace(validated.filter(is_valid))
    rejected.replace(validated.filter(~is_valid))
