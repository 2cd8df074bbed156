"""Publish form submissions to the report topic as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boardpulse.jobs.publishing import publish_submissions
from boardpulse.sources.topics import Topic
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_update_stream


def start_intake(
    submissions: DataFrame,
    topic: Topic,
    checkpoint: str,
    settings: StreamSettings = LIVE,
) -> StreamingQuery:
    """Publish a stream of submissions with at-least-once delivery: a batch may be republished after a crash."""
    return start_update_stream(
        submissions,
        lambda batch: publish_submissions(batch, topic),
        checkpoint,
        settings,
    )
