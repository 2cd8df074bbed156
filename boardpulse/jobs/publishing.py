"""Publish reports to a topic."""

from pyspark.sql import DataFrame

from boardpulse.operators import messages
from boardpulse.sources.topics import Topic


def publish_submissions(submissions: DataFrame, topic: Topic) -> None:
    """Publish one message per form submission, filling missing timestamps with the current time."""
    topic.publish(
        messages.serialize_submissions(messages.with_received_at(submissions))
    )


def publish_reports(reports: DataFrame, topic: Topic) -> None:
    """Publish typed reports, such as archived, synthetic or automatically captured ones."""
    topic.publish(messages.encode(reports))
