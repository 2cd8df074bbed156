"""Tests for constraints, loading and serving in a file- or database-backed installation."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from boardpulse import schemas
from boardpulse.jobs import setup
from boardpulse.jobs.installation import ReportLoader
from boardpulse.jobs.page_data import write_page_data
from boardpulse.sources.topics import MessageFolder
from boardpulse.streaming.runtime import CATCH_UP
from tests.comparing import collect_sorted_rows
from tests.datasets import make_arrow_table, at, make_df, payload

DAY = dt.date(2024, 3, 1)
MORNING = at("2024-03-01 08:00")
EVENING = at("2024-03-01 23:59:59")
HISTORY = [(7, 1, 4, 0, 0, MORNING), (3, 1, 4, 0, 0, at("2024-03-01 15:59:59.999999"))]
# Synthetic messages: a duplicate payload, one without a timestamp, and one missing required fields.
MESSAGES = [
    (7, EVENING, payload(MORNING)),
    (-2, EVENING, payload(MORNING)),
    (90, EVENING, b'{"machine":1,"failure":5,"posx":0,"posy":0}'),
    (91, EVENING, b'{"machine":1,"failure":5}'),
]
TOTALS = [(4, DAY, 2, 4, 4), (5, DAY, 3, 1, 1)]
EXPECTED_ERRORS = (ValueError, PySparkException, Py4JJavaError)


def test_load_is_idempotent_and_independent_of_batch_boundaries(spark, tmp_path):
    setup.create_tables(f"{tmp_path}/tables", *setup.create_seed_catalogs(spark))
    topic = MessageFolder(spark, f"{tmp_path}/topic", batch_size=1).create()
    for batch_id, batch in enumerate((MESSAGES[:1], MESSAGES[1:])):
        pq.write_table(
            make_arrow_table(schemas.MESSAGES, batch),
            f"{topic.path}/{batch_id}.parquet",
        )
    file_listings = []
    for attempt in range(2):
        loader = ReportLoader(spark, f"{tmp_path}/tables")
        loader.load_history(make_df(spark, schemas.FAULT_PARTS, HISTORY))
        loader.start(
            topic, f"{tmp_path}/checkpoint{attempt}", CATCH_UP
        ).awaitTermination()
        file_listings.append(sorted((tmp_path / "tables").rglob("*")))
    assert (
        collect_sorted_rows(loader.audited_statistics()) == TOTALS
        and file_listings[0] == file_listings[1]
    )


def test_loading_and_serving_raise_when_installation_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="no installation"):
        ReportLoader(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no installation"):
        write_page_data(spark, str(tmp_path), f"{tmp_path}/page")
