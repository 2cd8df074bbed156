"""Tests for the wire format and the shift calendar. The corrupted payloads are synthetic test data."""

import datetime as dt
import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.functions.wire import MESSAGE_FIELDS
from boardpulse.operators import messages, statistics
from tests.comparing import sort_rows, collect_sorted_rows
from tests.datasets import LARGEST, SMALLEST, at, make_df

FIELDS = list(MESSAGE_FIELDS.values())
FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)

integers = st.integers(SMALLEST, LARGEST)
field_names = st.sampled_from([*MESSAGE_FIELDS, "Machine", "remark"])
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(field_names, children, max_size=2),
    max_leaves=3,
)
json_objects = st.dictionaries(field_names, integers | json_values)


def decode_in_python(payload: bytes) -> tuple:
    try:
        fields = json.loads(payload.decode())
    except ValueError:
        fields = {}
    values = (fields.get(name) for name in MESSAGE_FIELDS)
    return tuple(
        value if type(value) is int and SMALLEST <= value <= LARGEST else None
        for value in values
    )


def assert_decoding_matches_python(spark, payloads: list[bytes]) -> None:
    decoded_df = messages.decode(
        make_df(spark, "message_id long, payload binary", list(enumerate(payloads)))
    )
    expected = [
        (message_id, *decode_in_python(payload))
        for message_id, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(decoded_df.select("message_id", *FIELDS)) == expected


@FEW_EXAMPLES
@given(objects=st.lists(json_objects, min_size=10, max_size=20))
def test_decode_matches_strict_parser_on_truncated_payloads_and_trailing_bytes(
    spark, objects
):
    full_payloads = [
        json.dumps(fields, ensure_ascii=False).encode() for fields in objects
    ]
    payloads = [
        payload[:length]
        for payload in full_payloads
        for length in range(len(payload) + 1)
    ]
    suffixes = (
        b" \n",
        b"]",
        b",",
        b"{}",
        b",{}",
        b"x",
        b",{}]",
        b",null]",
        b",null] x",
        b',{"machine":0}]',
    )
    payloads += [payload + suffix for payload in full_payloads for suffix in suffixes]
    assert_decoding_matches_python(spark, payloads)


def test_decode_handles_numeric_edge_cases(spark):
    literals = [
        "0",
        "-0",
        "00",
        "-01",
        "+1",
        "1.0",
        "1e1",
        "-",
        "",
        "１",
        '"1"',
        "9" * 18,
        "9" * 19,
        LARGEST,
        SMALLEST,
    ]
    payloads = [
        (
            "{"
            + ",".join(
                f'"{name}":{literal if name == target_field else 7}'
                for name in MESSAGE_FIELDS
            )
            + "}"
            + suffix
        ).encode()
        for literal, target_field, suffix in itertools.product(
            literals, MESSAGE_FIELDS, ["", "\n", "}"]
        )
    ]
    assert_decoding_matches_python(spark, payloads)


@FEW_EXAMPLES
@given(
    reports=st.lists(
        st.tuples(integers, *[st.none() | integers] * 4), min_size=10, max_size=30
    )
)
def test_encode_decode_round_trip(spark, reports):
    encoded_df = messages.encode(
        make_df(spark, ", ".join(f"{name} long" for name in FIELDS), reports)
    )
    decoded_df = messages.decode(
        encoded_df.select(F.col("message").cast("binary").alias("payload"))
    )
    assert collect_sorted_rows(decoded_df.select(*FIELDS)) == sort_rows(reports)


def test_missing_fields_are_omitted_and_unparseable_fields_are_null(spark):
    submissions_df = make_df(
        spark,
        schemas.SUBMISSIONS,
        [(at("2020-12-10 10:00:10.9"), " +07px", None, "#7", "-3.9")],
    )
    expected = '{"machine":7,"posx":null,"posy":-3,"timestamp":1607594410}'
    assert collect_sorted_rows(messages.serialize_submissions(submissions_df)) == [
        (expected,)
    ]


def test_with_received_at_fills_only_missing_timestamps(spark):
    submissions_df = make_df(
        spark, "id long, received_at timestamp", [(1, None), (2, at("2020-01-01"))]
    )
    now = at("2020-12-10 10:00")
    expected = [(1, dt.datetime(2020, 12, 10, 10)), (2, dt.datetime(2020, 1, 1))]
    assert (
        collect_sorted_rows(messages.with_received_at(submissions_df, now)) == expected
    )
    assert (
        messages.with_received_at(submissions_df.select("id"))
        .filter("received_at IS NULL")
        .isEmpty()
    )


def test_shift_boundaries(spark):
    expected = [
        ("1969-12-31 23:59:59.999999", dt.date(1969, 12, 31), 3),
        ("2020-12-10 00:00:00", dt.date(2020, 12, 10), 1),
        ("2020-12-10 07:59:59.999999", dt.date(2020, 12, 10), 1),
        ("2020-12-10 08:00:00", dt.date(2020, 12, 10), 2),
        ("2020-12-10 15:59:59", dt.date(2020, 12, 10), 2),
        ("2020-12-10 16:00:00", dt.date(2020, 12, 10), 3),
        ("2020-12-10 23:59:59", dt.date(2020, 12, 10), 3),
        ("2020-12-11 00:00:00", dt.date(2020, 12, 11), 1),
    ]
    timestamps_df = make_df(
        spark,
        "text string, event_time timestamp",
        [(text, at(text)) for text, *_ in expected],
    )
    assert (
        collect_sorted_rows(statistics.with_shift(timestamps_df).drop("event_time"))
        == expected
    )
