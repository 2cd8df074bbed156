"""Builders for small test datasets. All rows, including the corrupt ones, are synthetic."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardpulse import schemas

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

TABLES = {
    "fault_parts": schemas.FAULT_PARTS,
    "recheck_reports": schemas.FAULT_PARTS,
    "report_messages": schemas.MESSAGES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "submissions": schemas.SUBMISSIONS,
    "machines": schemas.MACHINES,
    "failures": schemas.FAILURES,
    "shift_statistics": schemas.SHIFT_STATISTICS,
    "statistic_requests": schemas.STATISTIC_REQUESTS,
    "sites": schemas.SITES,
    "production_runs": schemas.PRODUCTION_RUNS,
    "board_tests": schemas.BOARD_TESTS,
}
REPORTS = schemas.FAULT_PARTS.replace("rated_at", "event_time")


def at(iso_string: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_string).replace(tzinfo=dt.UTC)


def seconds(count: float) -> dt.timedelta:
    return dt.timedelta(seconds=count)


def payload(event_time: dt.datetime, machine=1, failure=4, posx=2, posy=3) -> bytes:
    fields = {"machine": machine, "failure": failure, "posx": posx, "posy": posy}
    return json.dumps({**fields, "timestamp": int(event_time.timestamp())}).encode()


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table of a dataset as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with ties, duplicates, extreme values and timestamps on or next to a boundary."""
    rng = random.Random(seed)
    reports = _reports(rng)
    messages = _make_messages(rng)
    return {
        "fault_parts": _shuffle_and_assign_ids(rng, reports),
        "report_messages": _shuffle_and_assign_ids(rng, messages),
        "archive_lines": _make_archive_lines(rng),
        "submissions": [
            (ts, *rng.choices(_FORM_VALUES, k=4))
            for ts in _make_timestamps(rng, at("2024-04-26 07:50"), 200)
        ],
        "machines": _MACHINES,
        "failures": _FAILURES,
        "shift_statistics": [
            (failure, rng.randrange(5), dt.date(2024, 4, day), shift)
            for failure in (-1, 1, 2, 10)
            for day in range(6, 24, 2)
            for shift in (1, 2, 3)
            if rng.random() < 0.7
        ],
        "statistic_requests": _shuffle_and_assign_ids(
            rng, [(shift, date) for shift in _SHIFT_TEXTS for date in _DATE_TEXTS]
        ),
        "sites": _SITES,
        "production_runs": _shuffle_and_assign_ids(
            rng, _make_production_runs(rng, reports)
        ),
        "board_tests": _make_board_tests(rng, reports, messages),
    }


_MACHINES = [
    (1, "Press", 5, 6, 1),
    (2, "Press", 1, 9, 2),
    (3, None, 0, 4, 3),
    (4, ' "Löt\\er"\n\t\x01/😀 ', 70, 66, 4),
    (5, "😀" * 255, -2, -2, None),
    (6, "x" * 256, 2, 2, 99),
    (LARGEST, "", 3, 3, 5),
]
_FAILURES = [
    (1, "Crack", None),
    (2, "Crack", ""),
    (3, "é" * 256, "a\r\nb"),
    (10, "Dust", "d" * 4095),
    (7, "", "d" * 4096),
]
_TIME_ZONES = ["Europe/Berlin", "Asia/Kathmandu", "+02:00", "asia/tokyo", "PST"]
_SITES = [(site_id, "Hall", zone) for site_id, zone in enumerate(_TIME_ZONES, 1)]
_FORM_VALUES = [
    *(
        "1",
        "2",
        "10",
        "-1",
        "007",
        "+3",
        "-0",
        "3px",
        "3.7",
        "7e2",
        " 4",
        "\t\r\n\x0b\x0c5",
        "5 6",
        "0x1F",
    ),
    *(
        None,
        "",
        " ",
        "-",
        "+-1",
        "- 1",
        "#7",
        "NaN",
        "７",
        " 7",
        str(LARGEST),
        str(LARGEST + 1),
        str(SMALLEST),
    ),
    "0" * 30 + "9",
]
_SHIFT_TEXTS = ["1", " 2 ", "3", "4", "01", "2\n", "\t1", "", "2 OR 1=1", None]
_DATE_TEXTS = [
    *(
        "2024-04-08",
        " 2024-04-10 ",
        "2024-04-09",
        "2024-02-29",
        "2023-02-29",
        "2024-4-8",
        "2024-04-08\n",
    ),
    *("2024-04-08 00:00", "08.04.2024", "0000-01-01", "2024-04-08' --", "", None),
]
_EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"7",
        b"ping",
        b"\x80\xff",
        b'[{"failure":1,"timestamp":1713772800}]',
    ),
    b'{"machine":1,"failure":1,"posx":1,"posy":1,"timestamp":1713772800',
    b'{"machine":1,"failure":1,"timestamp":1713772800} trailing',
    b'{"machine":1,"failure":1,"timestamp":1713772800}{"machine":2}',
    b'{"machine":1,"failure":1,"timestamp":1713772800,"remark":"\xc3"}',
    b"{'machine':1,'failure':1,'timestamp':1713772800}",
    b'{"machine":"1","failure":2,"posx":1.0,"posy":[1],"timestamp":1713772800}',
    b'{"machine":{"failure":9},"failure":2,"posx":1e1,"posy":true,"timestamp":1713772800}',
    b'\n{ "timestamp" : 1713772800,\n"Failure":3, "posx":-4, "machine":1, "old":{"failure":1} }\n',
    b'{"machine":9223372036854775808,"failure":-9223372036854775808,"posx":0,"posy":0,"timestamp":0}',
    b'{"machine":1,"failure":1,"posx":0,"posy":0,"timestamp":-1}',
    b'{"machine":1,"failure":1,"posx":0,"posy":0,"timestamp":1713772800000}',
    b'{"machine":1,"posx":0,"posy":0,"timestamp":2000000000}',
]
_EDGE_CASE_LINES = [
    *(
        "",
        " ",
        ",,,,,",
        '"","","","","",""',
        ",,,,,,",
        "2024-04-08T06:5",
        '"unclosed,1,2,3,4,5',
        "# 1,2,3,4,5,6",
    ),
    "2024-04-08T07:59:59.999Z,1,2,3,4",
    "2024-04-08T07:59:59.999Z,1,2,3,4,",
    '2024-04-08T08:00:00.000Z,"1",2,+3, 4,5.0',
    f"2024-04-10T16:00:00.000Z,{LARGEST + 1},-1,007,{SMALLEST},1e3",
    "2024-02-30T08:00:00.000Z,1,2,3,4,5",
    "2024-04-08T24:00:00.000Z,1,2,3,4,5",
    "2024-04-08 08:00:00,1,2,3,4,5",
    "2024-04-08T08:00:00.000Z,,,,,",
]


def _shuffle_and_assign_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle the rows and prepend unique random ids that are uncorrelated with time."""
    ids = rng.sample(range(-50, 10**12), len(rows))
    return rng.sample([(row_id, *row) for row_id, row in zip(ids, rows)], len(rows))


def _make_timestamps(
    rng: random.Random, start: dt.datetime, count: int
) -> list[dt.datetime]:
    """Generate timestamps that advance by the analyses' time thresholds, with occasional one-microsecond jitter."""
    timestamps, ts = [], start
    for _ in range(count):
        ts += seconds(
            rng.choices(
                [0, 1, 5, 55, 60, 300, 600, 900, 1800, 28800],
                [9, 3, 7, 4, 9, 7, 4, 2, 1, 0.5],
            )[0]
        )
        if rng.random() < 0.05:
            ts = ts.replace(minute=0, second=0) + seconds(3600)
        timestamps.append(
            ts + dt.timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
        )
    return timestamps


def _make_defect_key(rng: random.Random, machine: int) -> tuple:
    extremes = [LARGEST, LARGEST - 1, SMALLEST]
    coords = {
        1: [-1, 0, 0, 0, 1, 1, 4, 5],
        4: [62, 63, 63, 64, 65],
        77: extremes,
        LARGEST: [0, 1, 2, *extremes],
    }
    return (
        machine,
        rng.choice([1, 1, 1, 2, 2, 3, 10, -1]),
        *rng.choices(coords.get(machine, [0, 0, 1, 2]), k=2),
    )


def _reports(rng: random.Random) -> list[tuple]:
    rows = []
    for machine, count in {
        1: 420,
        2: 90,
        3: 30,
        4: 240,
        77: 40,
        -3: 2,
        LARGEST: 24,
    }.items():
        for start in (at("2024-03-10 07:50"), at("2024-03-30 16:00")):
            rows += [
                (*_make_defect_key(rng, machine), ts)
                for ts in _make_timestamps(rng, start, count // 2)
            ]
    duplicates = [(2, 3, 0, 8, at("2024-03-31 01:00"))] * (len(rows) // 2)
    return (
        rows
        + duplicates
        + [(8, 1, 0, 0, at("2024-03-20"))] * 2
        + [(9, 1, 0, 0, at("2024-04-03 23:59:59.999999"))]
    )


def _make_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for machine, count in {1: 400, 2: 150, 77: 30, None: 10}.items():
        for arrival in _make_timestamps(rng, at("2024-04-22 15:50"), count):
            event_time = arrival - seconds(
                rng.choice([0, 0, 0, 0, 1, 300, 600, -60, 8 * 3600, 86400])
            )
            _, failure, x, y = _make_defect_key(rng, machine)
            message = (
                arrival,
                payload(event_time, machine, failure, x, rng.choice([y, y, None])),
            )
            rows += [message] * rng.choice([1, 1, 1, 2, 6])
    rows += [(at("2024-04-22 16:00"), body) for body in _EDGE_CASE_PAYLOADS]
    last_arrival = max(arrival for arrival, _ in rows)
    return [
        *rows,
        (last_arrival, payload(at("2038-01-19 03:14:08"))),
        (last_arrival, payload(at("9999-12-31 12:00"))),
    ]


def _make_archive_lines(rng: random.Random) -> list[tuple]:
    lines = [
        ",".join(
            map(
                str,
                (
                    f"{ts:%Y-%m-%dT%H:%M:%S}.000Z",
                    *_make_defect_key(rng, 1),
                    int(ts.timestamp()),
                ),
            )
        )
        for ts in _make_timestamps(rng, at("2024-04-08 07:50"), 300)
    ]
    return [
        (rng.choice(["a.csv", "007", "_b=c/d e.csv"]), line)
        for line in lines + 2 * _EDGE_CASE_LINES
    ]


def _make_production_runs(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    rows = [
        (1, "QX", at("2023-12-01"), at("2024-06-01"), 10**6),
        (6, "IDLE", at("2024-03-15"), at("2024-03-16"), 5),
    ]
    for machine, *_, start in (
        rng.sample(reports[: len(reports) * 2 // 3], 60) + [reports[-5]] * 3
    ):
        duration = rng.choice([None, -60, 0, 1, 3600, 5400, 8 * 3600, 3 * 86400])
        end = None if duration is None else start + seconds(duration)
        board_type = rng.choice(["QX", " qx ", "Orm-20", "élan", "", " ", None, "\tQX"])
        rows += [
            (machine, board_type, start, end, rng.choice([None, 0, -5, 7, 100, 100]))
        ] * rng.choice([1, 1, 2])
    return rows


def _make_board_tests(
    rng: random.Random, reports: list[tuple], messages: list[tuple]
) -> list[tuple]:
    events = [(report[0], report[-1]) for report in rng.sample(reports, 250)]
    events += [
        (1, arrival.replace(microsecond=0)) for arrival, _ in rng.sample(messages, 100)
    ]
    rows = []
    for machine, ts in events:
        defects = [_make_defect_key(rng, machine)[1:] for _ in range(rng.randrange(4))]
        defects += rng.choice(
            [[], [], defects, [None], [(None, 1, 1), (1, None, 0), (1, None, 0)]]
        )
        values = [
            rng.choice(
                [None, 999.9, float("nan"), float("inf"), *[rng.gauss(50, 5)] * 12]
            )
            for _ in range(4)
        ]
        tested_at = ts - seconds(
            rng.choice([0, 0.5, -0.000001, 600, 600.000001, 1800, 1800.000001])
        )
        findings = rng.choice([defects] * 5 + [None])
        readings = rng.choice([tuple(values)] * 5 + [None])
        machine_id = rng.choice([machine] * 9 + [None])
        rows.append(
            (machine_id, tested_at, readings, findings, rng.choice([True, False, None]))
        )
    board_tests = _shuffle_and_assign_ids(rng, rows)
    return board_tests + board_tests[:40]
