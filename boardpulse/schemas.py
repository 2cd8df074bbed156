"""Explicit schemas for the tables the library reads and writes. Schemas are never inferred from data."""

from dataclasses import dataclass, replace

# The input tables of a dataset.
FAULT_PARTS = "report_id long, machine_id long, failure_id long, pos_x long, pos_y long, rated_at timestamp"
MESSAGES = "message_id long, appended_at timestamp, payload binary"
ARCHIVE_LINES = "file_name string, csv_line string"
SUBMISSIONS = "received_at timestamp, id_machine string, id_failure string, pos_x string, pos_y string"
MACHINES = "machine_id long, machine_name string, max_x long, max_y long, site_id long"
FAILURES = "failure_id long, failure_name string, description string"
SHIFT_STATISTICS = "failure_id long, cnt long, shift_date date, shift long"
STATISTIC_REQUESTS = "request_id long, shift_text string, date_text string"
SITES = "site_id long, site_name string, time_zone string"
PRODUCTION_RUNS = (
    "run_id long, machine_id long, board_type string, started_at timestamp, ended_at timestamp, "
    "boards_made long"
)
READINGS = ("solder_temp_c", "paste_pct", "offset_um", "warp_um")
BOARD_TESTS = (
    "test_id long, machine_id long, tested_at timestamp, "
    f"readings struct<{', '.join(f'{name}: double' for name in READINGS)}>, "
    "findings array<struct<failure_id: long, pos_x: long, pos_y: long>>, scrapped boolean"
)

# Maximum lengths of the catalog tables' text columns, in Unicode code points.
TEXT_LIMITS = {"name": 255, "description": 4095}


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and constraints of an output table.

    Attributes:
        schema: Comma-separated ``name type`` pairs, with primitive types only.
        keys: Primary key columns. Empty for an append-only table.
        partition_by: Partition columns, for tables that grow with the number of reports.
        precedence: Columns whose larger values win an upsert; the later write wins only on ties.
        required: Non-nullable columns. If any are set, writes with a null in one of them or with a
            duplicate key are rejected.
        insert_only: Whether a row with an existing key is rejected instead of upserted.
    """

    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    insert_only: bool = False

    @property
    def updatable(self) -> bool:
        return bool(self.keys) and not self.insert_only

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def requiring_all(self, but: str | None = None) -> "TableLayout":
        return replace(
            self, required=tuple(name for name in self.columns if name != but)
        )


SHIFT_KEY = ("shift_date", "shift", "failure_id")

MACHINE_CATALOG = TableLayout(
    "id long, name string, max_x long, max_y long", keys=("id",)
).requiring_all(but="name")
FAILURE_CATALOG = TableLayout(
    "id long, name string, description string", keys=("id",)
).requiring_all(but="description")
REPORT_HISTORY = TableLayout(
    "id long, machine_id long, failure_id long, pos_x long, pos_y long, rated_at timestamp",
    keys=("id",),
    insert_only=True,
).requiring_all()
LOADED_MESSAGES = TableLayout(
    "message_id long, id long", keys=("message_id",), insert_only=True
).requiring_all()
STATISTICS = TableLayout(SHIFT_STATISTICS, keys=SHIFT_KEY).requiring_all()
