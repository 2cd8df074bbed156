"""Common table expressions shared by the DuckDB reference queries.

The reference queries define expected results in simple SQL that is not meant to scale. Only tests run them.
"""

SHIFT_COLUMNS = (
    "CAST(event_time AS DATE) AS shift_date, hour(event_time) // 8 + 1 AS shift"
)
ON_GRID = "pos_x >= 0 AND pos_x < max_x AND pos_y >= 0 AND pos_y < max_y"
BOARD_TYPE = "coalesce(nullif(upper(trim(board_type, ' ')), ''), 'UNKNOWN')"


def _json_integer(field: str) -> str:
    is_integer = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{field}' AS BIGINT) END"


def _csv_integer(index: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '-?[0-9]+') THEN TRY_CAST(f[{index}] AS BIGINT) END"


def leading_integer(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^[ \t-\r]*([+-]?[0-9]+)', 1) AS BIGINT)"


def shift_totals_sql(reports_table: str) -> str:
    return f"""
    SELECT failure_id, shift_date, shift, count(*) AS cnt FROM {reports_table}
    WHERE event_time IS NOT NULL AND failure_id IS NOT NULL GROUP BY ALL"""


def sliding_windows_sql(reports_table: str) -> str:
    return f"""
    SELECT r.*, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM {reports_table} r, range(5) t(back)"""


def sessionize_sql(table: str, keys: str, max_gap: str) -> str:
    window_spec = f"(PARTITION BY {keys} ORDER BY event_time)"
    return f"""
    SELECT *, count(*) FILTER (opens) OVER {window_spec} AS session
    FROM (SELECT *, event_time > lag(event_time) OVER {window_spec} + INTERVAL {max_gap} AS opens FROM {table})"""


def upserted_statistics_sql(reports_table: str) -> str:
    return f"""
    SELECT failure_id, shift_date, shift, coalesce(counted.cnt, kept.cnt) AS cnt
    FROM ({shift_totals_sql(reports_table)}) counted FULL JOIN shift_statistics kept USING (failure_id, shift_date, shift)"""


MESSAGE = """'{' || concat_ws(',', '"machine":' || machine_id, '"failure":' || failure_id, '"posx":' || pos_x,
    '"posy":' || pos_y, '"timestamp":' || epoch_s) || '}'"""

REPORTS = f"""
reports AS (
    SELECT * EXCLUDE (rated_at), make_timestamp(epoch_us(rated_at)) AS event_time, {SHIFT_COLUMNS}
    FROM fault_parts
),
period AS (
    SELECT min(event_time) AS first_at, max(event_time) AS last_at,
           min(shift_date) AS first_date, max(shift_date) AS last_date
    FROM reports
),
dates AS (
    SELECT CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS shift_date FROM period
)"""

MESSAGES = f"""
documents AS (
    SELECT message_id, make_timestamp(epoch_us(appended_at)) AS appended_at,
           CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS doc
    FROM report_messages
),
decoded AS (
    SELECT message_id, appended_at, {_json_integer("machine")} AS machine_id,
           {_json_integer("failure")} AS failure_id, {_json_integer("posx")} AS pos_x,
           {_json_integer("posy")} AS pos_y, {_json_integer("timestamp")} AS epoch_s,
           make_timestamp(CASE WHEN epoch_s BETWEEN 0 AND 253402300799 THEN epoch_s END * 1000000) AS event_time,
           {SHIFT_COLUMNS}
    FROM documents
),
countable AS (SELECT * FROM decoded WHERE event_time IS NOT NULL AND failure_id IS NOT NULL)"""

ARCHIVE = rf"""
archived AS (
    SELECT CASE WHEN regexp_full_match(f[1], '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{3}}Z')
                THEN TRY_CAST(f[1][:23] AS TIMESTAMP) END AS event_time,
           {_csv_integer(2)} AS machine_id, {_csv_integer(3)} AS failure_id, {_csv_integer(4)} AS pos_x,
           {_csv_integer(5)} AS pos_y, {_csv_integer(6)} AS epoch_s, {SHIFT_COLUMNS}, file_name
    FROM (SELECT file_name, string_split(csv_line, ',') AS f FROM archive_lines)
    WHERE len(f) = 6
)"""

RUNS = f"""
runs AS (
    SELECT run_id, machine_id, {BOARD_TYPE} AS board_type, boards_made,
           make_timestamp(epoch_us(started_at)) AS started_at, make_timestamp(epoch_us(ended_at)) AS ended_at
    FROM production_runs
),
closed_runs AS (
    SELECT * FROM runs
    WHERE ended_at > started_at AND run_id IN (
        SELECT min(run_id) FROM production_runs GROUP BY machine_id, board_type, started_at, ended_at, boards_made
    )
)"""

TESTS = """
tests AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(tested_at)) AS tested_at) FROM board_tests),
entries AS (
    SELECT test_id, machine_id, tested_at, place, entry.failure_id, entry.pos_x, entry.pos_y
    FROM (SELECT *, unnest(findings) AS entry, generate_subscripts(findings, 1) AS place FROM tests)
)"""
