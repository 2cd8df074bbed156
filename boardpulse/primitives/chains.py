"""Sessionization that scales even when much of the table shares one key and timestamp.

The table is range-partitioned by (time, id) into slices of roughly equal size. Ids are unique, so even
a hot key is split. Rows are sessionized within each slice; only sessions near a boundary are then merged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal
from boardpulse.primitives.timeline import running_frame
from boardpulse.workspace import materialize

SLICE_ROWS = 2_000_000

_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16


def sessionize_rows(
    df: DataFrame, keys: Sequence[str], max_gap: int, rows_per_slice: int = SLICE_ROWS
) -> DataFrame:
    """Sessionize rows with a unique ``id`` and a time ``at``, returning all but the first row of each session.

    Ordered by time and id, a row continues a session if the previous row with the same key is at most
    ``max_gap`` earlier. The result has ``id``, ``chain_id`` (the id of the session's first row) and
    ``place`` (the offset from that row, starting at 1).
    """
    bounds = _sample_slice_bounds(df, rows_per_slice)
    bound_times, _ = _bounds_to_columns(bounds)
    ts = F.col("at")
    window = Window.partitionBy(*keys, "slice").orderBy("at", "id")
    near_start_cutoff = F.get(bound_times, F.col("slice") - 1) + max_gap
    near_end = ts >= F.get(bound_times, F.col("slice")) - max_gap
    has_neighbour = (ts - F.lag(ts).over(window) <= max_gap) | (
        F.lead(ts).over(window) - ts <= max_gap
    )
    # Most rows are single-row sessions, so filter them out before the more expensive numbering step.
    candidates = (
        _with_slice(df, bounds)
        .withColumn("linkable", has_neighbour | (ts <= near_start_cutoff) | near_end)
        .filter("linkable")
        .withColumns({"last": ts, "size": F.lit(1)})
    )
    sessionized = _sessionize_segments(candidates, [*keys, "slice"], max_gap)
    if bounds:
        sessionized = materialize(sessionized)
        near_boundary = F.col("ends_chain") & (
            (F.col("chain_at") <= near_start_cutoff) | near_end
        )
        sessionized = _merge_sessions_across_slices(
            sessionized, sessionized.filter(near_boundary), keys, max_gap
        )
    return sessionized.filter("place > 0").select("id", "chain_id", "place")


def _merge_sessions_across_slices(
    df: DataFrame, session_ends: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge and renumber sessions that span slices. Each key has at most two candidate sessions per slice."""
    segments = session_ends.withColumns(
        {"id": F.col("chain_id"), "at": F.col("chain_at"), "size": F.col("place") + 1}
    )
    continuations = (
        _sessionize_segments(segments, keys, max_gap)
        .filter("place > 0")
        .select(
            F.col("id").alias("chain_id"),
            F.col("chain_id").alias("origin"),
            F.col("place").alias("offset"),
        )
    )
    return df.join(continuations, "chain_id", "left").withColumns(
        {
            "chain_id": F.coalesce("origin", "chain_id"),
            "place": F.col("place") + F.zeroifnull("offset"),
        }
    )


def _sessionize_segments(
    segments: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize segments of ``size`` rows from ``at`` to ``last``; ``place`` counts the session's earlier rows."""
    window = Window.partitionBy(*keys).orderBy("at", "id")
    continues_session = F.coalesce(
        F.col("at") - F.lag("last").over(window) <= max_gap, F.lit(False)
    )
    flagged = segments.withColumns(
        {
            "continues": continues_session,
            "ends_chain": F.coalesce(
                F.lead("at").over(window) - F.col("last") > max_gap, F.lit(True)
            ),
            "rows_before": F.sum("size").over(running_frame(window)) - F.col("size"),
        }
    )

    def first_in_session(column: str) -> Column:
        return F.last(
            F.when(~F.col("continues"), F.col(column)), ignorenulls=True
        ).over(running_frame(window))

    return flagged.withColumns(
        {
            "chain_id": first_in_session("id"),
            "chain_at": first_in_session("at"),
            "place": F.col("rows_before") - first_in_session("rows_before"),
        }
    )


def _sample_slice_bounds(df: DataFrame, rows_per_slice: int) -> list[tuple[int, int]]:
    """Pick sorted (time, id) boundaries from a bounded sample. They affect only load balance, never results."""
    row_count = df.count()
    num_slices = min(math.ceil(row_count / rows_per_slice), _MAX_SLICES)
    if num_slices <= 1:
        return []
    sample = (
        df.select("at", "id")
        .sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0)
        .collect()
    )
    step = max(len(sample) // num_slices, 1)
    return sorted(map(tuple, sample))[step::step]


def _with_slice(df: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Add ``slice``, the number of boundaries at or before the row, using binary search."""
    times, ids = _bounds_to_columns(bounds)
    df = df.withColumn("slice", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_slice = F.col("slice") + (1 << bit)
        bound_time = F.get(times, candidate_slice - 1)
        bound_id = F.get(ids, candidate_slice - 1)
        at_or_after_bound = (bound_time < F.col("at")) | (
            (bound_time == F.col("at")) & (bound_id <= F.col("id"))
        )
        df = df.withColumn(
            "slice",
            F.when(at_or_after_bound, candidate_slice).otherwise(F.col("slice")),
        )
    return df


def _bounds_to_columns(bounds: list[tuple[int, int]]) -> tuple[Column, Column]:
    times = [ts for ts, _ in bounds]
    ids = [row_id for _, row_id in bounds]
    return typed_literal(times, "array<long>"), typed_literal(ids, "array<long>")
