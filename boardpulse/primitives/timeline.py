"""Time-based joins that scale with input and output size, avoiding a cross product per key.

Both sides are unioned into one timeline per key, partitioned into time blocks to spread a hot key
over many tasks, and matched with a running window. This costs a sort, whereas a range join would
compare every pair of rows with the same key. Timestamps are epoch microseconds in ``at``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardpulse.functions.calendar import DAY
from boardpulse.functions.numbers import floor_div
from boardpulse.primitives.aggregates import count_by

# Longer blocks replicate fewer rows to adjacent blocks; shorter ones reduce skew from hot keys.
_HORIZONS_PER_BLOCK = 16
_RANKS_PER_BUCKET = 32


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def older_than_frame(window: WindowSpec, age: int) -> WindowSpec:
    """Return a window frame covering all rows more than ``age`` earlier than the current row.

    The frame only expands, so Spark evaluates it in one pass.
    """
    return window.rangeBetween(Window.unboundedPreceding, -age - 1)


def assign_overlapping_blocks(
    df: DataFrame, block: int, reach_back: int = 0, reach_ahead: int = 0
) -> DataFrame:
    """Replicate each row to every time ``block`` from ``at - reach_back`` to ``at + reach_ahead``.

    ``home`` flags the copy in the block that contains the row's own timestamp.
    """
    at = F.col("at")
    block_ids = F.sequence(
        floor_div(at - reach_back, block), floor_div(at + reach_ahead, block)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "home", F.col("block") == floor_div(at, block)
    )


def asof_join(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block: int = DAY,
) -> DataFrame:
    """Add ``value_col`` to each probe row from its key's latest change at or before its timestamp.

    Probe rows are deduplicated and counted in ``cnt``. Ties between changes with the same timestamp
    resolve to the greatest value. Each block's initial value is forward-filled from earlier blocks,
    using a window over one row per block.
    """
    block_id = floor_div("at", block).alias("block")
    last_changes = changes.groupBy(*keys, block_id).agg(
        F.max(F.struct("at", value_col)).alias("change")
    )
    changes = changes.groupBy(*keys, "at").agg(
        F.max(value_col).alias(value_col), block_id
    )
    initial_values = (
        last_changes.unionByName(
            probes.select(*keys, block_id).distinct(), allowMissingColumns=True
        )
        .withColumn(
            "change",
            F.last("change", True).over(
                preceding_frame(Window.partitionBy(*keys).orderBy("block"))
            ),
        )
        .filter(F.col("change").isNotNull())
        .select(*keys, "block", "change.*")
    )
    # Probe rows still have a null value, so they sort after changes with the same timestamp.
    window = Window.partitionBy(*keys, "block").orderBy(
        "at", F.asc_nulls_last(value_col)
    )
    return (
        probes.groupBy(*probes.columns)
        .agg(F.count("*").alias("cnt"), block_id)
        .unionByName(changes.unionByName(initial_values), allowMissingColumns=True)
        .withColumn(value_col, F.last(value_col, True).over(running_frame(window)))
        .filter(F.col("cnt").isNotNull())
        .drop("block")
    )


def asof_join_forward(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Add ``next_at`` to each probe row: the time of its key's first event in ``[at, at + horizon]``, or null."""
    block = _HORIZONS_PER_BLOCK * horizon
    events = events.select(*keys, "at", F.col("at").alias("event_at")).distinct()
    is_probe = F.col("event_at").isNull()
    desc_window = Window.partitionBy(*keys, "block").orderBy(F.desc("at"), is_probe)
    next_event_at = F.min("event_at").over(running_frame(desc_window))
    return (
        assign_overlapping_blocks(probes, block)
        .unionByName(
            assign_overlapping_blocks(events, block, reach_back=horizon),
            allowMissingColumns=True,
        )
        .withColumn(
            "next_at", F.when(next_event_at - F.col("at") <= horizon, next_event_at)
        )
        .filter(is_probe)
        .select(*probes.columns, "next_at")
    )


def join_next_event_per_kind(
    events: DataFrame, key: str, kind: str, horizon: int
) -> DataFrame:
    """Join each event to its key's first strictly later event of each ``kind`` within ``horizon``.

    Events must be unique by key, kind and timestamp. The match is added as ``next_<kind>`` and ``next_at``.

    An event is the next of its kind for one contiguous time range before it, bounded by the horizon
    or the previous event of that kind. Events are therefore ranked by time, and each range is
    joined only to the few rank buckets it overlaps, regardless of event density.
    """
    window = Window.partitionBy(key, "block").orderBy("at")
    rank = F.col("rank")
    start_rank = F.col("since")
    ranked = assign_overlapping_blocks(
        events, _HORIZONS_PER_BLOCK * horizon, reach_back=horizon
    ).withColumns(
        {
            "rank": F.count("*").over(older_than_frame(window, 0)),
            "expired": F.count("*").over(older_than_frame(window, horizon)),
            "is_followed": F.lead("at").over(window) - F.col("at") <= horizon,
        }
    )
    probes = ranked.filter("home AND is_followed").withColumn(
        "bucket", floor_div(rank, _RANKS_PER_BUCKET)
    )
    # Ordering by every column keeps the same projection on both sides of the join, so they share one shuffle.
    prev_kind_rank = F.lag(rank).over(
        Window.partitionBy(key, "block", kind).orderBy("at", *events.columns, "home")
    )
    bucket_ids = F.sequence(
        floor_div(start_rank, _RANKS_PER_BUCKET), floor_div(rank - 1, _RANKS_PER_BUCKET)
    )
    rank_ranges = (
        ranked.withColumn("since", F.greatest("expired", prev_kind_rank))
        .filter(start_rank < rank)
        .withColumn("bucket", F.explode(bucket_ids))
        .select(
            key,
            "block",
            "bucket",
            start_rank,
            *(F.col(c).alias(f"next_{c}") for c in ("rank", kind, "at")),
        )
    )
    return (
        probes.join(rank_ranges, [key, "block", "bucket"])
        .filter((rank >= start_rank) & (rank < F.col("next_rank")))
        .select(*events.columns, f"next_{kind}", "next_at")
    )


def count_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    block: int = DAY,
) -> DataFrame:
    """Count events with matching keys and ``start <= at < end`` for each group of intervals, as ``cnt``.

    An event counts once per interval that contains it. Intervals must be non-empty. They are split at
    block boundaries, and each segment's count is the difference in the block's running count between
    its two endpoints.
    """
    start = F.col("start")
    end = F.col("end")
    block_start = F.col("block") * block

    def make_bound(at: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), F.lit(sign).alias("sign"))

    bounds = F.array(
        make_bound(F.greatest(start, block_start), -1),
        make_bound(F.least(end, block_start + block), 1),
    )
    endpoints = intervals.withColumn(
        "block",
        F.explode(F.sequence(floor_div(start, block), floor_div(end - 1, block))),
    ).select(*dict.fromkeys([*keys, *group_by]), "block", F.inline(bounds))
    event_counts = count_by(events, *keys, "at").withColumn(
        "block", floor_div("at", block)
    )
    # Endpoints have a null count, so they sort before events with the same timestamp.
    running_count = F.sum("cnt").over(
        running_frame(Window.partitionBy(*keys, "block").orderBy("at", "cnt"))
    )
    return (
        endpoints.unionByName(event_counts, allowMissingColumns=True)
        .withColumn("before", F.zeroifnull(running_count))
        .filter(F.col("sign").isNotNull())
        .groupBy(*group_by)
        .agg(F.sum(F.col("before") * F.col("sign")).alias("cnt"))
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add ``session_start``, grouping each key's ``first``..``last`` intervals at most ``gap`` apart into sessions.

    All intervals for a key are processed in one task, so pre-aggregate raw events first. Events in a
    time bucket no longer than ``gap`` always share a session, so each bucket reduces to one interval
    regardless of event volume.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(preceding_frame(window))
    new_session_start = F.when(
        prev_max_end.isNull() | (F.col("first") - prev_max_end > gap), F.col("first")
    )
    with_boundaries = intervals.withColumn("opening", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("opening").over(window)
    ).drop("opening")
