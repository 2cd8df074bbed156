"""Per-key event throttling with a cooldown, without scanning all of a hot key's events in one task.

Whether an event is kept depends on the previously kept event, so the scan is sequential. However, only
the first few events of a time block can be its entry (first kept event), and most entries lead to the
same exit (last kept event). Candidate exits are therefore computed per block in parallel, a short
sequential pass over them resolves each block's actual entry, and the blocks are then throttled in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.numbers import floor_div
from boardpulse.primitives.tasks import map_groups

_COOLDOWNS_PER_BLOCK = 16


def throttle(events: DataFrame, key: str, quiet: int) -> DataFrame:
    """Keep each key's first event by ``at``, then each event at least ``quiet`` after the previously kept one."""
    block_size = quiet * _COOLDOWNS_PER_BLOCK
    events = events.select(key, floor_div("at", block_size).alias("block"), "at")

    def compute_exits(table: pa.Table, groups: np.ndarray) -> pa.Table:
        at = table["at"].to_numpy()
        next_idx = _first_at_or_after(groups, at, at + quiet)
        exit_idx = np.where(next_idx < 0, np.arange(len(at)), next_idx)
        while (exit_idx[exit_idx] != exit_idx).any():
            exit_idx = exit_idx[exit_idx]
        in_first_cooldown = at < table["block"].to_numpy() * block_size + quiet
        entry_idx = np.flatnonzero(
            np.append(True, (groups[1:] != groups[:-1]) | in_first_cooldown[:-1])
        )
        # Deduplicate consecutive entries that share an exit, keeping the last.
        entry_idx = entry_idx[
            np.append(exit_idx[entry_idx[1:]] != exit_idx[entry_idx[:-1]], True)
        ]
        return table.take(entry_idx).append_column(
            "exit", pa.array(at[exit_idx[entry_idx]])
        )

    def resolve_entries(table: pa.Table, groups: np.ndarray) -> pa.Table:
        cooldown_end = table["exit"].to_numpy() + quiet
        next_idx = _first_at_or_after(groups, table["at"].to_numpy(), cooldown_end)
        is_reachable = _mark_reachable_rows(groups, next_idx)
        opens_at = np.full(len(groups), np.iinfo(np.int64).min)
        has_next = is_reachable & (next_idx >= 0)
        opens_at[next_idx[has_next]] = cooldown_end[has_next]
        return (
            table.select([key, "block"])
            .append_column("opens_at", pa.array(opens_at))
            .filter(is_reachable)
        )

    def throttle_blocks(table: pa.Table, groups: np.ndarray) -> pa.Table:
        at = table["at"].to_numpy()
        return table.select([key, "at"]).filter(
            _mark_reachable_rows(groups, _first_at_or_after(groups, at, at + quiet))
        )

    exits = map_groups(
        events,
        [key, "block"],
        ["at"],
        compute_exits,
        f"{key} long, block long, at long, exit long",
    )
    entries = map_groups(
        exits, [key], ["at"], resolve_entries, f"{key} long, block long, opens_at long"
    )
    eligible_events = events.join(entries, [key, "block"]).filter(
        F.col("at") >= F.col("opens_at")
    )
    return map_groups(
        eligible_events, [key, "block"], ["at"], throttle_blocks, f"{key} long, at long"
    )


def _first_at_or_after(
    groups: np.ndarray, at: np.ndarray, min_at: np.ndarray
) -> np.ndarray:
    """Return, for each row, the index of the first row in its group with ``at >= min_at``, or -1 if there is none."""
    unique_times, rank = np.unique(at, return_inverse=True)
    group_offsets = groups * (len(unique_times) + 1)
    match_idx = np.searchsorted(
        group_offsets + rank, group_offsets + np.searchsorted(unique_times, min_at)
    )
    return np.where(np.append(groups, -1)[match_idx] == groups, match_idx, -1)


def _mark_reachable_rows(groups: np.ndarray, next_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the rows reachable by following ``next_idx`` from each group's first row."""
    is_reachable = np.zeros(len(groups), bool)
    frontier = np.flatnonzero(np.diff(groups, prepend=-1))
    while len(frontier):
        is_reachable[frontier] = True
        frontier = next_idx[frontier]
        frontier = frontier[frontier >= 0]
    return is_reachable
