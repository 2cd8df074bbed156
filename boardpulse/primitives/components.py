"""Connected components of graphs and of grid cells that are adjacent in space and time."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.primitives.tasks import Batches, map_batches, map_groups, extend_schema
from boardpulse.workspace import materialize

MAX_EDGES_PER_TASK = 1_000_000

# A tile spans 64 by 64 cells and 64 time slots, which bounds per-task memory use.
_TILE_BITS = 6
_AXES = ("pos_x", "pos_y", "slot")
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def label_grid_components(
    nodes: DataFrame,
    board_col: str,
    reach: int = 0,
    min_cnt: int = 1,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` id to the nodes of components whose ``cnt`` sums to at least ``min_cnt``.

    Each node has a unique ``node`` id and a position shared by few other nodes: ``board_col``, ``pos_x``,
    ``pos_y`` and a time ``slot`` of length ``reach``. Two nodes on the same board are adjacent if no
    coordinate differs by more than 1 and their intervals ``first``..``last`` are at most ``reach`` apart.
    Components below ``min_cnt`` may or may not be returned.

    Each space-time tile is labelled within a single task. Nodes on a tile's upper boundaries are replicated
    to the adjacent tiles, so only the small graph of boundary nodes has to be resolved across tasks.
    """
    tiled = nodes.withColumns({"home": F.lit(True), "on_edge": F.lit(False)})
    for axis in _AXES:
        own_tile = F.shiftright(axis, _TILE_BITS)
        mask = (1 << _TILE_BITS) - 1
        on_boundary = F.col(axis).bitwiseAND(mask) == mask
        tiled = tiled.withColumn(
            f"{axis}_tile",
            F.explode(F.sequence(own_tile, own_tile + on_boundary.cast("long"))),
        )
        in_own_tile = F.col(f"{axis}_tile") == own_tile
        tiled = tiled.withColumns(
            {
                "home": F.col("home") & in_own_tile,
                "on_edge": F.col("on_edge") | on_boundary,
            }
        )
    columns = [*nodes.columns, "home", "on_edge"]

    def label_tiles(table: pa.Table, tile_ids: np.ndarray) -> pa.Table:
        root = _find_tile_roots(table, tile_ids, reach)
        meets_min_cnt = np.bincount(root, table["cnt"].to_numpy()) >= min_cnt
        may_span_tiles = np.bincount(root, table["on_edge"].to_numpy()) > 0
        return (
            table.select(columns)
            .append_column("label", table["node"].take(root))
            .filter((meets_min_cnt | may_span_tiles)[root])
        )

    schema = extend_schema(tiled.select(columns), "label")
    tile_key = [board_col, *(f"{axis}_tile" for axis in _AXES)]
    labelled = materialize(map_groups(tiled, tile_key, [], label_tiles, schema))
    boundary_edges = labelled.filter("on_edge").select(
        F.col("node").alias("a"), F.col("label").alias("b")
    )
    merged_labels = connected_components(
        boundary_edges, max_edges_per_task
    ).withColumnRenamed("node", "label")
    return (
        labelled.filter("home")
        .join(merged_labels, "label", "left")
        .select(*nodes.columns, F.coalesce("component", "label").alias("component"))
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between integer nodes ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded. Randomized
    contraction (Boegeholz, Brand and Todor, 2020) shrinks the graph by a constant factor per iteration,
    regardless of its diameter, until at most ``max_edges_per_task`` edges remain for a single task.
    """
    contractions = []
    edges = edges.filter("a <> b")
    while edges.count() > max_edges_per_task:
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
    components = map_batches(
        edges.repartition(1), _label_small_graph, "node long, component long"
    )
    for leaders in reversed(contractions):
        expanded = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = expanded.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    leader = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), leader.alias("leader"))
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.toDF("a", "a_leader"), "a").join(
        leaders.toDF("b", "b_leader"), "b"
    )
    endpoints = ("a_leader", "b_leader")
    return (
        joined.select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _label_small_graph(batches: Batches) -> Batches:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        root = find_component_roots(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _find_tile_roots(table: pa.Table, tile_ids: np.ndarray, reach: int) -> np.ndarray:
    """Return, for each row, the index of the root row of its component within the tile.

    Positions are packed into sorted integer keys, with padding around each tile, so that each neighbour
    lookup takes one addition and one binary search.
    """
    stride, packed = (1 << _TILE_BITS) + 3, tile_ids
    for axis in _AXES:
        packed = packed * stride + (
            table[axis].to_numpy()
            - (table[f"{axis}_tile"].to_numpy() << _TILE_BITS)
            + 2
        )
    keys, key_to_row, row_to_key = np.unique(
        packed, return_index=True, return_inverse=True
    )
    start = table["first"].to_numpy()[key_to_row]
    end = table["last"].to_numpy()[key_to_row]
    np.minimum.at(start, row_to_key, table["first"].to_numpy())
    np.maximum.at(end, row_to_key, table["last"].to_numpy())
    edges = []
    for dx, dy, dt in _NEIGHBOUR_OFFSETS:
        neighbour_keys = keys + (dx * stride + dy) * stride + dt
        candidate_idx = np.minimum(np.searchsorted(keys, neighbour_keys), len(keys) - 1)
        src = np.flatnonzero(keys[candidate_idx] == neighbour_keys)
        dst = candidate_idx[src]
        within_reach = (start[dst] - end[src] <= reach) & (
            start[src] - end[dst] <= reach
        )
        edges.append(np.stack([src[within_reach], dst[within_reach]]))
    return key_to_row[find_component_roots(len(keys), *np.concatenate(edges, axis=1))][
        row_to_key
    ]
