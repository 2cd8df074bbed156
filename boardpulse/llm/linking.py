"""Shared helpers for near-duplicate detection: exact deduplication, tiling of large groups and clustering.

Exact duplicates are collapsed into one *node* before the similarity search. Nodes that must be compared are
partitioned into *tiles* of bounded size. Each tile emits one row per linked node rather than one per pair,
and the per-tile results are merged into duplicate classes.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.skew import salted_join, salt_column, collect_salts
from boardpulse.primitives.components import connected_components, find_component_roots
from boardpulse.primitives.tasks import (
    Batches,
    group_start_mask,
    map_batches,
    rebatch_by_group,
)
from boardpulse.session import task_count
from boardpulse.workspace import materialize

LINK_REPORT_SCHEMA = "node long, n_links long, root long"

Links = Iterator[tuple[np.ndarray, np.ndarray]]


def build_distinct_nodes(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Deduplicate salted rows into one ``node`` per ``digest``, with ``copies``, ``first_id`` and payload columns."""
    payload_aggs = (F.first(name).alias(name) for name in payload_cols)
    grouped = df.filter(F.col("digest").isNotNull()).groupBy("digest")
    nodes = grouped.agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        collect_salts(),
        *payload_aggs,
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def replicate_to_tiles(
    nodes: DataFrame, group_size: Column, rows_per_shard: Column | int
) -> DataFrame:
    """Split each group into shards and replicate each node to every (``low``, ``high``) tile of its ``shard``.

    Each pair of nodes in a group is compared in exactly one tile: within a shard if ``low`` equals ``high``,
    otherwise across two shards.
    """
    num_shards = F.ceil(group_size / rows_per_shard)
    sharded = nodes.withColumn("shard", F.pmod(F.xxhash64("node"), num_shards))
    paired = sharded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return paired.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    ).drop("other")


def repartition_by_tile(
    df: DataFrame, tile_cols: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Repartition and sort rows by tile.

    A tile's cost is not proportional to its size in bytes, so the partition count is fixed to prevent coalescing.
    """
    return df.repartition(task_count(df.sparkSession), *tile_cols).sortWithinPartitions(
        *tile_cols, *sort_cols
    )


def find_tile_links(
    df: DataFrame, tile_cols: Sequence[str], find_links: Callable[[pa.Table], Links]
) -> DataFrame:
    """Run ``find_links``, which yields batches of row index pairs, on each tile and aggregate the links by node.

    Each linked ``node`` gets ``n_links``, the sum of its neighbours' copies, and the ``root`` of its component
    within the tile.
    """

    def process_batches(batches: Batches) -> Batches:
        for tile in _iter_tiles(batches, tile_cols):
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            size = tile.num_rows
            n_links = np.zeros(size, np.int64)
            roots = np.arange(size)
            for src, dst in find_links(tile):
                n_links += (
                    np.bincount(src, copies[dst], size)
                    + np.bincount(dst, copies[src], size)
                ).astype(np.int64)
                roots = find_component_roots(size, roots[src], roots[dst])[roots]
            if n_links.any():
                yield pa.record_batch(
                    {"node": nodes, "n_links": n_links, "root": nodes[roots]}
                ).filter(n_links > 0)

    return map_batches(
        repartition_by_tile(df, tile_cols), process_batches, LINK_REPORT_SCHEMA
    )


def assign_duplicate_classes(
    df: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return each row's ``id`` and ``digest`` with its ``n_links``, ``class_id`` and ``kept`` flag.

    Exact duplicates link to each other and inherit their node's links. The ``class_id`` is the smallest id in
    the class, and the row with that id is kept. A row with a null digest forms a singleton class.
    """
    tile_links = materialize(tile_links)
    components = connected_components(
        tile_links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = link_counts.join(components, "node").join(
        nodes.select("node", "first_id"), "node"
    )
    linked_nodes = materialize(linked_nodes.withColumn("salt", salt_column("node")))
    class_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id"), collect_salts()
    )
    node_classes = salted_join(linked_nodes, class_ids, "component").select(
        "node", "n_links", "class_id"
    )
    digest_classes = nodes.join(node_classes, "node", "left").select(
        *("digest", "salts"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "first_id").alias("class_id"),
    )
    class_id = F.coalesce("class_id", "id")
    return salted_join(df, digest_classes.filter("n_links > 0"), "digest").select(
        *("id", "digest"),
        F.zeroifnull("n_links").alias("n_links"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _iter_tiles(batches: Batches, tile_cols: Sequence[str]) -> Iterator[pa.Table]:
    for chunk in rebatch_by_group(batches, tile_cols, chunk_rows=1):
        for start, end in itertools.pairwise(
            [*np.flatnonzero(group_start_mask(chunk, tile_cols)), chunk.num_rows]
        ):
            yield chunk.slice(start, end - start)
