"""A self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed, an LSH forest generates candidates, and the candidates are verified against
their full text, so there are no false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.corpus import deduplicate_by_key
from boardpulse.llm.forest import GUEST, HOST, LSHForest, plan_visits
from boardpulse.llm.linking import (
    Links,
    assign_duplicate_classes,
    build_distinct_nodes,
    find_tile_links,
)
from boardpulse.llm.shingles import Shingles
from boardpulse.llm.skew import (
    salted_join,
    add_row_id_and_salt,
    salt_column,
    collect_salts,
)
from boardpulse.llm.text import (
    WORD_PATTERN,
    lengths_to_offsets,
    iter_text_chunks,
    sanitize_text,
)
from boardpulse.primitives.tasks import Batches, map_batches
from boardpulse.workspace import materialize

# Minimum weight of a text, in shingles, when sizing shards. This also bounds the number of short texts per shard.
_MIN_LOAD = 512


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings: similarity threshold, shingle size, LSH forest and shingles on each side of a task's comparison."""

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LSHForest = LSHForest()
    shard_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )


def find_similar_documents(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Link rows whose ``text`` shingle sets have a Jaccard similarity of at least the threshold.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the connected component),
    ``n_links`` (links to other rows) and ``kept`` (true for the representative row of each class).

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle
    counts as one shingle, and a null, empty or blank text has no links. The threshold is inclusive.
    Duplicate rows link to each other, a null id is never the ``class_id`` of a class that has a non-null id,
    and empty input returns no rows. Texts are never truncated, and other columns are ignored regardless
    of name.
    """
    return _cluster_documents(documents, settings).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row per ``find_similar_documents`` class: the one with the smallest id, with all its columns."""
    duplicate_keys = (
        _cluster_documents(documents, settings)
        .filter(~F.col("kept"))
        .select(F.struct("id", "digest").alias("key"))
    )
    key = F.struct(F.col("doc_id").alias("id"), _text_digest())
    return (
        deduplicate_by_key(documents, key)
        .join(duplicate_keys.distinct(), "key", "left_anti")
        .select("document.*")
    )


def _text_digest() -> Column:
    return F.when(
        F.col("text").rlike(WORD_PATTERN), F.unhex(F.sha2("text", 256))
    ).alias("digest")


def _cluster_documents(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    rows = add_row_id_and_salt(_compute_signatures(documents, settings))
    nodes = build_distinct_nodes(rows, "shingles", "signature")
    bucket_assignments = plan_visits(
        nodes.select("node", "signature"), settings.forest, settings.threshold
    )
    tile_assignments = _assign_tiles(
        materialize(
            bucket_assignments.join(
                nodes.select("node", "digest", "copies", "shingles"), "node"
            )
        ),
        settings,
    )
    texts = deduplicate_by_key(
        documents.select(_text_digest(), sanitize_text().alias("text")), F.col("digest")
    )
    assigned_texts = tile_assignments.join(
        texts.select(F.col("key").alias("digest"), "document.text"), "digest"
    )
    tiles = assigned_texts.select(
        "node", "copies", "role", "text", "home", F.inline("tiles")
    )
    tile_links = find_tile_links(
        tiles,
        ["home", "host_shard", "visitor_shard"],
        lambda tile: _find_similar_pairs(tile, settings),
    )
    return assign_duplicate_classes(
        rows.select("id", "digest", "salt"), nodes, tile_links
    )


def _compute_signatures(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").alias("id"), _text_digest(), sanitize_text().alias("text")
    )

    def append_signatures(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            shingles = Shingles.of(chunk["text"], settings.shingle_words)
            labels = settings.forest.signatures(
                shingles.hashes(), shingles.counts[shingles.counts > 0]
            )
            offsets = lengths_to_offsets((shingles.counts > 0) * settings.forest.trees)
            with_counts = chunk.drop_columns("text").append_column(
                "shingles", pa.array(shingles.counts, pa.int64())
            )
            yield with_counts.append_column(
                "signature", pa.ListArray.from_arrays(offsets, labels.ravel())
            )

    return map_batches(
        texts,
        append_signatures,
        f"id {texts.dtypes[0][1]}, digest binary, shingles long, signature array<long>",
    )


def _assign_tiles(
    bucket_assignments: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Add a ``tiles`` column that pairs every host shard with every visitor shard of the same home bucket."""
    is_host = F.col("role") == HOST
    load = F.greatest("shingles", F.lit(_MIN_LOAD))

    def count_shards(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, load)) / settings.shard_shingles),
            F.count_if(condition),
        )

    def make_tile(host_shard: Column, visitor_shard: Column) -> Column:
        return F.struct(
            host_shard.alias("host_shard"), visitor_shard.alias("visitor_shard")
        )

    salted = bucket_assignments.withColumn("salt", salt_column("node"))
    shard_counts = salted.groupBy("home").agg(
        count_shards(is_host).alias("hosts"),
        count_shards(~is_host).alias("visitors"),
        collect_salts(),
    )
    shard = F.pmod(
        F.xxhash64("node"), F.when(is_host, F.col("hosts")).otherwise(F.col("visitors"))
    )
    other_shards = F.sequence(
        F.lit(0), F.when(is_host, F.col("visitors")).otherwise(F.col("hosts")) - 1
    )
    tiles = F.transform(
        other_shards,
        lambda other: F.when(is_host, make_tile(shard, other)).otherwise(
            make_tile(other, shard)
        ),
    )
    with_shard_counts = salted_join(salted, shard_counts, "home", "inner")
    return with_shard_counts.select(
        "node", "digest", "copies", "role", "home", tiles.alias("tiles")
    )


def _find_similar_pairs(tile: pa.Table, settings: JaccardSettings) -> Links:
    role = tile["role"].to_numpy()
    node = tile["node"].to_numpy()
    is_host = role == HOST
    similarity = Shingles.of(
        tile["text"].combine_chunks(), settings.shingle_words
    ).jaccard(is_host)
    rows, columns = np.nonzero(similarity >= settings.threshold)
    host_idx = np.flatnonzero(is_host)[rows]
    visitor_idx = np.flatnonzero(~is_host)[columns]
    should_emit = (role[visitor_idx] == GUEST) | (node[visitor_idx] < node[host_idx])
    yield host_idx[should_emit], visitor_idx[should_emit]
