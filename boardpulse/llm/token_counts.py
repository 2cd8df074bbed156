"""Incremental token counts that are updated after edits without re-encoding whole documents.

``count_tokens`` encodes each text once and adds a segment tree as plain columns that can be persisted.
``apply_edits`` accepts and returns a DataFrame with those columns, so cleaning steps can be chained, and
each step's cost is proportional to the size of its edits.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.text import iter_text_chunks, sanitize_text
from boardpulse.llm.token_trees import SegmentTree, Vocabulary
from boardpulse.primitives.tasks import Batches, map_batches

_TOKEN_COUNT_SCHEMA = (
    "text string, n_tokens long, tree struct<chars array<int>, tokens array<int>>"
)
_TREE_SUMS_TYPE = pa.list_(pa.int32())


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with its exact ``n_tokens`` and the ``tree`` used to apply edits.

    Null text becomes an empty string with zero tokens. Rows are processed independently, so duplicates and
    null ids are preserved, and empty input returns no rows. Text is never truncated, and other columns
    are ignored regardless of their names.
    """
    texts_df = documents.select("doc_id", sanitize_text().alias("text"))

    def tokenize_batches(batches: Batches) -> Batches:
        segmenter = vocabulary.segmenter()
        for chunk in iter_text_chunks(batches):
            trees = [segmenter.build(text) for text in chunk["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": chunk["text"],
                    **_tree_columns(trees),
                }
            )

    return map_batches(
        texts_df,
        tokenize_batches,
        f"doc_id {texts_df.dtypes[0][1]}, {_TOKEN_COUNT_SCHEMA}",
    )


def with_edits(counts_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Collect distinct ``start``, ``end`` and ``replacement`` rows by ``doc_id`` and left-join them as ``edits``."""
    sorted_edits = F.sort_array(F.collect_set(F.struct("start", "end", "replacement")))
    return counts_df.drop("edits").join(
        edits_df.groupBy("doc_id").agg(sorted_edits.alias("edits")), "doc_id", "left"
    )


def apply_edits(
    counts_df: DataFrame, vocabulary: Vocabulary, edits: Column | str = "edits"
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, updating counts and adding ``tokens_before`` and ``reencoded_chars``.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs, with end-exclusive code point offsets
    into the original text. A null array is a no-op, an edit with a null start is skipped, a null end inserts
    and a null replacement deletes. Out-of-range offsets are clamped. Overlapping edits are truncated at the
    start of the next edit, and insertions at the same offset keep their order. Null text is treated as empty,
    and a tree that is null or doesn't match the text length is rebuilt first.
    """

    def normalize_edit(edit: Column) -> Column:
        replacement = F.coalesce(F.make_valid_utf8(edit["replacement"]), F.lit(""))
        return F.struct(
            edit["start"], F.coalesce(edit["end"], edit["start"]), replacement
        )

    valid_edits = F.transform(
        F.filter(edits, lambda edit: edit["start"].isNotNull()), normalize_edit
    )
    valid_edits = valid_edits.cast(
        "array<struct<start long, end long, replacement string>>"
    )
    input_df = counts_df.select(
        "doc_id",
        sanitize_text().alias("text"),
        "tree.chars",
        "tree.tokens",
        valid_edits.alias("edits"),
    )

    def edit_batches(batches: Batches) -> Batches:
        segmenter = vocabulary.segmenter()
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            trees = list(
                map(
                    segmenter.resume,
                    texts,
                    _to_python_lists(chunk["chars"]),
                    _to_python_lists(chunk["tokens"]),
                )
            )
            tokens_before = pa.array([tree.tokens[1] for tree in trees])
            row_edits = (
                [tuple(edit.values()) for edit in row or ()]
                for row in chunk["edits"].to_pylist()
            )
            texts, reencoded_chars = zip(*map(segmenter.edit, texts, trees, row_edits))
            columns = {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.string()),
                **_tree_columns(trees),
            }
            yield pa.record_batch(
                columns
                | {
                    "tokens_before": tokens_before,
                    "reencoded_chars": pa.array(reencoded_chars),
                }
            )

    return map_batches(
        input_df,
        edit_batches,
        f"doc_id {input_df.dtypes[0][1]}, {_TOKEN_COUNT_SCHEMA}, tokens_before long, reencoded_chars long",
    )


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    tree_sums = [
        pa.array([tree.chars for tree in trees], _TREE_SUMS_TYPE),
        pa.array([tree.tokens for tree in trees], _TREE_SUMS_TYPE),
    ]
    token_counts = pa.array([tree.tokens[1] for tree in trees], pa.int64())
    return {
        "n_tokens": token_counts,
        "tree": pa.StructArray.from_arrays(tree_sums, ["chars", "tokens"]),
    }


def _to_python_lists(tree_sums: pa.ListArray) -> list[list[int]]:
    return [
        [] if values is None else values.tolist()
        for values in tree_sums.to_numpy(zero_copy_only=False)
    ]
