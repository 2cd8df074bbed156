import itertools
from dataclasses import replace
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from boardpulse.llm.pieces import resolve_tokenizer_path
from boardpulse.llm.token_counts import apply_edits, count_tokens, with_edits
from boardpulse.llm.token_trees import PRE_TOKEN_PATTERN, Segmenter, Vocabulary
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, table

EDIT_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXTS = st.text(max_size=30) | st.text(
    "  \n\t'stlhe19.,\u00a0\u4e2d\u3002", max_size=80
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    text=TEXTS,
    edits=st.lists(st.tuples(st.integers(0, 80), st.integers(0, 9), TEXTS)),
    size=st.integers(1, 9),
)
def test_sequential_edits_match_full_recount(encode, text, edits, size):
    segmenter = Segmenter(encode, size)
    tree = segmenter.build(text)
    assert tree.tokens[1] == len(encode(text))
    for start, n_removed, replacement in edits:
        expected = text[:start] + replacement + text[start + n_removed :]
        text, _ = segmenter.edit(text, tree, [(start, start + n_removed, replacement)])
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            len(encode(expected)),
        )
        assert all(
            tree.tokens[node] == sum(tree.tokens[2 * node : 2 * node + 2])
            for node in range(1, tree.width)
        )


@settings(deadline=None, max_examples=300)
@given(
    hunks=st.lists(st.tuples(TEXTS.filter(len), TEXTS, TEXTS)),
    tail=TEXTS,
    size=st.integers(1, 9),
)
def test_batched_edits_match_full_recount_without_redundant_encoding(
    encode, hunks, tail, size
):
    text, expected, edits = "", "", []
    for unchanged, removed, replacement in hunks:
        edits.append(
            (len(text + unchanged), len(text + unchanged + removed), replacement)
        )
        text = text + unchanged + removed
        expected = expected + unchanged + replacement
    segmenter = Segmenter(encode, size)
    tree = segmenter.build(text + tail)
    edited, encoded_chars = segmenter.edit(text + tail, tree, reversed(edits))
    assert (edited, tree.chars[1], tree.tokens[1]) == (
        expected + tail,
        len(edited),
        len(encode(edited)),
    )
    assert all(
        tree.tokens[node] == sum(tree.tokens[2 * node : 2 * node + 2])
        for node in range(1, tree.width)
    )
    assert encoded_chars <= len(edited)


def test_counts_tokens_in_whitespace_runs_of_any_length(vocabulary, encode):
    segmenter = vocabulary.segmenter()
    lengths = [
        base_length + offset for base_length in (1, 4095, 8191) for offset in range(4)
    ]
    for whitespace, length, tail in itertools.product(
        " \n\u00a0", lengths, ["", "word", " word"]
    ):
        text = f"a{whitespace * length}{tail}"
        assert segmenter.build(text).tokens[1] == len(encode(text))
    # This input is too long for the standard pre-tokenization regex. Each pair of newlines encodes to one token.
    assert segmenter.build("\n" * 1_200_001 + "word").tokens[1] == 600_000 + len(
        encode("\nword")
    )


def test_distant_edits_reencode_unsplittable_text_once(encode):
    segmenter = Segmenter(encode, 256)
    text = make_random_text(Random(22), 4000).replace(" ", "_")
    tree = segmenter.build(text)
    edited, encoded_chars = segmenter.edit(
        text, tree, [(pos, pos + 1, "new") for pos in range(0, len(text), 1000)]
    )
    assert (tree.tokens[1], encoded_chars) == (len(encode(edited)), len(edited))


def test_editing_long_text_reencodes_only_nearby_segments(encode):
    segmenter = Segmenter(encode, 256)
    text = make_random_text(Random(15), 100_000)
    tree = segmenter.build(text)
    text, encoded_chars = segmenter.edit(
        text, tree, [(10, 20, "first"), (300_000, 400_000, "second")]
    )
    assert tree.tokens[1] == len(encode(text)) and encoded_chars < 1000


def test_clustered_edits_reencode_affected_region_once(encode):
    segmenter = Segmenter(encode, 256)
    text = make_random_text(Random(21), 2000)
    tree = segmenter.build(text)
    edits = [(pos, pos + 1, "word ") for pos in range(3000) if text[pos] == "w"]
    edited, encoded_chars = segmenter.edit(text, tree, reversed(edits))
    assert edited == text[:3000].replace("w", "word ") + text[3000:]
    assert (
        tree.tokens[1] == len(encode(edited))
        and encoded_chars < 3000 + 4 * len(edits) + 300
    )


def test_updates_persisted_counts_across_two_batches_of_edge_case_edits(
    spark, vocabulary, encode, tmp_path
):
    unedited_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "no id"),
        (9, "long text " * 150_000),
    ]
    rows = [
        (1, "abc def ghi"),
        (1, "abc def ghi"),
        (2, None),
        (3, "abcdefgh"),
        (4, "\U0001f600 x"),
        *unedited_rows,
    ]
    vocabulary = replace(vocabulary, segment_chars=3)
    count_tokens(
        table(spark, rows, "doc_id long, text string"), vocabulary
    ).write.parquet(f"{tmp_path}/counted")
    first_batch = [
        (1, 3, 4, None),
        (1, 99, None, "!"),
        (2, -5, 7, "new"),
        (3, 1, 5, "X"),
        (3, 3, 6, "Y"),
        (3, None, 2, "Z"),
    ]
    second_batch = [
        (1, 0, 0, "the "),
        (4, 1, 0, "\U0001f600"),
        (77, 0, 1, "nowhere"),
        (None, 0, 1, "nobody"),
    ]
    counts_df = spark.read.parquet(f"{tmp_path}/counted")
    for edits in (first_batch + first_batch[:2], second_batch):
        counts_df = apply_edits(
            with_edits(counts_df, table(spark, edits, EDIT_SCHEMA)), vocabulary
        )
    expected = [(1, "the abcdef ghi!")] * 2 + [
        (2, "new"),
        (3, "aXYgh"),
        (4, "\U0001f600\U0001f600 x"),
        *unedited_rows,
    ]
    assert collect_sorted_rows(
        counts_df.select("doc_id", "text", "n_tokens")
    ) == sort_rows(
        (doc_id, text or "", len(encode(text or ""))) for doc_id, text in expected
    )


def test_recounts_rows_with_missing_or_stale_tree(spark, vocabulary):
    rows = [
        (1, "some words", None),
        (2, None, None),
        (3, "some words", ([0, 3], [0, 1])),
        (4, "x", ([0, 1], None)),
    ]
    counts_df = table(
        spark,
        rows,
        "doc_id long, text string, tree struct<chars array<int>, tokens array<int>>",
    )
    edited = apply_edits(
        with_edits(counts_df, table(spark, [(1, 4, 4, " more")], EDIT_SCHEMA)),
        vocabulary,
    )
    assert collect_sorted_rows(
        edited.select("doc_id", "tokens_before", "n_tokens")
    ) == [(1, 2, 3), (2, 0, 0), (3, 2, 2), (4, 1, 1)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    counts_df = with_edits(
        count_tokens(table(spark, []), vocabulary), table(spark, [], EDIT_SCHEMA)
    )
    assert apply_edits(counts_df, vocabulary).count() == 0
