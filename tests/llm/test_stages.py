"""Test each stage in isolation, including edge-case rows that upstream stages would normally filter out."""

from collections import Counter
from random import Random

import pytest
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from boardpulse.llm.pieces import resolve_tokenizer_path
from boardpulse.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, table, tokenize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake password, for testing only.
SECRET = "made-up-0000"


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a"
) -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


PLAIN_ROWS = [
    make_document(doc_id, make_random_text(Random(doc_id), 50), "ab"[doc_id % 2])
    for doc_id in range(40)
]
NULL_FIELD_ROWS = [
    (None, make_random_text(Random(40), 50), None, None, None),
    (41, make_random_text(Random(41), 50), None, None, None),
]
LONG_TEXT_ROW = make_document(
    42, f"{make_random_text(Random(42), 150_000)} password={SECRET}", "b"
)
LONG_WORD_ROW = make_document(43, "xyz" * 30_000)
EDGE_CASE_ROWS = [
    (None,) * 5,
    *(make_document(50 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]
DUPLICATE_ROWS = [
    PLAIN_ROWS[0],
    make_document(70, PLAIN_ROWS[1][1]),
    make_document(71, f"{LONG_TEXT_ROW[1]} more", "b"),
]
ROWS = [
    *PLAIN_ROWS,
    *NULL_FIELD_ROWS,
    LONG_TEXT_ROW,
    LONG_WORD_ROW,
    *EDGE_CASE_ROWS,
    *DUPLICATE_ROWS,
]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory) -> DataFrame:
    path = f"{tmp_path_factory.mktemp('stage')}/documents.parquet"
    edge_case_columns = dict.fromkeys(
        ["meta.text", "two words", "col", "epoch", "home", "lossless"], F.lit(1)
    )
    table(spark, ROWS, DOCUMENT_SCHEMA).withColumns(edge_case_columns).write.parquet(
        path
    )
    return spark.read.parquet(path)


def collect_stage_output(stage, documents: DataFrame) -> Counter:
    """Run a stage, assert that it preserves the schema and extra columns, and return a Counter of its document rows."""
    result = stage(documents.sparkSession, documents, "")
    assert result.dtypes == documents.dtypes
    rows = result.collect()
    assert {row[5:] for row in rows} == {documents.first()[5:]}
    return Counter(row[:5] for row in rows)


def test_quality_filter_drops_only_short_texts(documents):
    assert collect_stage_output(
        corpus_pipeline.filter_by_quality, documents
    ) == Counter([*PLAIN_ROWS, *NULL_FIELD_ROWS, LONG_TEXT_ROW, *DUPLICATE_ROWS])


def test_deduplication_drops_only_duplicates(documents):
    assert collect_stage_output(
        corpus_pipeline.drop_near_duplicates, documents
    ) == Counter(ROWS) - Counter(DUPLICATE_ROWS)


def test_redacts_secret_at_end_of_long_text_and_preserves_other_rows(documents):
    def redact_row(row: tuple) -> tuple:
        return (
            make_document(row[0], row[1].replace(SECRET, "[REDACTED]"), row[3])
            if SECRET in (row[1] or "")
            else row
        )

    assert collect_stage_output(corpus_pipeline.redact_secrets, documents) == Counter(
        map(redact_row, ROWS)
    )


def test_mix_samples_small_sources_twice_and_stays_within_budget(documents):
    mixed_counts = collect_stage_output(corpus_pipeline.mix_sources, documents)
    input_counts = Counter(ROWS)
    assert mixed_counts.keys() == input_counts.keys()
    assert all(
        mixed_counts[row] == 2 * count or (row[3] == "b" and mixed_counts[row] == 1)
        for row, count in input_counts.items()
    )
    word_counts = {row: len(tokenize(row[1])) for row in input_counts}
    remaining_budget = 1.5 * sum(map(word_counts.get, input_counts.elements())) - sum(
        map(word_counts.get, mixed_counts.elements())
    )
    assert 0 <= remaining_budget < max(word_counts.values())


def test_encoding_matches_sentencepiece_for_every_row(spark, documents):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded = corpus_pipeline.encode_pieces(spark, documents, "").collect()
    expected = Counter(
        (doc_id, *reference_tokenizer.encode(text or "", add_eos=True))
        for doc_id, text, *_ in ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_quality_filter_preserves_schema_on_empty_input(spark, documents):
    filtered = corpus_pipeline.filter_by_quality(spark, documents.limit(0), "")
    assert filtered.dtypes == documents.dtypes and filtered.isEmpty()
