import hashlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from boardpulse.llm import queries
from boardpulse.llm.pieces import (
    decode_documents,
    encode_documents,
    load_model,
    resolve_tokenizer_path,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, table

TEXTS = st.text() | st.text(" \u2581\nathein.=-\u00e9\u4e2d", max_size=60)
TOKEN_IDS = (
    st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 2, 35, 28705])
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_model(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts), True, True).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, max_examples=200)
@given(sequences=st.lists(st.lists(TOKEN_IDS, max_size=12), min_size=1, max_size=5))
@example(sequences=[[197, 1, 131], [197, 131], [229, 133, 2, 175]])
def test_decode_matches_sentencepiece(model, library, sequences):
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_long_words_and_tied_merges_match_sentencepiece_across_heap_threshold(
    model, library
):
    rng = Random(14)
    lengths = (17, 33, 190, 191, 192, 193, 5000)
    texts = [
        unit * length
        for unit in (" ", "a", "ha", "=", "\u4e2d", "\U0001f9ea")
        for length in lengths
    ]
    texts += ["".join(rng.choices("etaoinshr", k=length)) for length in lengths]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a very long text " * 200_000]),
        (4, "one"),
        (None, "no id"),
    ]
    encoded = encode_documents(table(spark, rows, "doc_id long, text string"), model)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, ids, len(ids)) for doc_id, ids in expected
    )
    decoded = decode_documents(encoded, model)
    assert collect_sorted_rows(decoded) == sort_rows(
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    )


def test_round_trip_is_lossless_except_for_whitespace_marker(spark, model):
    encoded = encode_documents(
        make_documents_df(spark, EDGE_CASE_TEXTS), model, round_trip=True
    )
    assert collect_sorted_rows(encoded.select("doc_id", "lossless")) == [
        (doc_id, "\u2581" not in (text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_decode_handles_null_and_out_of_range_ids(spark, model, library):
    sequences = table(
        spark,
        [(1, None), (2, []), (3, [None, -5, 99_999])],
        "doc_id long, ids array<long>",
    )
    assert collect_sorted_rows(decode_documents(sequences, model)) == [
        (1, ""),
        (2, ""),
        (3, library.decode([0, 0, 0])),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(table(spark, []), model), model).count() == 0
    )


def test_query_digests_match_sentencepiece(spark, medium_data, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    documents = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    encoded = zip(documents["doc_id"], library.encode(documents["text"], add_eos=True))
    assert collect_sorted_rows(
        queries.piece_round_trip(spark, medium_data)
    ) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    )
