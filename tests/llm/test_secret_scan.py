"""All credentials in this file are fake and used only for testing."""

import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardpulse.llm import queries
from boardpulse.llm.corpus import Corpus
from boardpulse.llm.secret_examples import example, generate_example
from boardpulse.llm.secret_network import Network, SecretClassifier, encode_windows
from boardpulse.llm.secret_rules import (
    find_base_spans,
    find_candidates,
    build_span_mask,
    prefilter_texts,
)
from boardpulse.llm.secret_scan import (
    train_corpus_classifier,
    extract_corpus_findings,
    find_spans,
    redact_secrets,
    scan_secrets,
    train_classifier,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, table

HEX_TOKEN = "0123456789abcdef" * 2
ACCESS_KEY_ID = "AKIA" + "MADEUP234567"
HIGH_ENTROPY_TOKEN = "q7Zp2LmX9vRt4Kc8Wb1Ny6HsJ3dF"


@pytest.fixture(scope="module")
def classifier(spark, large_data) -> SecretClassifier:
    return train_corpus_classifier(Corpus(spark, large_data).documents())


def make_labelled_examples(example_ids: range) -> tuple[list, np.ndarray]:
    examples, labels = zip(*map(example, example_ids))
    return list(examples), np.array(labels)


def test_base_spans_match_known_examples():
    assert find_base_spans(f'\U0001f600 Token = "{HEX_TOKEN}"') == [
        ("assign", 2, 43, 11),
        ("hex", 11, 43, 11),
    ]
    assert find_base_spans("APIKEY':12345678 passwd=1234567") == [("assign", 0, 16, 8)]
    assert find_base_spans(
        f"x{ACCESS_KEY_ID} {ACCESS_KEY_ID[:-1]} {HEX_TOKEN[:-1]} {HEX_TOKEN.upper()}"
    ) == [("access", 1, 17, 1)]
    assert find_base_spans("secret=token: 12345678") == []
    assert find_base_spans("to\u212aen=12345678 token\t=12345678") == []


def test_extracts_high_confidence_secret_and_following_word_as_labelled_examples(spark):
    findings = extract_corpus_findings(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, f"a token={HEX_TOKEN} is something unwelcome."]
        )
    )
    positive, negative = collect_sorted_rows(findings)
    assert positive == ("a token=", HEX_TOKEN, " is some", True)
    assert negative == (f"{HEX_TOKEN[-20:]} is ", "something", " unwelco", False)


def test_gradients_match_finite_differences():
    examples, labels = make_labelled_examples(range(8))
    windows, example_indices = encode_windows(examples)
    network = Network(np.random.default_rng(16))
    rng = np.random.default_rng(17)
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        network.weights[name] += perturbation
        logits = network.logits(windows)
        network.weights[name] -= perturbation
        return np.mean(np.logaddexp(0, logits) - labels[example_indices] * logits)

    for name, gradient in network.gradients(windows, labels[example_indices]).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_classifier_recall_and_calibration_on_held_out_examples(classifier):
    examples, labels = make_labelled_examples(range(100_000, 103_000))
    predictions = classifier.flags(examples)
    probabilities = classifier.probabilities(examples)
    assert predictions[labels].mean() >= 0.98 and predictions[~labels].mean() <= 0.03
    bins = np.minimum((probabilities * 5).astype(int), 4)
    assert np.abs(np.bincount(bins, probabilities - labels)).sum() / len(labels) < 0.02


def test_spans_fully_cover_secrets_in_raw_text(classifier):
    examples = [
        generate_example(Random(seed), True) for seed in range(200_000, 203_000)
    ]
    spans_by_row = find_spans(pa.array(map("".join, examples)), classifier)
    fully_covered = [
        build_span_mask(spans_by_row.get(i, []), len(before + value))[
            len(before) :
        ].all()
        for i, (before, value, _) in enumerate(examples)
    ]
    assert np.mean(fully_covered) >= 0.95


def test_padded_and_punctuated_values_are_fully_redacted(spark, classifier):
    # Fake passwords, for testing only.
    cases = [
        (f"pwd:{padding}", "q7Zp2LmX9v", "") for padding in ("\t", " " * 5, " \t" * 500)
    ] + [
        (f"pwd{' ' * 40}= ", "q7Zp2LmX9v", ""),
        ('password="', "S3c!r3t#Pw2024", '"'),
        ("password=", "S3c!r3t#Pw2024", ", then"),
        ("user=bob;pwd=", "S3c!r3t#Pw2024", ";port=1"),
        ("password: '", "q7Zp2LmX!9v R#t4", "' and"),
        ('"pwd": "', 'q7Z\\"p2L!mX9v', '"'),
    ]
    result = redact_secrets(
        make_documents_df(spark, ["".join(case) for case in cases]), classifier
    )
    expected = [f"{before}[REDACTED]{after}" for before, _, after in cases]
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        enumerate(expected)
    )
    assert scan_secrets(result, classifier).filter("size(spans) > 0").count() == 0


def test_prefilter_retains_padded_and_punctuated_values():
    rng = Random(20)
    fragments = [
        "=",
        ":",
        '"',
        "'",
        "\t",
        " " * 5,
        "\n",
        "\\",
        "ab!c",
        "1#",
        ";x",
        "abcdefgh",
        "\u00e9",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(20_000)
    ]
    assert {i for i, text in enumerate(texts) if any(find_candidates(text))} <= dict(
        prefilter_texts(pa.array(texts))
    ).keys()


def test_thresholds_are_lowered_to_meet_min_recall_with_noisy_labels():
    examples, labels = make_labelled_examples(range(3000))
    labels |= np.random.default_rng(18).random(3000) < 0.2
    noisy_classifier = SecretClassifier.train(
        examples[:2000], labels[:2000], min_recall=0.95
    )
    assert max(noisy_classifier.thresholds) < 0.5
    assert noisy_classifier.flags(examples[2000:])[labels[2000:]].mean() >= 0.92


def test_prefilter_retains_all_texts_with_spans_or_candidates():
    rng = Random(19)
    fragments = [
        "token",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abcdefgh",
        "ABCDEFGH",
        "12345678",
        "AKIA",
        "-",
        "\u00e9",
        "a" * 32,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3000)]
    required_indices = {
        i
        for i, text in enumerate(texts)
        if find_base_spans(text) or any(find_candidates(text))
    }
    assert required_indices <= dict(prefilter_texts(pa.array(texts))).keys()


def test_ordinary_documents_have_only_rule_based_spans(classifier, medium_data):
    texts = pq.read_table(f"{medium_data}/documents.parquet")["text"].combine_chunks()
    spans_by_row = find_spans(texts, classifier)
    assert spans_by_row
    assert all(
        sorted(spans_by_row.get(i, [])) == sorted(find_base_spans(text))
        for i, text in enumerate(texts.tolist())
    )


def test_redaction_removes_all_secrets_and_preserves_other_text(spark, classifier):
    benign_text = "call getUserRequestHandler2 on 2024-05-01T101500, version: parser-1.2.3-rc1, ask ops@smtp2.example.net"
    filler = "word " * 300_000
    cases = {text: text for text in [*EDGE_CASE_TEXTS, benign_text]} | {
        f'token="{HEX_TOKEN}.x" and {ACCESS_KEY_ID}.': 'token="[REDACTED]" and [REDACTED].',
        f"{ACCESS_KEY_ID}TOKEN: {HEX_TOKEN}": "[REDACTED]: [REDACTED]",
        f"\U0001f600 use {HIGH_ENTROPY_TOKEN}, then": "\U0001f600 use [REDACTED], then",
        f"{filler}pwd: {HIGH_ENTROPY_TOKEN * 400}": f"{filler}pwd: [REDACTED]",
    }
    rows = [
        *enumerate(cases),
        *[(None, f"\U0001f600 use {HIGH_ENTROPY_TOKEN}, then")] * 2,
    ]
    documents = table(spark, rows, "doc_id long, text string")
    result = redact_secrets(documents, classifier)
    assert result.dtypes == documents.dtypes
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        (doc_id, cases[text]) for doc_id, text in rows
    )
    assert scan_secrets(result, classifier).filter("size(spans) > 0").count() == 0


def test_empty_input_returns_no_rows_and_fails_training(spark, classifier):
    assert scan_secrets(table(spark, []), classifier).collect() == []
    with pytest.raises(ValueError, match="training needs"):
        train_classifier(
            table(
                spark,
                [],
                "before string, value string, after string, is_secret boolean",
            )
        )


def test_query_counts_and_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    texts = [f"{ACCESS_KEY_ID} token={HEX_TOKEN} and {HIGH_ENTROPY_TOKEN}", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    base_spans = "access:0:16,assign:17:55,hex:23:55"
    findings = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    assert list(findings[1].values()) == [
        1,
        1,
        1,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},model:60:88",
    ]
    assert list(findings[2].values()) == [
        2,
        0,
        0,
        0,
        hashlib.sha256(b"").hexdigest(),
        "",
    ]
