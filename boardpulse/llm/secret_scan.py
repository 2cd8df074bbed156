"""Detect and redact credentials in documents.

Regex rules detect high-confidence secrets. The remaining candidates are classified, with their
context, by a small network trained on labelled findings.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardpulse.llm.corpus import bounded_sample
from boardpulse.llm.secret_examples import example
from boardpulse.llm.secret_network import SecretClassifier
from boardpulse.llm.secret_rules import (
    BASE_RULES,
    PLACEHOLDER,
    Candidate,
    Span,
    find_base_spans,
    find_candidates,
    build_span_mask,
    generate_weak_labels,
    prefilter_texts,
)
from boardpulse.llm.text import chunk_bounds, iter_text_chunks, sanitize_text
from boardpulse.primitives.tasks import Batches, make_arrow_udf, map_batches
from boardpulse.workspace import materialize

MODEL_KIND = "model"
KINDS = (*BASE_RULES, MODEL_KIND)

_FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


def generate_synthetic_findings(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate labelled findings that mimic common credential formats and typical false positives."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield _to_findings_batch(map(example, batch["id"].to_pylist()))

    return map_batches(
        spark.range(count, numPartitions=count // 2000 + 1),
        generate_batches,
        from_arrow_schema(_FINDINGS_SCHEMA),
    )


def extract_corpus_findings(documents: DataFrame) -> DataFrame:
    """Extract weakly labelled findings, using rule matches as positives and nearby plain words as negatives."""

    def label_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield _to_findings_batch(
                finding
                for _, text in prefilter_texts(chunk["text"])
                for finding in generate_weak_labels(text)
            )

    return map_batches(
        documents.select(sanitize_text().alias("text")),
        label_batches,
        from_arrow_schema(_FINDINGS_SCHEMA),
    )


def train_classifier(
    *findings: DataFrame, min_recall: float = 0.99, max_findings: int = 8000
) -> SecretClassifier:
    """Train a classifier on DataFrames with ``value``, its ``before`` and ``after`` context, and ``is_secret``.

    Each DataFrame contributes at most ``max_findings`` rows, so large inputs don't dominate a small reviewed set.
    Thresholds achieve at least ``min_recall`` on the holdout set. Findings are deduplicated within each
    DataFrame, rows with a null value or label are dropped, and null context is treated as empty.
    """
    examples, labels = [], []
    for findings_df in findings:
        text_columns = (sanitize_text(name).alias(name) for name in Candidate._fields)
        valid_df = (
            findings_df.dropna(subset=["value", "is_secret"])
            .select(*text_columns, "is_secret")
            .distinct()
        )
        sample = bounded_sample(materialize(valid_df), max_findings, *valid_df.columns)
        examples += map(
            Candidate, *(sample[name].to_pylist() for name in Candidate._fields)
        )
        labels += sample["is_secret"].to_pylist()
    return SecretClassifier.train(examples, np.array(labels, bool), min_recall)


def train_corpus_classifier(
    documents: DataFrame, *reviewed: DataFrame
) -> SecretClassifier:
    """Train a classifier on corpus findings, synthetic findings and any reviewed findings."""
    return train_classifier(
        extract_corpus_findings(documents),
        generate_synthetic_findings(documents.sparkSession),
        *reviewed
    )


def scan_secrets(documents: DataFrame, classifier: SecretClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets detected in its full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Assignment spans include the key
    name, and the secret itself begins at ``value_start``. Spans are sorted by start, then in ``KINDS``
    order, and may overlap. The classifier only adds spans for candidates that the rules don't fully cover.
    Null or empty text has no spans. Rows are processed independently, so duplicates and null ids are
    preserved, and empty input returns no rows. Text length is unlimited, and other columns are ignored
    regardless of their names.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans(texts, classifier)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    scan_udf = make_arrow_udf(
        scan_batch, "array<struct<kind string, start long, end long, value_start long>>"
    )
    return documents.select("doc_id", scan_udf(sanitize_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    classifier: SecretClassifier,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects in ``text`` with a placeholder, keeping all rows and columns.

    Key names in assignments are preserved. Rows without secrets, including those with null text, are
    unchanged. If ``length_column`` exists, it is updated for redacted rows.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans(texts, classifier)
        redacted_by_row = {
            row: _redact_spans(texts[row].as_py(), spans, placeholder)
            for row, spans in spans_by_row.items()
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    redacted_text = make_arrow_udf(redact_batch, "string")(sanitize_text())
    updates = {"text": redacted_text}
    if length_column in documents.columns:
        updates[length_column] = F.length(redacted_text).cast(
            documents.schema[length_column].dataType
        )
    return documents.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )


def find_spans(texts: pa.Array, classifier: SecretClassifier) -> dict[int, list[Span]]:
    """Return sorted secret spans keyed by row index, omitting texts that have none."""
    spans_by_row: dict[int, list[Span]] = {}
    for offset, length in chunk_bounds(pc.binary_length(texts).to_numpy()):
        candidate_spans, candidates = [], []
        for row, text in prefilter_texts(texts.slice(offset, length)):
            spans_by_row[offset + row] = find_base_spans(text)
            rule_mask = build_span_mask(spans_by_row[offset + row], len(text))
            for start, candidate in find_candidates(text):
                span = Span(MODEL_KIND, start, start + len(candidate.value), start)
                if not rule_mask[span.start : span.end].all():
                    candidate_spans.append((offset + row, span))
                    candidates.append(candidate)
        last_flagged_end: dict[int, int] = {}
        for (row, span), is_secret in zip(
            candidate_spans, classifier.flags(candidates)
        ):
            # Skip candidates contained in an already flagged span.
            if is_secret and span.end > last_flagged_end.get(row, 0):
                spans_by_row[row].append(span)
                last_flagged_end[row] = span.end
    return {
        row: sorted(spans, key=_span_sort_key)
        for row, spans in spans_by_row.items()
        if spans
    }


def _to_findings_batch(findings: Iterable[tuple[Candidate, bool]]) -> pa.RecordBatch:
    rows = [
        candidate._asdict() | {"is_secret": is_secret}
        for candidate, is_secret in findings
    ]
    return pa.RecordBatch.from_pylist(rows, _FINDINGS_SCHEMA)


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
