from collections import Counter
from random import Random

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from boardpulse.llm.pieces import decode_documents, load_model, resolve_tokenizer_path
from boardpulse.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, table, tokenize

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.fixture
def run_pipeline(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on rows and returns its input and each stage's persisted output."""

    def run(rows: list[tuple]) -> list:
        documents = table(
            spark,
            [(*row, row[1] and len(row[1]) or None) for row in rows],
            DOCUMENT_SCHEMA,
        )
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        monkeypatch.setattr(
            corpus_pipeline, "new_workspace", lambda _: f"{tmp_path}/stages"
        )
        corpus_pipeline.run(spark, str(tmp_path))
        return [
            documents,
            *(
                spark.read.parquet(f"{tmp_path}/stages/{name}")
                for name, _ in corpus_pipeline.STAGES
            ),
        ]

    return run


def test_each_stage_consumes_previous_stage_output(run_pipeline):
    rng = Random(20)
    clean_texts = {
        doc_id: make_random_text(rng, 100) for doc_id in [*range(60), None]
    } | {60: make_random_text(rng, 2000)}
    # Fake password, for testing only.
    text_with_secret = f"{make_random_text(rng, 40)} password=made-up-0000"
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (70, text_with_secret, "a"),
        (71, clean_texts[1], "a"),
        (72, f"{clean_texts[2]} more", "b"),
        rows[3],
    ]
    rows += [
        (80 + i, text, "b")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "again and " * 50])
    ]
    documents, filtered, deduplicated, redacted, mixed, encoded = run_pipeline(rows)

    assert all(
        stage_df.dtypes == documents.dtypes
        for stage_df in (filtered, deduplicated, redacted, mixed)
    )
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        [*clean_texts, 70, 71, 72, 3]
    )
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*clean_texts, 70]
    )
    expected_texts = clean_texts | {
        70: text_with_secret.replace("made-up-0000", "[REDACTED]")
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    sample_counts = Counter(row.doc_id for row in mixed.collect())
    assert sample_counts[0] == sample_counts[70] == 2 and set(
        sample_counts.values()
    ) == {1, 2}
    word_counts = {
        doc_id: len(tokenize(text)) for doc_id, text in expected_texts.items()
    }
    assert sum(map(word_counts.get, sample_counts.elements())) == pytest.approx(
        1.5 * sum(word_counts.values()), abs=100
    )
    assert encoded.filter("NOT lossless").isEmpty()
    decoded = decode_documents(
        encoded, load_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    ).collect()
    assert Counter(map(tuple, decoded)) == {
        (doc_id, expected_texts[doc_id]): count
        for doc_id, count in sample_counts.items()
    }


def test_all_stages_are_empty_when_every_document_is_filtered_out(run_pipeline):
    assert [
        stage_df.count() for stage_df in run_pipeline([(1, None, None), (2, "", "a")])
    ] == [2, 0, 0, 0, 0, 0]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []
    work_dir = f"{tmp_path}/stages"

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs, folder: started_stages.append(
            name
        ) or docs.filter(condition)

    for corpus in ("one", "other"):
        spark.range(5, numPartitions=1).toDF("doc_id").write.parquet(
            f"{tmp_path}/{corpus}/documents.parquet"
        )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "doc_id > 0"), make_stage("second", "no_such_column")],
    )
    with pytest.raises(AnalysisException):
        corpus_pipeline.main([f"{tmp_path}/one", work_dir])
    # Simulate the partial output left by a run that crashes mid-write.
    partial_file = tmp_path / "stages" / "second" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("cut off")

    corpus_pipeline.STAGES[1] = make_stage("second", "doc_id > 1")
    for _ in range(2):
        corpus_pipeline.main([f"{tmp_path}/one", work_dir])
        summary = [
            f"first: 4 rows in {work_dir}/first",
            f"second: 3 rows in {work_dir}/second-2",
        ]
        assert capsys.readouterr().out.splitlines() == summary
    assert started_stages == ["first", "second", "second"] and partial_file.exists()
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.main([f"{tmp_path}/other", work_dir])
