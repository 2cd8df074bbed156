"""From raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its output is
written as Parquet under ``spark.checkpoint.dir``, so executor loss requires recomputing at most part of
one stage. All stages except the last preserve their input columns, regardless of column names,
and every stage returns an empty DataFrame for empty input.

``spark-submit corpus_pipeline.py CORPUS WORK_DIR`` writes the outputs to ``WORK_DIR`` instead, and resumes after
the last completed stage when restarted.
"""

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession

from boardpulse.llm import jaccard, mixing, pieces, quality, secret_scan
from boardpulse.llm.corpus import Corpus
from boardpulse.llm.queries import MIX_SETTINGS, PIECE_MODEL_FILE, SOURCE_WEIGHTS
from boardpulse.session import build_session
from boardpulse.sources.files import Folder
from boardpulse.workspace import new_workspace

_CORPUS_NOTE = "_corpus"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as sources that consist mostly of them.

    Documents with a null source are evaluated on text alone, and those exactly at a threshold are kept. Texts
    are never truncated. Duplicate rows are kept or dropped together, and null ids don't affect the outcome.
    """
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Identical rows collapse to one. Otherwise, null, empty and blank texts never match and are kept. Texts are
    never truncated, the 0.8 similarity threshold is inclusive, and non-null ids take precedence over null ids.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, texts are scanned in full
    regardless of length, and overlapping secrets are merged into one placeholder.
    """
    return secret_scan.redact_secrets(
        docs, secret_scan.train_corpus_classifier(docs), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each document is sampled zero, one or two times.

    Null is treated as a separate source, and null or empty texts count as zero words. Texts are never truncated.
    Duplicate rows and rows with null ids are sampled individually, and ties are broken deterministically.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null and empty texts encode to just the EOS id, null ids are preserved, and duplicate rows are each
    encoded. Texts are never truncated, and ties between merges go to the leftmost.
    """
    model = pieces.load_model(pieces.resolve_tokenizer_path(PIECE_MODEL_FILE))
    return pieces.encode_documents(docs, model, round_trip=True).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. The result is valid until the application exits."""
    return spark.read.parquet(run_stages(spark, sf_dir, new_workspace(spark))[-1])


def run_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> list[str]:
    """Run the stages not yet completed in ``work_dir`` and return every stage's output path.

    ``work_dir`` must be shared by all executors. It is tied to one corpus, whose documents must not change between
    runs; reusing it for another raises ``ValueError``. Partial output from failed runs is kept but never read.
    """
    docs = Corpus(spark, sf_dir).documents()
    output_paths = []
    _reserve_work_dir(Folder(spark, work_dir), Folder(spark, str(sf_dir)).uri)
    for name, stage in STAGES:
        output_paths.append(_resolve_stage_path(spark, f"{work_dir}/{name}"))
        if not Folder(spark, output_paths[-1]).exists():
            stage(spark, docs, sf_dir).write.parquet(output_paths[-1])
        docs = spark.read.parquet(output_paths[-1])
    return output_paths


def _reserve_work_dir(work_dir: Folder, corpus: str) -> None:
    if not work_dir.has(_CORPUS_NOTE):
        work_dir.publish_text(_CORPUS_NOTE, corpus)
    elif (existing_corpus := work_dir.read_text(_CORPUS_NOTE)) != corpus:
        raise ValueError(
            f"{work_dir.uri} holds the stages of another corpus, {existing_corpus}"
        )


def _resolve_stage_path(spark: SparkSession, path: str) -> str:
    """Return the first of ``path``, ``path-2``, etc. that has a ``_SUCCESS`` marker or doesn't exist."""
    candidates = itertools.chain(
        [path], (f"{path}-{attempt}" for attempt in itertools.count(2))
    )
    return next(
        p
        for p in candidates
        if not Folder(spark, p).exists() or Folder(spark, p).has("_SUCCESS")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="a shared folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for (name, _), output_path in zip(
        STAGES, run_stages(spark, args.corpus, args.work_dir)
    ):
        print(
            f"{name}: {spark.read.parquet(output_path).count()} rows in {output_path}"
        )


if __name__ == "__main__":
    main()
