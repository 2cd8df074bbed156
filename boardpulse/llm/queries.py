"""Queries that run the operators on the full tables of a corpus directory with production settings.

Queries that can be expressed in SQL are followed by a DuckDB equivalent named ``<NAME>_SQL``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm import (
    embeddings,
    jaccard,
    licenses,
    mixing,
    pieces,
    quality,
    secret_scan,
    urls,
)
from boardpulse.llm.corpus import Corpus
from boardpulse.llm.secret_rules import BASE_RULES
from boardpulse.llm.text import WORD_PATTERN
from boardpulse.llm.warc import WebArchive
from boardpulse.workspace import new_workspace

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(budget_share=1.5, max_epochs=2)
URL_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)


def _phrases_sql(ngram_size: int) -> str:
    """Build the CTEs ``worded`` (each text's words) and ``phrases`` (up to ``ngram_size`` words from each position)."""
    return f"""worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words FROM documents
), phrases AS (
    SELECT doc_id, n_words, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS phrase
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
)"""


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass."""
    return quality.evaluate_quality(Corpus(spark, corpus_dir).documents()).drop(
        "content_hash"
    )


QUALITY_VERDICTS_SQL = f"""
WITH {_phrases_sql(8)}, repeats AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS covered
    FROM (FROM phrases WHERE place + 8 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(body, '{quality.SYMBOL_PATTERN}')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM repeats WHERE repeats.doc_id = lined.doc_id) AS n_repeat_words, source AS host
    FROM (SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
          FROM worded) AS lined
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM measured
), hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (base_failed) AS host_failures
    FROM judged WHERE host IS NOT NULL GROUP BY host
), belief AS (
    SELECT avg(host_failures / host_docs) AS mean, avg(1 / host_docs) AS noise,
           (var_pop(host_failures / host_docs) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS spread,
           CASE WHEN spread > 0 THEN least(greatest(1 / spread - 1, 2), 1000) WHEN spread <= 0 THEN 1000 ELSE 2 END
               AS strength
    FROM hosts
), rates AS (
    SELECT hosts.*, round((host_failures + mean * strength) / (host_docs + strength), 9) AS host_failure_rate
    FROM hosts, belief
)
SELECT judged.* EXCLUDE (host), NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host, host_docs, host_failures, host_failure_rate
FROM judged LEFT JOIN rates USING (host)
"""


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model = pieces.load_model(
        pieces.resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return pieces.encode_documents(
        Corpus(spark, corpus_dir).documents(), model, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a web archive and read each one back by URL."""
    pages = Corpus(spark, corpus_dir).pages()
    archive = WebArchive(spark, archive_dir or new_workspace(spark))
    archive.write(pages)
    return archive.fetch(pages.select("url")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *("record_type", "refers_to"),
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    documents = Corpus(spark, corpus_dir).documents()
    return mixing.summarize_schedule(
        mixing.build_mix_schedule(
            documents,
            mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
            MIX_SETTINGS,
        )
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group vectors with the same label and high cosine similarity, and select a representative for each group."""
    return embeddings.find_near_duplicate_vectors(
        Corpus(spark, corpus_dir).embeddings()
    )


def document_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, along with its link count."""
    return jaccard.find_similar_documents(Corpus(spark, corpus_dir).documents())


DOCUMENT_CLASSES_SQL = f"""
WITH RECURSIVE {_phrases_sql(5)}, shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, phrase FROM phrases WHERE place + 5 <= n_words OR place = 0)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (phrase) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of base rule matches, plus all detected spans."""
    documents = Corpus(spark, corpus_dir).documents()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(
        documents, secret_scan.train_corpus_classifier(documents)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        F.sha2(format_spans(filter_spans(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    return urls.evaluate_url_rules(
        Corpus(spark, corpus_dir).pages(), urls.create_rules_df(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT verdict, rule, split_part(rule, '/', 1) AS rule_host, rule[strpos(rule, '/'):] AS rule_path
    FROM (VALUES {", ".join(map(str, URL_RULES))}) AS listed(verdict, rule)
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences that each document mentions or quotes."""
    return licenses.scan_licenses(Corpus(spark, corpus_dir).documents())
