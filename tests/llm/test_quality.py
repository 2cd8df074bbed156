import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardpulse.llm import queries
from boardpulse.llm.quality import (
    BetaPrior,
    QualityRules,
    drop_rejected,
    evaluate_quality,
)
from boardpulse.llm.urls import extract_host
from tests.comparing import sort_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    table,
    tokenize,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_metrics(text: str | None, ngram_size: int) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(ngram_size)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.mark.parametrize("window", [8, 5])
def test_metrics_match_reference_implementation(spark, window):
    rng = Random(1)
    passage = make_random_text(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \n\na\r\n#*$%&|<>",
        "x " * 8,
        "x " * 9,
        make_random_text(rng, 19),
        make_random_text(rng, 20),
        f"{passage} {make_random_text(rng, 42)} {passage}",
        f"{passage} {make_random_text(rng, 41)} {passage}",
        make_random_text(rng, 60_000, vocabulary=6),
        "y" * 500_000,
        *(
            make_random_text(rng, rng.randrange(200), vocabulary=2).replace(
                "w1 w1 ", "w1\n"
            )
            for _ in range(40)
        ),
    ]
    result = evaluate_quality(
        make_documents_df(spark, texts), rules=QualityRules(repeat_window=window)
    )
    expected = [
        (doc_id, *compute_quality_metrics(text, window))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result.select("doc_id", *METRIC_COLUMNS)) == expected


def test_rejects_entire_spam_host_but_not_hosts_with_few_failures(spark):
    rng = Random(2)
    hosts = {f"good{i}": (rng.randint(1, 6), 50) for i in range(60)}
    hosts |= {"spam": (180, 20), "unlucky": (2, 1), None: (30, 1)}
    texts = [
        (text, host)
        for host, (n_fail, n_pass) in hosts.items()
        for text in [""] * n_fail + [make_random_text(rng, 25)] * n_pass
    ]
    rows = [
        (doc_id, text, host and f"https://{host}/page")
        for doc_id, (text, host) in enumerate(texts)
    ]
    pages = table(spark, rows, "doc_id long, text string, url string")
    verdicts = evaluate_quality(pages, extract_host(F.col("url"))).where(
        "NOT base_failed"
    )
    by_host = {
        row.host: row
        for row in verdicts.select("host", "kept", "host_failure_rate")
        .distinct()
        .collect()
    }
    assert {host for host, row in by_host.items() if not row.kept} == {"spam"}
    assert (
        0.08
        < by_host["unlucky"].host_failure_rate
        < 0.5
        < by_host["spam"].host_failure_rate
        < 0.9
    )
    assert by_host[None].host_failure_rate is None


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(5, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(3, 17, len(doc_counts)))
    hosts = table(
        spark,
        list(zip(doc_counts.tolist(), failures.tolist())),
        "host_docs long, host_failures long",
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.15, abs=0.01),
        pytest.approx(20, rel=0.15),
    )


def test_drop_rejected_handles_duplicate_and_null_ids_and_preserves_schema(spark):
    valid_text = make_random_text(Random(4), 30)
    valid_rows = [
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (2, valid_text, None),
        (None, valid_text, "a"),
        (3, valid_text, "a"),
    ]
    documents = table(
        spark, [*valid_rows, (2, "short", None), (None, None, "a"), (4, "", "a")]
    )
    result = drop_rejected(documents)
    assert result.dtypes == documents.dtypes
    assert collect_sorted_rows(result.select("doc_id", "text", "source")) == sort_rows(
        valid_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_rejected(table(spark, [])).count() == 0


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, small_data, stored_plans):
    result = queries.quality_verdicts(spark, small_data)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        physical_plan(result) + "".join(stored_plans),
    )
