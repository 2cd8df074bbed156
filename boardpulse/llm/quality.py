"""Document-level quality rules and host-level filtering.

A host whose documents mostly fail the rules is rejected entirely, since its remaining documents are
rarely better. Small samples are unreliable, so each host's failure rate is first shrunk towards the mean
across hosts using a beta prior fitted to all hosts. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.skew import salted_join, add_row_id_and_salt, collect_salts
from boardpulse.llm.text import (
    WORD_PATTERN,
    let,
    sanitize_text,
    window_starts,
    extract_words,
)
from boardpulse.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, which would be infinite if all hosts had similar rates.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial to ``host_docs`` and ``host_failures`` using the method of moments.

        The variance of the observed rates is the sampling variance plus the true between-host variance.
        """
        rate = F.col("host_failures") / F.col("host_docs")
        mean, variance, noise = host_stats.agg(
            F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
        ).first()
        if mean is None or mean in (0, 1) or noise == 1:
            return cls(mean or 0.0, _WEAKEST_PRIOR)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean rate, rounded so that floating-point summation order can't affect filtering."""
        return F.round(
            (failure_count + self.mean * self.strength) / (doc_count + self.strength), 9
        )


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for each row's ``text`` and flag whether the row and its ``host`` pass.

    Returns one row per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` if the text is too short or repetitive; ``kept``; the ``host`` with
    its ``host_docs``, ``host_failures`` and smoothed ``host_failure_rate``; and a ``content_hash``.

    Null or empty text has no words and fails. A row with a null host is evaluated on its text alone.
    Duplicate rows each count towards their host, null ids are preserved, and a rate equal to the
    threshold passes. Texts of any length are measured in full, other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    metrics = documents.select(
        "doc_id",
        _content_hash(host).alias("content_hash"),
        _as_host(host).alias("host"),
        F.inline(
            F.array(
                let(
                    sanitize_text(),
                    lambda text: _compute_text_metrics(text, rules.repeat_window),
                )
            )
        ),
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flagged = add_row_id_and_salt(
        metrics.withColumn("base_failed", too_short | too_repetitive)
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return salted_join(flagged, _compute_host_failure_rates(flagged), "host").select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
        *("host", "host_docs", "host_failures", "host_failure_rate", "content_hash"),
    )


def drop_rejected(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns and duplicates."""
    rejected = evaluate_quality(documents, host, rules).filter(~F.col("kept"))
    keyed_docs = documents.select(
        _row_key(_content_hash(host)), F.struct("*").alias("document")
    )
    rejected_keys = rejected.select(_row_key(F.col("content_hash"))).distinct()
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("document.*")


def _as_host(host: Column | str) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string")


def _content_hash(host: Column | str) -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), _as_host(host))


def _row_key(content_hash: Column) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids by their content."""
    return F.struct("doc_id", content_hash.alias("content_hash")).alias("key")


def _compute_host_failure_rates(flagged: DataFrame) -> DataFrame:
    counts = (
        F.count("*").alias("host_docs"),
        F.count_if("base_failed").alias("host_failures"),
    )
    host_stats = materialize(
        flagged.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(*counts, collect_salts())
    )
    rate = BetaPrior.fit(host_stats).shrink(F.col("host_failures"), F.col("host_docs"))
    return host_stats.withColumn("host_failure_rate", rate)


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(words, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A hash prefilter eliminates most texts, and most n-grams in the rest. The remaining candidates are compared exactly.
    """

    def get_ngram(pos: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, pos + 1, n))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(F.get(starts, index + 1) - start, F.lit(n)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_positions(
            window_starts(words, n), lambda pos: F.get(hashes, pos)
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(_find_duplicate_positions(candidates, get_ngram), count_covered_words)
        )

    return let(_ngram_hashes(words, n), count_from_hashes)


def _ngram_hashes(words: Column, n: int) -> Column:
    """Hash the n-gram at each position by recursively combining the hashes of its two halves."""
    if n == 1:
        return words

    def combine_halves(hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, n // 2 + 1, F.size(hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    return let(_ngram_hashes(words, n - n // 2), combine_halves)


def _find_duplicate_positions(
    positions: Column, get_value: Callable[[Column], Column]
) -> Column:
    """Return the positions whose value occurs more than once, in ascending order."""

    def select_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["value"].isin(
                F.get(ordered, index - 1)["value"], F.get(ordered, index + 1)["value"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["at"])

    entries = F.transform(
        positions, lambda pos: F.struct(get_value(pos).alias("value"), pos.alias("at"))
    )
    return let(F.sort_array(entries), select_duplicates)
