"""URL allowlists and blocklists of any size, applied with a join instead of testing each rule.

A rule consists of a host and a path prefix. Each URL is expanded into the ``host suffix + path
prefix`` lookup expressions that could equal a rule. Expressions are joined to rules on a SHA-256 hash
prefix, and candidate matches are verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal
from boardpulse.llm.corpus import create_literal_df
from boardpulse.llm.text import ascii_lower, sanitize_text
from boardpulse.primitives.joins import BROADCAST_THRESHOLD_BYTES, lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Pairs such as ``("block", "example.org/es/")`` as a table of ``verdict`` and ``rule``."""
    rows = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    return create_literal_df(spark, rows, "verdict string, rule string")


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``page_id`` and ``url``.

    ``rules`` has a ``verdict`` and a ``rule``: a host, followed by a path starting at the first slash. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest matching rule
    takes precedence; ties go to the longer host and then to blocking. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path and matches no rule. Rules that are null,
    lack a host or have an unknown verdict are ignored. Rows are deduplicated by id and URL, null ids are
    preserved, and empty input returns no rows. URLs may be of any length, and other columns are ignored
    regardless of name. Rules larger than ``broadcast_bytes`` use a shuffle join, with the expressions of
    skewed hosts salted.
    """
    hashed_rules = _hash_rules(rules, prefix_bytes)
    # Expand only to label counts and path lengths found in the rules, so a long URL costs no more than a short one.
    label_counts, path_lengths = hashed_rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    url = sanitize_text("url")
    parsed = pages.select(
        "page_id",
        F.xxhash64("page_id", "url").alias("url_hash"),
        extract_host(url),
        extract_path(url),
    )
    parsed = parsed.toDF("page_id", "url_hash", "host", "path")
    expanded = parsed.withColumn(
        "expression",
        F.explode_outer(_build_lookup_expressions(label_counts, path_lengths)),
    )
    probes = expanded.select(
        *parsed.columns, *_digest_and_prefix(F.col("expression"), prefix_bytes)
    )
    rule_lookup = hashed_rules.select(
        "hash_prefix", F.col("digest").alias("rule_digest"), "entry"
    )
    candidates = lookup_join(
        probes, rule_lookup, ["hash_prefix"], "url_hash", broadcast_bytes
    )
    best_match = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("entry")))
    resolved = candidates.groupBy(*parsed.columns).agg(best_match.alias("winner"))
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return resolved.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each valid rule's hashes, label count, path length and an ``entry`` struct that sorts by precedence."""
    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.substr(F.col("rule"), F.length(host) + 1)
    rule = F.concat(host, path)
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        *_digest_and_prefix(rule, prefix_bytes),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        entry.alias("entry"),
    )


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    def extract_suffix(label_count: Column) -> Column:
        return F.call_function("substring_index", "host", F.lit("."), -label_count)

    suffixes = F.array_distinct(
        F.transform(typed_literal(sorted(label_counts), "array<int>"), extract_suffix)
    )
    lengths = F.filter(
        typed_literal(sorted(path_lengths), "array<int>"),
        lambda length: length <= F.length("path"),
    )

    def append_path_prefixes(host: Column) -> Column:
        return F.transform(
            lengths, lambda length: F.concat(host, F.left("path", length))
        )

    return F.flatten(F.transform(suffixes, append_path_prefixes))


def _digest_and_prefix(expression: Column, prefix_bytes: int) -> tuple[Column, Column]:
    digest = F.unhex(F.sha2(expression, 256))
    return digest.alias("digest"), F.substring(digest, 1, prefix_bytes).alias(
        "hash_prefix"
    )
