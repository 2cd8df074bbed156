"""License notice detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, so word order matters and changing one word affects only two tokens. Blocks are
sliding windows of words with 50% overlap. A block matches a template if it contains a given fraction of
the template's distinct tokens. With all tokens ordered by corpus frequency, a matching pair must share
one of its rarest tokens; the prefix, length and positional filters of Xiao, Wang, Lin and Yu (2008) use
this to prune candidates without false negatives. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import floor_div
from boardpulse.llm.corpus import create_literal_df
from boardpulse.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from boardpulse.llm.text import (
    ascii_lower,
    let,
    sanitize_text,
    window_starts,
    extract_words,
)
from boardpulse.primitives.joins import BROADCAST_THRESHOLD_BYTES, broadcast_if_small
from boardpulse.workspace import materialize

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MIN_STRIDE = 32
_END_TOKEN = ""


def create_templates_df(
    spark: SparkSession, templates: Iterable[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    return create_literal_df(
        spark,
        [template._asdict() for template in templates],
        "label string, family string, text string",
    )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Label each row with the licenses that its ``text`` names or quotes.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (number of exact ``phrases`` matches),
    ``first_word`` and ``last_word`` (start positions of the first and last phrase match), ``base_labels``
    (labels of the matched phrases), ``labels`` and ``score``. For each notice in the text, ``labels`` extends
    ``base_labels`` with the highest-containment templates in that notice's family, including ties. ``score``
    is 1 for a phrase match, otherwise the highest containment that meets the threshold, otherwise 0. Labels
    are sorted and comma-separated.

    A null or empty text has no words and no labels. Duplicate rows and null ids are labelled like any other
    row, and empty input returns no rows. Texts are never truncated, and other columns are ignored regardless
    of name.
    """
    index = _TemplateIndex.of(
        create_templates_df(documents.sparkSession) if templates is None else templates,
        threshold,
    )
    tokens = index.known_tokens(documents, phrases)
    best_by_document = _select_best_matches(
        index.matches(tokens), index.in_blocks(tokens)
    ).groupBy("document")
    matches = best_by_document.agg(
        F.collect_set("template.label").alias("found"),
        F.max("containment").alias("containment"),
    )
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(
        F.coalesce("containment", F.lit(0.0))
    )
    summaries = tokens.filter(F.col("token") == _END_TOKEN).select(
        "document", "summary.*"
    )
    return summaries.join(matches, "document", "left").select(
        *("document.doc_id", "n_words", "n_base", "first_word", "last_word"),
        _listed(F.col("base_labels")).alias("base_labels"),
        _listed(F.concat("base_labels", F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        score.alias("score"),
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: DataFrame,
    threshold: float = 0.8,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return every pair of ``text`` block and template with a containment of at least ``threshold``.

    The output columns are ``doc_id``, ``text_hash``, ``first_word`` (block start), ``template`` (template text),
    ``label``, ``family`` and ``containment``. The stride is 32 words or the token count of the longest template,
    whichever is larger. Blocks are two strides long, so any quoted notice fits entirely within one block.
    Templates with fewer than two words never match.
    """
    index = _TemplateIndex.of(templates, threshold, broadcast_bytes)
    return index.matches(index.known_tokens(documents, {})).select(
        *("document.*", "first_word"),
        F.col("template.text").alias("template"),
        *("template.label", "template.family", "containment"),
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Template tokens, with the match threshold, block stride and broadcast hint for template-derived tables."""

    entries: DataFrame
    threshold: float
    stride: int
    shipped: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        templates: DataFrame,
        threshold: float,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> "_TemplateIndex":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        words_df = templates.select(
            F.struct("label", "family", "text").alias("template"), _normalized_words()
        )
        entries = materialize(
            _explode_tokens(words_df).filter(F.col("token") != _END_TOKEN)
        )
        stride = max(_MIN_STRIDE, entries.agg(F.max("at") + 1).first()[0] or 0)
        # Lower the broadcast threshold, since each template-derived table is a small multiple of this one's size.
        return cls(
            entries,
            threshold,
            stride,
            broadcast_if_small(entries, broadcast_bytes // 8),
        )

    def known_tokens(
        self, documents: DataFrame, phrases: Mapping[str, str]
    ) -> DataFrame:
        """Tokenize the texts in a single pass, keeping only template tokens, since no others contribute to an overlap.

        Each document's end token is also kept and carries a ``summary`` of its word count and phrase matches.
        """
        # The text hash distinguishes rows whose ids are null or duplicated.
        words_df = documents.select(
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
            _normalized_words(),
        )
        tokens = _explode_tokens(
            words_df.withColumn(
                "summary",
                let(
                    F.col("words"),
                    lambda words: _summarize_phrase_matches(words, phrases),
                ),
            )
        )
        tokens = tokens.withColumn(
            "summary", F.when(F.col("token") == _END_TOKEN, F.col("summary"))
        )
        end_token_df = create_literal_df(
            documents.sparkSession, [{"token": _END_TOKEN}], "token string"
        )
        return materialize(
            tokens.join(
                self.shipped(self.entries.select("token").union(end_token_df)),
                "token",
                "left_semi",
            )
        )

    def in_blocks(self, tokens: DataFrame) -> DataFrame:
        """Return one row per token and enclosing block, with the block's start position in ``first_word``."""
        block_start = floor_div("at", self.stride) * self.stride
        block_tokens = tokens.withColumn(
            "first_word", F.explode(F.array(block_start - self.stride, block_start))
        )
        return block_tokens.filter(
            (F.col("token") != _END_TOKEN) & (F.col("first_word") >= 0)
        )

    def matches(self, tokens: DataFrame) -> DataFrame:
        """Return each (``document``, ``first_word``, ``template``) match whose ``containment`` meets the threshold.

        The ``common`` column holds the tokens shared by the block and the template.
        """
        block_tokens = self.in_blocks(tokens)
        frequencies = self.shipped(
            materialize(
                block_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
            )
        )
        block_sets = _build_sorted_token_sets(
            block_tokens, frequencies, "document", "first_word"
        )
        template_sets = _build_sorted_token_sets(
            self.entries, frequencies, "template"
        ).toDF("template", "wanted")
        min_overlap_expr = F.ceil(
            F.size("wanted") * F.lit(self.threshold).cast("decimal(10,9)")
        ).cast("int")
        template_sets = materialize(
            template_sets.withColumn("needed", min_overlap_expr)
        )
        min_overlap = F.col("needed")
        global_min_overlap = F.lit(
            template_sets.agg(F.min(min_overlap)).first()[0] or 1
        )

        block_prefixes = _explode_prefix_tokens(
            block_sets.filter(F.size("tokens") >= global_min_overlap),
            "tokens",
            global_min_overlap,
            "block_at",
        )
        length_filter = F.size("tokens") >= min_overlap
        positional_filter = (
            F.least(
                F.size("tokens") - F.col("block_at"),
                F.size("wanted") - F.col("template_at"),
            )
            >= min_overlap
        )
        common = F.array_intersect("tokens", "wanted")
        # A pair can join on several tokens. Emit it only for its rarest shared token to avoid duplicates.
        is_verified = (common[0] == F.col("token")) & (F.size(common) >= min_overlap)
        containment = F.size(common) / F.size("wanted")
        return (
            block_prefixes.join(
                self.shipped(
                    _explode_prefix_tokens(
                        template_sets, "wanted", min_overlap, "template_at"
                    )
                ),
                "token",
            )
            .filter(length_filter & positional_filter & is_verified)
            .select(
                "document",
                "first_word",
                "template",
                common.alias("common"),
                containment.alias("containment"),
            )
        )


def _select_best_matches(matches: DataFrame, block_tokens: DataFrame) -> DataFrame:
    """Drop matches that mostly overlap higher-containment matches from the same template family.

    Within each family, a token position is assigned to the highest-containment matches that cover it. A match
    is kept if it is assigned a position for at least half of its shared tokens, so separate notices don't
    suppress each other just because they are in the same block.
    """
    shared_tokens = matches.select(
        "*", F.size("common").alias("n_common"), F.explode("common").alias("token")
    ).drop("common")
    positions = shared_tokens.join(block_tokens, ["document", "first_word", "token"])
    max_containment = F.max("containment").over(
        Window.partitionBy("document", "template.family", "at")
    )
    assigned_positions = positions.withColumn("best", max_containment).filter(
        F.col("containment") == F.col("best")
    )
    by_match = assigned_positions.groupBy(
        "document", "first_word", "template", "containment", "n_common"
    )
    return by_match.agg(F.size(F.collect_set("token")).alias("n_won")).filter(
        2 * F.col("n_won") >= F.col("n_common")
    )


def _normalized_words() -> Column:
    return extract_words(ascii_lower(sanitize_text()), LICENSE_WORD_PATTERN).alias(
        "words"
    )


def _explode_tokens(words_df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per bigram ``token`` with its start position ``at``, plus an end-token row."""
    other_cols = [name for name in words_df.columns if name != "words"]
    bigrams = F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))
    token = F.coalesce(
        F.concat("pair.words", F.lit(" "), "pair.next"), F.lit(_END_TOKEN)
    )
    return words_df.select(
        *other_cols, F.posexplode_outer(bigrams).alias("at", "pair")
    ).select(*other_cols, "at", token.alias("token"))


def _build_sorted_token_sets(
    tokens: DataFrame, frequencies: DataFrame, *key_cols: str
) -> DataFrame:
    """Collect the distinct ``tokens`` for each key, sorted by ascending frequency."""
    sort_key = F.struct(F.zeroifnull("frequency").alias("frequency"), "token")
    grouped = tokens.join(frequencies, "token", "left").groupBy(*key_cols)
    return grouped.agg(F.sort_array(F.collect_set(sort_key))["token"].alias("tokens"))


def _explode_prefix_tokens(
    token_sets: DataFrame, tokens_col: str, min_overlap: Column, position_col: str
) -> DataFrame:
    """Return one row per ``token`` in each set's prefix. Any overlap of ``min_overlap`` tokens must include one."""
    return token_sets.select(
        "*",
        F.posexplode(
            F.slice(tokens_col, 1, F.size(tokens_col) - min_overlap + 1)
        ).alias(position_col, "token"),
    )


def _summarize_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: str, label: str) -> Column:
        phrase_words = phrase.split()
        starts = window_starts(words, len(phrase_words))
        starts = F.filter(
            starts,
            lambda pos: F.slice(words, pos + 1, len(phrase_words))
            == F.lit(phrase_words),
        )
        starts = F.when(
            F.array_contains(words, max(phrase_words, key=len)), starts
        ).otherwise(F.array())
        return F.transform(
            starts, lambda pos: F.struct(pos.alias("at"), F.lit(label).alias("label"))
        )

    def build_summary(occurrences: Column) -> Column:
        stats = {"n_words": F.size(words), "n_base": F.size(occurrences)}
        stats |= {
            "first_word": F.array_min(occurrences["at"]),
            "last_word": F.array_max(occurrences["at"]),
        }
        labels = F.array_distinct(occurrences["label"]).alias("base_labels")
        return F.struct(
            *(stat.cast("long").alias(name) for name, stat in stats.items()), labels
        )

    empty_array = F.array().cast("array<struct<at int, label string>>")
    return let(
        F.concat(
            empty_array,
            *(find_occurrences(phrase, label) for phrase, label in phrases.items()),
        ),
        build_summary,
    )


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
