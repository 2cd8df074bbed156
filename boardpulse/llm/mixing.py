"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
``cumulative words of its source / the source's target``. Sorting all queues by finish time interleaves
them so that every segment of the mix has the target proportions. The mix is cut off when the word
budget is exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal
from boardpulse.llm.corpus import deduplicate_by_key
from boardpulse.llm.skew import salted_join, add_row_id_and_salt, collect_salts
from boardpulse.llm.text import sanitize_text, word_count
from boardpulse.primitives.numbering import with_running_totals
from boardpulse.workspace import materialize


@dataclass(frozen=True)
class MixSettings:
    """The budget as a multiple of the total word count, the maximum epochs per document and the shuffle seed."""

    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and at least one epoch"
            )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_running_totals(sources, [F.asc_nulls_last("source")], place=F.lit(1))
    weight = F.get(
        typed_literal([float(w) for w in weights], "array<double>"),
        (F.col("place") - 1) % len(weights),
    )
    return ranked.select("source", weight.alias("weight"))


def build_mix_schedule(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Schedule each row's ``text`` once per epoch and flag the entries that fit within the budget.

    ``weights`` has a ``weight`` per ``source``. The budget is allocated by weight, with each source's ``target``
    capped at ``max_epochs`` times its ``source_size`` and the excess redistributed to the other sources. Each
    entry has a ``doc_id``, ``size`` in words, ``epoch``, virtual ``finish`` time, zero-based ``position`` and
    ``in_mix`` flag. Each source falls short of its target by less than one document.

    Null text has size 0, and a null source is treated as a regular source. A source with no words or no
    positive weight gets target 0 and is excluded; if it has several weights, the largest is used. Duplicate rows
    and rows with null ids count as separate documents, the seed breaks ties, and empty input returns no rows.
    Texts of any length are included in full or not at all, and other columns are ignored regardless of name.
    The schedule is deterministic and independent of input partitioning.
    """
    doc_sizes = add_row_id_and_salt(
        documents.select(
            _row_key(), _source_join_key(), word_count(sanitize_text()).alias("size")
        )
    )
    targets, budget = _allocate_budget(doc_sizes, weights, settings)
    entries = doc_sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
    )
    entries = entries.withColumn(
        "shuffled", F.xxhash64(F.lit(settings.seed), "epoch", "key")
    )
    sort_cols = ["queue", "epoch", "shuffled", "key", "row_no"]
    queued = with_running_totals(
        salted_join(entries, targets, "queue"),
        ["full_at", *sort_cols],
        queued=F.col("size"),
    )
    with_finish = queued.withColumn(
        "finish", F.try_divide(F.col("queued") - F.col("queue_start"), F.col("target"))
    )
    schedule = with_running_totals(
        with_finish,
        [F.asc_nulls_last("finish"), *sort_cols],
        served=F.col("size"),
        turn=F.lit(1),
    )
    return schedule.select(
        *(
            "key.doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            "epoch",
            "finish",
        ),
        (F.col("turn") - 1).alias("position"),
        (F.col("finish").isNotNull() & (F.col("served") <= budget)).alias("in_mix"),
        *("key", "row_no"),
    )


def summarize_schedule(schedule: DataFrame) -> DataFrame:
    """Aggregate a schedule by document, returning the words ``taken`` and the number of ``copies`` in the mix."""
    doc_cols = ("doc_id", "size", "source_size", "target")
    copy_counts = schedule.groupBy("row_no", "source", *doc_cols).agg(
        F.count_if("in_mix").alias("copies")
    )
    return copy_counts.select(
        *doc_cols, (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return full document rows in ``build_mix_schedule`` order, once for each time they are selected."""
    selected = (
        build_mix_schedule(documents, weights, settings)
        .filter("in_mix")
        .select("key", "position")
    )
    return (
        deduplicate_by_key(documents, _row_key())
        .join(selected, "key")
        .orderBy("position")
        .select("document.*")
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids by their content."""
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("text"), "text", "source").alias("content_hash")
    ).alias("key")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("queue")


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return each queue's ``target`` and global word offset ``queue_start``, along with the total budget.

    Sources are sorted by ``full_at``, the words per unit of weight at which they reach capacity. Each source
    gives a candidate share: assume all earlier sources are at capacity and divide the remaining budget by the
    remaining weight. The actual share is the largest candidate.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    queue_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    capacity = settings.max_epochs * F.col("source_size")
    weight = F.coalesce("weight", F.lit(0.0))
    sources = materialize(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), collect_salts())
        .join(queue_weights, "queue", "left")
        .withColumn(
            "full_at", F.coalesce(capacity / F.col("weight"), F.lit(float("inf")))
        )
    )
    ordered = with_running_totals(
        sources, ["full_at", "queue"], queue_end=capacity, weight_end=weight
    )
    ordered = materialize(
        ordered.withColumn("queue_start", F.col("queue_end") - capacity)
    )
    total_words, total_weight = ordered.agg(
        F.sum("source_size"), F.max("weight_end")
    ).first()
    budget = settings.budget_share * (total_words or 0)
    remaining_weight = (
        F.lit(total_weight or 0.0) - F.col("weight_end") + F.col("weight")
    )
    share = (
        ordered.agg(F.max((budget - F.col("queue_start")) / remaining_weight)).first()[
            0
        ]
        or 0.0
    )
    target = F.least(capacity.cast("double"), share * weight)
    return (
        ordered.select(
            "queue",
            "salts",
            "source_size",
            "full_at",
            "queue_start",
            target.alias("target"),
        ),
        budget,
    )
