"""Frequent itemset mining for failures that co-occur on the same machine in the same shift.

Implements Apriori (Agrawal and Srikant, 1994) with joins. FP-growth has no maximum itemset size, so
a busy machine with every failure in every shift would make it enumerate all subsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.numbers import typed_literal
from boardpulse.primitives.aggregates import count_by
from boardpulse.primitives.joins import lookup_join
from boardpulse.session import task_count
from boardpulse.workspace import materialize


def find_frequent_itemsets(
    reports: DataFrame, min_support_percent: int = 1, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` failures in at least ``min_support_percent`` of machine shifts, with lift."""
    shift_baskets = reports.groupBy("machine_id", calendar.shift_index()).agg(
        F.sort_array(F.collect_set("failure_id")).alias("rest")
    )
    # Deduplicate baskets and weight them by count. Repartition because they are small but expensive to process.
    baskets = materialize(
        count_by(shift_baskets, "rest").repartition(
            task_count(reports.sparkSession), "rest"
        )
    )
    total_baskets = baskets.agg(F.sum("cnt")).first()[0] or 1

    def count_frequent_itemsets(
        candidates: DataFrame, item_columns: list[str]
    ) -> DataFrame:
        support_counts = candidates.groupBy(*item_columns).agg(
            F.sum("cnt").alias("basket_cnt")
        )
        return materialize(
            support_counts.filter(
                F.col("basket_cnt") * 100 >= total_baskets * min_support_percent
            )
        )

    # Prune infrequent failures, which cannot be in a frequent itemset.
    # At most 100 / min_support_percent times the mean basket size remain.
    item_columns = ["member1"]
    singletons = count_frequent_itemsets(
        _extend_itemsets(baskets, "member1"), item_columns
    )
    frequent_items = typed_literal(
        [row.member1 for row in singletons.collect()], "array<long>"
    )

    # Each candidate holds an itemset prefix and the basket's subsequent failures, which can extend it.
    candidates, levels = (
        _extend_itemsets(
            baskets.withColumn("rest", F.array_intersect("rest", frequent_items)),
            "member1",
        ),
        [],
    )
    for size in range(2, max_size + 1):
        if levels:
            matched = lookup_join(
                candidates, levels[-1], item_columns, spread_by="rest"
            )
            candidates = matched.filter(F.col("basket_cnt").isNotNull()).drop(
                "basket_cnt"
            )
        item_columns = [*item_columns, f"member{size}"]
        candidates = _extend_itemsets(candidates, item_columns[-1])
        levels.append(count_frequent_itemsets(candidates, item_columns))

    itemsets = (
        level.select(F.array(*level.columns[:-1]).alias("members"), "basket_cnt")
        for level in levels
    )
    return _with_lift(
        reduce(DataFrame.union, itemsets),
        singletons.toDF("member", "member_cnt"),
        total_baskets,
    )


def _extend_itemsets(candidates: DataFrame, item_column: str) -> DataFrame:
    exploded = candidates.select("*", F.posexplode("rest").alias("taken", item_column))
    return exploded.withColumn(
        "rest", F.slice("rest", F.col("taken") + 2, F.size("rest"))
    ).drop("taken")


def _with_lift(
    itemsets: DataFrame, singletons: DataFrame, total_baskets: int
) -> DataFrame:
    support = F.col("basket_cnt") / total_baskets
    return (
        itemsets.withColumn("member", F.explode("members"))
        .join(singletons, "member")
        .groupBy("members", "basket_cnt")
        .agg(F.product(F.col("member_cnt") / total_baskets).alias("by_chance"))
        .select(
            F.array_join(F.col("members").cast("array<string>"), ",").alias(
                "failure_ids"
            ),
            F.size("members").cast("long").alias("set_size"),
            "basket_cnt",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )
