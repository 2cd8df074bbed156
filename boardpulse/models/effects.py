"""Decomposition of defects per board into a machine factor and a board type factor.

The model is ``defects = boards * machine factor * board type factor``, fitted by alternately updating
the two sets of factors (iterative proportional fitting).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.operators.production import get_fully_observed_runs
from boardpulse.primitives.joins import broadcast_if_small
from boardpulse.primitives.timeline import count_events_in_intervals
from boardpulse.session import task_count
from boardpulse.workspace import cached, materialize

_SWEEPS_PER_CHECKPOINT = 5
_MACHINE_BOARD_KEY = ["machine_id", "board_type"]


def fit_machine_and_board_factors(
    reports: DataFrame, runs: DataFrame, sweeps: int = 20
) -> DataFrame:
    """Return one row per machine and one per board type, with its board count, defect count and fitted factor."""
    totals = materialize(_aggregate_pair_totals(reports, runs))
    boards = F.col("boards")
    defects = F.sum("cnt")
    by_machine = Window.partitionBy("machine_id")
    machine_factor = _rate(
        defects.over(by_machine), F.sum(boards * F.col("type_factor")).over(by_machine)
    )
    type_factor = _rate(defects, F.sum(boards * F.col("machine_factor")))
    board_types = (
        totals.select("board_type").distinct().withColumn("type_factor", F.lit(1.0))
    )
    maybe_broadcast = broadcast_if_small(board_types)
    # Partition and sort by machine so each sweep computes machine factors locally and shuffles only per-type sums.
    pairs = totals.repartition(
        task_count(totals.sparkSession), "machine_id"
    ).sortWithinPartitions("machine_id")

    def with_factors(board_types: DataFrame) -> DataFrame:
        return pairs.join(maybe_broadcast(board_types), "board_type").withColumn(
            "machine_factor", machine_factor
        )

    with cached(pairs):
        for sweeps_left in reversed(range(sweeps - 1)):
            board_types = (
                with_factors(board_types)
                .groupBy("board_type")
                .agg(type_factor.alias("type_factor"))
            )
            if sweeps_left % _SWEEPS_PER_CHECKPOINT == 0:
                board_types = materialize(board_types)
    fitted = with_factors(board_types)
    machines = _listed(fitted, "machine", "machine_id", F.max("machine_factor"))
    return machines.union(_listed(fitted, "board_type", "board_type", type_factor))


def _aggregate_pair_totals(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum the ``boards`` made and the reports (``cnt``) during runs, per machine and board type."""
    observed_runs = get_fully_observed_runs(runs.filter("boards_made > 0"), reports)
    defects = count_events_in_intervals(
        observed_runs,
        reports.select("machine_id", calendar.to_epoch_micros()),
        ["machine_id"],
        _MACHINE_BOARD_KEY,
    )
    return (
        observed_runs.groupBy(*_MACHINE_BOARD_KEY)
        .agg(F.sum("boards_made").alias("boards"))
        .join(defects, _MACHINE_BOARD_KEY)
    )


def _rate(defects: Column, exposure: Column) -> Column:
    return F.zeroifnull(F.try_divide(defects, exposure))


def _listed(
    fitted: DataFrame, kind: str, subject_col: str, factor: Column
) -> DataFrame:
    groups = fitted.groupBy(
        F.lit(kind).alias("kind"), F.col(subject_col).cast("string").alias("subject")
    )
    return groups.agg(
        F.sum("boards").alias("boards"),
        F.sum("cnt").alias("defects"),
        factor.alias("factor"),
    )
