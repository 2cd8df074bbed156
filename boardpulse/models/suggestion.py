"""Predict the failure type for the machine and cell a worker has selected.

Per-cell counts are smoothed using the machine's failure distribution as a Dirichlet prior.
Machines with no history fall back to the most frequent failure overall.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.grid import CELL_COLUMNS, DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import ColumnOrName, as_column
from boardpulse.primitives.aggregates import count_by
from boardpulse.primitives.joins import lookup_join
from boardpulse.workspace import materialize

# Strength of the machine-level prior, as a pseudo-count of reports in the cell.
PRIOR_REPORTS = 6


def suggest_failures(reports: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on reports before ``cutoff`` and predict a ``suggested_id`` and ``confidence`` for the rest."""
    is_before_cutoff = F.col("event_time") < calendar.utc_timestamp_literal(cutoff)
    train_reports = reports.filter(is_before_cutoff)
    test_reports = reports.filter(~is_before_cutoff)
    priors = materialize(_compute_machine_priors(train_reports))
    cell_predictions = materialize(_predict_by_cell(train_reports, priors))
    machine_predictions = priors.filter("failure_id = usual.failure_id").select(
        "machine_id", "usual"
    )
    global_prediction = (
        priors.groupBy("failure_id")
        .agg(F.sum("cnt").alias("cnt"))
        .agg(_normalize_weight(_best("cnt"), F.sum("cnt")))
    )

    predictions = lookup_join(
        test_reports,
        cell_predictions,
        ["machine_id", *CELL_COLUMNS],
        spread_by="report_id",
    )
    predictions = lookup_join(
        predictions, machine_predictions, ["machine_id"], spread_by="report_id"
    )
    return (
        predictions.withColumn(
            "guess", F.coalesce("local", "usual", global_prediction.scalar())
        )
        .filter("guess.failure_id IS NOT NULL")
        .select(
            "report_id",
            "failure_id",
            F.col("guess.failure_id").alias("suggested_id"),
            F.col("guess.weight").alias("confidence"),
        )
    )


def _compute_machine_priors(train_reports: DataFrame) -> DataFrame:
    """Compute each failure's ``share`` of a machine's reports and the machine-level prediction, ``usual``."""
    machine_window = Window.partitionBy("machine_id")
    return (
        count_by(train_reports, "machine_id", "failure_id")
        .withColumn("share", F.col("cnt") / F.sum("cnt").over(machine_window))
        .withColumn("usual", _best("share").over(machine_window))
    )


def _predict_by_cell(train_reports: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the cell-level prediction, ``local``, for each cell that has reports."""
    best_observed = _best(F.col("cnt") + F.col("share") * PRIOR_REPORTS)
    # Among failures unobserved in a cell, only the machine's most frequent can rank first, so the rest need no rows.
    best_prior = F.max(
        F.col("usual").withField("weight", F.col("usual.weight") * PRIOR_REPORTS)
    )
    return (
        count_by(train_reports, *DEFECT_LOCATION_COLUMNS)
        .join(priors.drop("cnt"), ["machine_id", "failure_id"])
        .groupBy("machine_id", *CELL_COLUMNS)
        .agg(
            _normalize_weight(
                F.greatest(best_observed, best_prior), F.sum("cnt") + PRIOR_REPORTS
            ).alias("local")
        )
    )


def _best(weight: ColumnOrName) -> Column:
    """Aggregate to a prediction struct holding the maximum ``weight`` and its ``failure_id``."""
    return F.max(
        F.struct(as_column(weight).cast("double").alias("weight"), "failure_id")
    )


def _normalize_weight(prediction: Column, total: Column) -> Column:
    return prediction.withField("weight", prediction["weight"] / total)
