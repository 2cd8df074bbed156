"""Prediction of which tested boards a worker will scrap.

A logistic regression uses the number of findings, each reading and its square, since both low and high
readings can spoil a board. A per-machine offset is then fitted to the residuals.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.models.readings import robust_z_scores
from boardpulse.primitives.joins import lookup_join
from boardpulse.workspace import materialize

# The asinh transform is roughly linear up to this many standard deviations and compresses larger z-scores.
_LINEAR_Z_SCORE_LIMIT = 4.0
_RIDGE_PENALTY = 1e-4
# The precision of the prior that shrinks machine offsets towards 0; machines with few labels stay near 0.
_OFFSET_PRIOR = 25.0


def predict_scrap_risk(tests: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on labelled tests before ``cutoff`` and predict the scrap ``risk`` of each test from then on."""
    is_past = F.col("tested_at") < calendar.utc_timestamp_literal(cutoff)
    boards = tests.select(
        "test_id",
        "machine_id",
        is_past.alias("is_past"),
        "readings.*",
        F.array_size("findings").alias("finding_cnt"),
        "scrapped",
    )
    boards = materialize(
        boards.filter("NOT is_past OR scrapped IS NOT NULL").distinct()
    )
    training = boards.filter("is_past").withColumn(
        "label", F.col("scrapped").cast("double")
    )
    log_odds = _fit_log_odds(training)

    probability = F.col("chance")
    offset = F.sum(F.col("label") - probability) / (
        F.sum(probability * (1 - probability)) + _OFFSET_PRIOR
    )
    offsets = (
        training.withColumn("chance", _sigmoid(log_odds))
        .groupBy("machine_id")
        .agg(offset.alias("offset"))
    )
    return lookup_join(
        boards.filter("NOT is_past"),
        materialize(offsets),
        ["machine_id"],
        spread_by="test_id",
    ).select(
        "test_id", "scrapped", _sigmoid(log_odds + F.zeroifnull("offset")).alias("risk")
    )


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit the model and return the log-odds of scrapping as a column expression."""
    # Import MLlib lazily: it is slow to load and only needed here.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    positive_cnt, negative_cnt = training.agg(
        F.count_if("scrapped"), F.count_if(~F.col("scrapped"))
    ).first()
    if not positive_cnt or not negative_cnt:
        return F.lit(math.log((positive_cnt + 1) / (negative_cnt + 1)))
    features = _build_features(training)
    examples = training.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _build_features(training: DataFrame) -> list[Column]:
    finding_cnt = F.col("finding_cnt")
    features = [F.log1p(F.zeroifnull(finding_cnt)), finding_cnt.isNull().cast("double")]
    for score in robust_z_scores(training).values():
        compressed = _LINEAR_Z_SCORE_LIMIT * F.asinh(
            F.zeroifnull(score) / _LINEAR_Z_SCORE_LIMIT
        )
        features += [compressed, compressed * compressed, score.isNull().cast("double")]
    return features


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
