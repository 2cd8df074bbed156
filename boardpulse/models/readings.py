"""Standardization of sensor readings from board tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.schemas import READINGS

# The interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Readings more than this many standard deviations from the median are treated as sensor faults.
_MAX_VALID_Z_SCORE = 12


def robust_z_scores(boards: DataFrame) -> dict[str, Column]:
    """Return a median-based z-score expression for each reading column; null for missing values and extreme outliers.

    The scale is estimated from the IQR, which is robust to faulty sensors.
    """
    finite = (F.when(F.abs(name) < float("inf"), F.col(name)) for name in READINGS)
    quartiles = boards.agg(
        *(F.percentile_approx(value, [0.25, 0.5, 0.75], 1000) for value in finite)
    ).first()
    scores = {}
    for name, reading_quartiles in zip(READINGS, quartiles):
        q1, median, q3 = reading_quartiles or (0.0, 0.0, 0.0)
        score = (F.col(name) - median) / ((q3 - q1) / _IQR_PER_STDDEV or 1.0)
        scores[name] = F.when(F.abs(score) <= _MAX_VALID_Z_SCORE, score)
    return scores
