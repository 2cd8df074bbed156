"""Models fitted to the report history and the board tests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boardpulse.models import causes, effects, forecast, profiles, scrap, suggestion
from boardpulse.sources.dataset import Dataset

# Train/test split: models are trained on data before this date and evaluated on the rest.
CUTOFF = dt.date(2024, 4, 1)


def similar_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each machine, find three others with a similar failure distribution, where the same fix may apply."""
    return profiles.find_similar_machines(Dataset(spark, data_dir).reports())


def machine_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into six clusters by failure distribution."""
    return profiles.cluster_machines(Dataset(spark, data_dir).reports())


def machine_board_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a defect-rate factor for each machine and board type to separate machine effects from product effects."""
    data = Dataset(spark, data_dir)
    return effects.fit_machine_and_board_factors(data.reports(), data.runs())


def failure_type_suggestion(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return the predicted and worker-selected failure types for each report on or after the cutoff."""
    return suggestion.suggest_failures(Dataset(spark, data_dir).reports(), cutoff)


def shift_count_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast report counts per machine and shift for the week starting at the cutoff, to plan inspections."""
    return forecast.forecast_week(Dataset(spark, data_dir).reports(), cutoff)


def scrap_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the scrap risk of each board tested on or after the cutoff, to prioritize manual checks."""
    return scrap.predict_scrap_risk(Dataset(spark, data_dir).board_tests(), cutoff)


def root_cause_ranking(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 14,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Rank likely root causes (machine, area, shift, product, site or reading) for each failure type trending up."""
    data = Dataset(spark, data_dir)
    return causes.rank_causes(
        data.reports(),
        data.machines(),
        data.runs(),
        data.board_tests(),
        recent_days,
        as_of,
    )


def recheck_root_causes(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 7,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Rank root causes of significant recent failure increases, using both initial and recheck reports."""
    data = Dataset(spark, data_dir)
    all_reports = data.reports().union(data.rechecks())
    ranking = causes.rank_causes(
        all_reports,
        data.machines(),
        data.runs(),
        data.board_tests(),
        recent_days,
        as_of,
    )
    return ranking.filter("significant")
