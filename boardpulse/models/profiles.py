"""Machine similarity and clustering by failure profile: the distribution of reports over failure types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.primitives.aggregates import count_by
from boardpulse.primitives.clustering import k_means
from boardpulse.primitives.neighbours import nearest_neighbours
from boardpulse.workspace import materialize

MIN_REPORTS = 20


def build_failure_profiles(reports: DataFrame, min_cnt: int = MIN_REPORTS) -> DataFrame:
    """Build a sparse vector of failure shares for each machine with at least ``min_cnt`` reports."""
    entries = F.sort_array(F.collect_list(F.struct("failure_id", "cnt")))
    return (
        count_by(reports, "machine_id", "failure_id")
        .groupBy(F.col("machine_id").alias("id"))
        .agg(F.sum("cnt").alias("cnt"), entries.alias("entries"))
        .filter(F.col("cnt") >= min_cnt)
        .select(
            "id",
            "cnt",
            F.col("entries.failure_id").alias("features"),
            F.transform("entries.cnt", lambda cnt: cnt / F.col("cnt")).alias("weights"),
        )
    )


def find_similar_machines(
    reports: DataFrame, top_k: int = 3, tolerance: float = 0.015
) -> DataFrame:
    """Find each machine's nearest neighbours by cosine similarity, with approximation error at most ``tolerance``."""
    l2_norm = F.sqrt(
        F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    # Using explode evaluates the norm once per machine; a plain column would be re-evaluated for every weight.
    unit_vectors = (
        build_failure_profiles(reports)
        .withColumn("length", F.explode(F.array(l2_norm)))
        .select(
            "id",
            "features",
            F.transform("weights", lambda weight: weight / F.col("length")).alias(
                "weights"
            ),
        )
    )
    neighbours = nearest_neighbours(materialize(unit_vectors), top_k, tolerance)
    return neighbours.toDF("machine_id", "place", "neighbour_id", "similarity")


def cluster_machines(reports: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster the machines by profile. Clusters are numbered in order of their smallest machine id."""
    profiles = materialize(build_failure_profiles(reports))
    clustered = k_means(profiles, num_clusters).join(profiles, "id")
    return clustered.select(
        F.col("id").alias("machine_id"),
        "cnt",
        (F.col("cluster") + 1).alias("cluster_no"),
        "distance",
    )
