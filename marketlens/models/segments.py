"""Segment mall members by recency, frequency and monetary value (RFM)."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from marketlens.concurrency import run_concurrently
from marketlens.reports.customers import MEMBER_KEY, RFM_COLUMNS, compute_rfm_metrics
from marketlens.settings import DEFAULT_AS_OF
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse


def with_scaled_features(members: DataFrame) -> DataFrame:
    """Add `point`, an array of log-transformed RFM metrics standardised over all members. Constant metrics map to 0."""
    log_metrics = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stats = [
        struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
        for value in log_metrics
    ]
    scaled_features = [
        (value - mean) / stddev if has_variance else lit(0.0)
        for value, (mean, stddev, has_variance) in zip(
            log_metrics, members.agg(*stats).first()
        )
    ]
    return members.withColumn("point", array(*scaled_features))


def segment_members(
    members: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each member's `point` and k-means `segment`, numbered from the lowest to the highest spend.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` seeded runs is used.
    """
    scaled_df = with_scaled_features(members)
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", lit(0))
    features_df = scaled_df.withColumn("features", array_to_vector("point"))
    fit_tasks = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit, features_df
        )
        for seed in range(num_runs)
    ]
    model = min(
        run_concurrently(members.sparkSession, fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *scaled_df.columns, segment.alias("segment")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's member count, centroid in scaled feature space and mean RFM metrics."""
    centroid = array(*(avg(get("point", i)) for i in range(len(RFM_COLUMNS))))
    averages = (avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS)
    return segmented.groupBy("segment").agg(
        count("*").alias("members"), centroid.alias("centre"), *averages
    )


def customer_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster all malls' members into four segments. Writes the assignments and a `segment_centres` summary."""
    warehouse = Warehouse(spark, output)
    with Scratch(spark) as scratch:
        members = scratch.keep(
            compute_rfm_metrics(
                read_table(spark, source, "cafe24_orders"), as_of.date()
            )
        )
        segmented = warehouse.publish("customer_segments", segment_members(members))
    warehouse.publish("segment_centres", describe_segments(segmented))
    return segmented.select(*MEMBER_KEY, *RFM_COLUMNS, "segment")
