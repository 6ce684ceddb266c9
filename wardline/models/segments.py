"""Patient segmentation by hospital utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr, get, lit, stddev_pop

from wardline.operators.sizing import materialize
from wardline.patients.stays import patient_totals
from wardline.sources.datasets import open_dataset

MEASURES = ("total_visits", "total_readmissions", "total_cost")


def patient_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment patients by visit count, readmission count and total cost.

    K-means runs on the three measures after a log transform and standardization. Segments are
    numbered from lowest to highest utilization.
    """
    patients = materialize(patient_totals(open_dataset(spark, data_dir).timelines()))
    log_measures = [expr(f"log1p(greatest(double({name}), 0))") for name in MEASURES]
    num_patients, means, stddevs = patients.agg(
        count("*"),
        array(*map(avg, log_measures)),
        array(*map(stddev_pop, log_measures)),
    ).first()
    if not num_patients:
        return patients.withColumn("segment", lit(0))

    standardized = [
        (log_measure - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for log_measure, mean, stddev in zip(log_measures, means, stddevs)
    ]
    features_df = patients.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)

    utilization = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(utilization).index(entry) for entry in utilization])
    segment = get(cluster_ranks, "prediction").alias("segment")
    return model.transform(features_df).select(*patients.columns, segment)
