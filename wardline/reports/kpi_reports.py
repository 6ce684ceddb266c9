"""Management reports built from the gold KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from wardline.core.kpi import KPI_GRAIN
from wardline.feeds import KPI_TYPES
from wardline.operators.ranks import top_n_per_group
from wardline.plans.gold import published_kpi
from wardline.sources.datasets import open_dataset


def _load_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_kpi(open_dataset(spark, data_dir))


def _load_kpi_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return dataset.attach_category(published_kpi(dataset))


def _readmissions_by(kpi: DataFrame, group_column: str) -> DataFrame:
    totals = kpi.groupBy(group_column).agg(F.sum("total_readmissions").alias("readm"))
    return totals.orderBy(desc("readm"), group_column)


def hospitals_by_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every KPI row's hospital and readmission rate, highest rate first.

    A hospital appears once per diagnosis; use `hospital_scorecard` for one row per hospital.
    """
    rates = _load_kpi(spark, data_dir).select("hospital_name", "readmission_rate")
    return rates.orderBy(desc("readmission_rate"), "hospital_name")


def readmissions_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmissions per diagnosis across all hospitals, in descending order."""
    return _readmissions_by(_load_kpi(spark, data_dir), "diagnosis_desc")


def readmissions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmissions per disease category across all hospitals, in descending order."""
    return _readmissions_by(
        _load_kpi_with_categories(spark, data_dir), "diagnosis_category"
    )


def worst_hospitals_for_category(
    spark: SparkSession, data_dir: str, category: str = "Cardiology"
) -> DataFrame:
    """List the KPI rows for one disease category, highest readmission rate first."""
    measures = [name for name in KPI_TYPES if name not in KPI_GRAIN]
    return (
        _load_kpi_with_categories(spark, data_dir)
        .filter(col("diagnosis_category") == category)
        .select(*KPI_GRAIN, "diagnosis_category", *measures)
        .orderBy(desc("readmission_rate"), *KPI_GRAIN)
    )


def hospital_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every KPI row's hospital, disease category and cost, highest cost first."""
    return (
        _load_kpi_with_categories(spark, data_dir)
        .select("hospital_name", "diagnosis_category", "total_cost")
        .orderBy(desc_nulls_last("total_cost"), "hospital_name", "diagnosis_category")
    )


def top_diagnoses_per_hospital(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each hospital's top diagnoses by readmission count, breaking ties by higher rate."""
    candidates = _load_kpi(spark, data_dir).filter(
        "isnotnull(diagnosis_desc) AND total_readmissions > 0"
    )
    order_by = [desc("total_readmissions"), desc("readmission_rate"), "diagnosis_desc"]
    return top_n_per_group(
        candidates, ["hospital_id"], order_by, places, "place"
    ).select(
        "hospital_id",
        "place",
        "hospital_name",
        "diagnosis_desc",
        "total_visits",
        "total_readmissions",
        "readmission_rate",
    )
