"""Reports on patient catchment areas and readmission flows between hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from wardline.core.timelines import READMISSION_FLAG_COLUMN, GAP_DAYS_COLUMN
from wardline.functions.measures import money_or_zero, non_null_attribute, rate
from wardline.operators.graphs import page_rank
from wardline.operators.lookups import with_group_totals
from wardline.operators.scans import lead, previous
from wardline.operators.sizing import materialize
from wardline.sources.datasets import Dataset, open_dataset


def readmissions_by_discharging_hospital(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Attribute each readmission to the hospital and diagnosis of the preceding stay.

    The KPI table attributes it to the readmitting hospital instead. This report also includes
    same-hospital and same-diagnosis readmission counts, and the total readmission cost.
    """
    timelines = open_dataset(spark, data_dir).timelines("diagnosis_desc")
    stays = timelines.outcomes(
        next_hospital=lead("hospital_id"),
        next_desc=lead("diagnosis_desc"),
        next_cost=lead("cost"),
    )
    return stays.groupBy("hospital_id", "diagnosis_desc").agg(
        count("*").alias("total_visits"),
        F.sum("readmitted").alias("followed_visits"),
        rate("sum(readmitted)", "count(*)").alias("readmission_rate"),
        expr(
            "count_if(readmitted = 1 AND next_hospital = hospital_id) AS same_hospital"
        ),
        expr(
            "count_if(readmitted = 1 AND next_desc = diagnosis_desc) AS same_diagnosis"
        ),
        money_or_zero(expr("sum(if(readmitted = 1, next_cost, NULL))")).alias(
            "readmission_cost"
        ),
    )


def _visits_with_previous_hospital(dataset: Dataset) -> DataFrame:
    """Return visits with their readmission flag and the previous visit's hospital."""
    flagged_visits = dataset.timelines().flagged(
        from_hospital_id=previous("hospital_id")
    )
    return flagged_visits.withColumnRenamed("hospital_id", "to_hospital_id")


def readmission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions, transfers and cost by discharging and admitting hospital.

    A transfer is an admission on or before the previous discharge date.
    """
    flows = (
        _visits_with_previous_hospital(open_dataset(spark, data_dir))
        .filter(f"{READMISSION_FLAG_COLUMN} = 1")
        .groupBy("from_hospital_id", "to_hospital_id")
        .agg(
            count("*").alias("readmissions"),
            count_if(col(GAP_DAYS_COLUMN) <= 0).alias("transfers"),
            count_distinct("patient_id").alias("patients"),
            F.sum("cost").alias("total_cost"),
        )
    )
    with_totals = with_group_totals(
        flows, ["from_hospital_id"], {"moves": F.sum("readmissions")}
    )
    return with_totals.selectExpr(*flows.columns, "readmissions / moves AS share")


def hospital_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Identify readmission hubs by running PageRank on patient flows between hospitals."""
    source_hospital = expr(
        f"if({READMISSION_FLAG_COLUMN} = 1 AND from_hospital_id <> to_hospital_id, from_hospital_id, NULL)"
    )
    # Visits other than cross-hospital readmissions get a null source, so every hospital has a row.
    edges = materialize(
        _visits_with_previous_hospital(open_dataset(spark, data_dir))
        .filter("to_hospital_id IS NOT NULL")
        .groupBy(source_hospital.alias("source"), col("to_hospital_id").alias("target"))
        .agg(count(source_hospital).alias("weight"))
    )
    hospitals = materialize(
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, got, sent)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("got").alias("inflow"), F.sum("sent").alias("outflow"))
    )
    scores = page_rank(
        hospitals.select("node"), edges.filter("source IS NOT NULL"), damping
    )
    return hospitals.join(scores, "node").withColumnRenamed("node", "hospital_id")


def hospital_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by hospital and patient city, with the hospital's share of city visits."""
    city_counts = (
        open_dataset(spark, data_dir)
        .timelines("patient_city", "hospital_city")
        .flagged()
        .groupBy("hospital_id", "patient_city")
        .agg(
            non_null_attribute("hospital_city"),
            count("*").alias("total_visits"),
            F.sum(READMISSION_FLAG_COLUMN).alias("total_readmissions"),
            count_distinct("patient_id").alias("patients"),
        )
    )
    with_totals = with_group_totals(
        city_counts, ["patient_city"], {"town_visits": F.sum("total_visits")}
    )
    return with_totals.selectExpr(
        "hospital_id",
        "patient_city",
        "patient_city = hospital_city AS is_local",
        "total_visits",
        "total_readmissions",
        "patients",
        "total_visits / town_visits AS city_share",
    )
