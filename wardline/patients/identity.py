"""Rule-based patient identity resolution, and the readmissions missed due to duplicate ids."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from wardline.core.timelines import READMISSION_FLAG_COLUMN, Timelines
from wardline.feeds import PATIENT, VISIT
from wardline.operators.graphs import connected_components
from wardline.operators.lookups import lookup_join, with_group_totals
from wardline.operators.reshaping import union_by_name
from wardline.operators.sizing import materialize, ensure_small_or_materialized
from wardline.sources.datasets import Dataset, open_dataset

TEXT_FIELDS = ("first_name", "last_name", "city")


def normalize_patients(dataset: Dataset) -> DataFrame:
    """Return registered patients with names, city and gender trimmed, lowercased, null if empty."""
    patients = dataset.dimension(PATIENT).filter("patient_id IS NOT NULL")
    normalized_cols = [
        f"nullif(lower(trim({name})), '') AS {name}"
        for name in (*TEXT_FIELDS, "gender")
    ]
    return patients.selectExpr("patient_id", "dob", *normalized_cols)


def build_rule_based_links(patients: DataFrame) -> DataFrame:
    """Return edges (a, b) between patients who share a birth date and two of the text fields.

    Patients with the same match key all match each other, so it is enough to link each to the
    smallest id among them: one edge per patient, not one per pair.
    """
    field_pairs = list(combinations(TEXT_FIELDS, 2))
    stack_args = ", ".join(
        f"{index}, {first}, {second}"
        for index, (first, second) in enumerate(field_pairs)
    )
    match_keys = patients.selectExpr(
        "patient_id",
        "dob",
        f"stack({len(field_pairs)}, {stack_args}) AS (choice, one, other)",
    ).dropna()
    with_min_id = with_group_totals(
        match_keys, ["dob", "choice", "one", "other"], {"smallest": F.min("patient_id")}
    )
    return with_min_id.selectExpr("patient_id AS a", "smallest AS b")


def resolve_person_ids(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return each patient with the smallest id and the size of its connected component."""
    components = with_group_totals(
        connected_components(links), ["component"], {"ids": count("*")}
    )
    return patients.join(components, expr("patient_id = node"), "left").selectExpr(
        "patient_id",
        "coalesce(component, patient_id) AS person_id",
        "coalesce(ids, 1) AS linked_ids",
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that belong to one person, following matches transitively.

    Two registrations match if they share a birth date and two of first name, last name and city.
    """
    patients = ensure_small_or_materialized(
        normalize_patients(open_dataset(spark, data_dir))
    )
    return resolve_person_ids(patients, build_rule_based_links(patients))


def linked_patient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readmissions each hospital misses because a person returned under another id.

    The flag can only change for visits with linked ids, so it is recomputed only for those.
    """
    dataset = open_dataset(spark, data_dir)
    flagged_by_id = materialize(
        dataset.timelines()
        .flagged()
        .selectExpr(*VISIT.columns, f"{READMISSION_FLAG_COLUMN} AS by_id")
    )
    components = connected_components(
        build_rule_based_links(normalize_patients(dataset))
    )
    person_visits = (
        lookup_join(
            flagged_by_id,
            components.toDF("patient_id", "person_id"),
            ["patient_id"],
            "inner",
        )
        .drop("patient_id")
        .withColumnRenamed("person_id", "patient_id")
    )
    flag_changes = (
        Timelines(person_visits)
        .flagged()
        .selectExpr("hospital_id", f"{READMISSION_FLAG_COLUMN} - by_id AS change")
    )
    hidden_readmissions = zeroifnull(F.sum("change"))
    return (
        union_by_name([flagged_by_id, flag_changes])
        .groupBy("hospital_id")
        .agg(
            count("by_id").alias("total_visits"),
            F.sum("by_id").alias("readmissions_by_id"),
            (F.sum("by_id") + hidden_readmissions).alias("readmissions_by_person"),
            hidden_readmissions.alias("hidden_readmissions"),
        )
    )
