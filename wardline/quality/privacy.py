"""Patient re-identification risk and a k-anonymous release of the visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, expr, trunc, year

from wardline.core.timelines import READMISSION_FLAG_COLUMN
from wardline.feeds import NAME_DIGEST, PATIENT
from wardline.operators.lookups import lookup_join
from wardline.operators.sizing import materialize
from wardline.patients.identity import patient_identity_clusters
from wardline.sources.datasets import open_dataset

QUASI_IDENTIFIERS = ("gender", "birth_year", "patient_city")

# Patient attributes released at each generalization level, from most to least detailed.
DETAIL_LEVELS = {
    "full": ("gender", "birth_decade", "birth_year", "patient_city"),
    "decade": ("gender", "birth_decade", "patient_city"),
    "no_city": ("gender", "birth_decade"),
}


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size distribution of patient groups sharing a name digest or quasi-identifiers.

    Patients in groups of size 1 are uniquely identifiable from those attributes alone.
    """
    patients = (
        open_dataset(spark, data_dir)
        .dimension(PATIENT)
        .filter("patient_id IS NOT NULL")
    )
    identifiers = patients.selectExpr(f"""
        stack(
            3,
            'name_digest', {NAME_DIGEST}, int(NULL), string(NULL),
            'gender_dob_city', gender, unix_date(dob), city,
            'gender_birth_year_city', gender, year(dob), city
        ) AS (attributes, who, born, town)
        """)
    group_sizes = identifiers.groupBy(*identifiers.columns).agg(
        count("*").alias("group_size")
    )
    return group_sizes.groupBy("attributes", "group_size").agg(
        count("*").alias("group_count"), F.sum("group_size").alias("patients")
    )


def k_anonymous_visits(
    spark: SparkSession, data_dir: str, min_patients: int = 5
) -> DataFrame:
    """Publish k-anonymous visits (k = `min_patients`) without patient or visit ids.

    Gender, birth year and city are generalized until at least k patients share them. Ids linked
    by `patient_identity_clusters` count as one patient. Each visit keeps the most detail its
    group allows: all attributes, birth decade instead of year, city suppressed as well, or all
    suppressed. No visits are dropped. Visit attributes are not generalized, so someone who knows
    them can still re-identify the row.
    """
    dataset = open_dataset(spark, data_dir)
    flagged_visits = dataset.timelines(
        "gender", "dob", "patient_city", "diagnosis_desc"
    ).flagged()
    derived_columns = {
        "birth_year": year("dob"),
        "admission_month": trunc("admission_date", "month"),
        "stay_days": datediff("discharge_date", "admission_date"),
    }
    visit_columns = [
        "hospital_id",
        "diagnosis_desc",
        "admission_month",
        "stay_days",
        "cost",
        READMISSION_FLAG_COLUMN,
    ]
    visits = materialize(
        flagged_visits.withColumns(derived_columns).select(
            "patient_id", *QUASI_IDENTIFIERS, *visit_columns
        )
    )
    members = (
        visits.select("patient_id", *QUASI_IDENTIFIERS)
        .distinct()
        .join(patient_identity_clusters(spark, data_dir), "patient_id", "left")
        .selectExpr(*QUASI_IDENTIFIERS, "coalesce(person_id, patient_id) AS person_id")
    )
    visits_with_level = lookup_join(
        visits,
        _assign_detail_levels(members, min_patients),
        QUASI_IDENTIFIERS,
        null_is_key=True,
    )
    anonymized_visits = visits_with_level.selectExpr(
        *visit_columns,
        "coalesce(detail, 'none') AS detail",
        *[
            _mask_attribute_sql(name)
            for name in ("gender", "birth_decade", "birth_year", "patient_city")
        ],
    )
    return dataset.warehouse.publish("gold.k_anonymous_visits", anonymized_visits)


def _assign_detail_levels(members: DataFrame, min_patients: int) -> DataFrame:
    """Assign each quasi-identifier group the first `detail` level that reaches `min_patients`.

    Each level counts only the members not already assigned to a more detailed level.
    """
    decade_sql = "birth_year - birth_year % 10 AS birth_decade"
    members = members.selectExpr("*", decade_sql, "string(NULL) AS detail")
    for level, attributes in DETAIL_LEVELS.items():
        members = materialize(members)
        unassigned_groups = members.filter("detail IS NULL").groupBy(*attributes)
        group_sizes = unassigned_groups.agg(count_distinct("person_id").alias("people"))
        assigned_level = expr(
            f"coalesce(detail, if(people >= {min_patients}, '{level}', NULL))"
        )
        members_with_size = lookup_join(
            members, group_sizes, attributes, null_is_key=True
        )
        members = members_with_size.withColumn("detail", assigned_level).drop("people")
    return members.drop("person_id").distinct()


def _mask_attribute_sql(attribute: str) -> str:
    levels = [
        f"'{level}'"
        for level, attributes in DETAIL_LEVELS.items()
        if attribute in attributes
    ]
    return f"if(detail IN ({', '.join(levels)}), {attribute}, NULL) AS {attribute}"
