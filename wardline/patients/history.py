"""Patient record history, which the dimension lacks because it keeps only the first record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from wardline.feeds import PATIENT, VISIT
from wardline.functions.dates import utc_day
from wardline.operators.arrivals import ARRIVAL_ORDER
from wardline.operators.reshaping import union_by_name
from wardline.operators.scans import count_before, lead, max_before, previous, scan
from wardline.sources.datasets import open_dataset


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each patient record with its validity period (SCD Type 2).

    Resending an unchanged record does not create a version, but reverting to earlier values does.
    """
    dataset = open_dataset(spark, data_dir)
    raw_patients = dataset.raw(PATIENT).filter("patient_id IS NOT NULL")
    record = struct(*PATIENT.attributes)
    with_previous = scan(
        raw_patients, [PATIENT.key], ARRIVAL_ORDER, {"before": previous(record)}
    )
    versions = scan(
        with_previous.filter(~record.eqNullSafe(col("before"))).drop("before"),
        [PATIENT.key],
        ARRIVAL_ORDER,
        {"earlier_versions": count_before(), "valid_to": lead("landed_at")},
        spread_like=raw_patients,
    )
    history = versions.selectExpr(
        PATIENT.key,
        "int(earlier_versions + 1) AS version_no",
        *PATIENT.attributes,
        "landed_at AS valid_from",
        "valid_to",
    )
    return dataset.warehouse.publish("silver.patient_history", history)


def visit_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the patient's city on record as of the admission date.

    This as-of join unions records and visits into one timeline per patient, where each visit takes
    the latest preceding record. That avoids joining every visit of a patient to every record.
    """
    dataset = open_dataset(spark, data_dir)
    records = (
        dataset.raw(PATIENT)
        .filter("patient_id IS NOT NULL")
        .select(
            "patient_id",
            utc_day("landed_at").alias("day"),
            lit(False).alias("is_visit"),
            struct(*ARRIVAL_ORDER, "city").alias("record"),
        )
    )
    visits = dataset.visits("patient_city").selectExpr(
        "visit_id",
        "patient_id",
        "patient_city",
        "admission_date AS day",
        "true AS is_visit",
    )
    timeline = scan(
        union_by_name([visits, records]),
        [PATIENT.key],
        ["day", "is_visit"],
        {"known": max_before("record")},
        spread_like=union_by_name(
            dataset.raw(feed).select(PATIENT.key) for feed in (VISIT, PATIENT)
        ),
    )
    return timeline.filter("is_visit").selectExpr(
        "visit_id",
        "patient_id",
        "day AS admission_date",
        "known.landed_at AS record_landed_at",
        "known.city AS city_at_admission",
        "patient_city",
        "known IS NOT NULL AND known.city IS DISTINCT FROM patient_city AS moved",
    )
