"""False-positive readmissions caused by data artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardline.core.timelines import (
    READMISSION_FLAG_COLUMN,
    GAP_DAYS_COLUMN,
    MAX_YEARLY_VISITS,
    find_placeholder_ids,
)
from wardline.functions.measures import rate
from wardline.operators.lookups import lookup_join
from wardline.operators.scans import previous
from wardline.sources.datasets import open_dataset

CAUSES = (
    "unidentified",
    "double_entries",
    "unclosed_stays",
    "transfers",
    "overlaps",
    "returns",
)


def readmission_artifacts(
    spark: SparkSession,
    data_dir: str,
    max_yearly_visits: int = MAX_YEARLY_VISITS,
    max_stay_days: int = 365,
) -> DataFrame:
    """Classify each hospital's flagged visits as true readmissions or data artifacts.

    A flagged visit is counted under the first matching cause:

    - `unidentified`: its patient id is null, or a placeholder with over `max_yearly_visits` a year;
    - `double_entries`: it duplicates the previous stay;
    - `unclosed_stays`: it falls within a stay of over `max_stay_days`, whose end is a placeholder;
    - `transfers`: it begins in another hospital on or before the previous discharge date;
    - `overlaps`: it begins before the previous discharge, and not in another hospital;
    - `returns`: all others. `return_rate` is their share of the identified patients' visits.
    """
    stay_sql = "struct(hospital_id, admission_date, discharge_date, diagnosis_code)"
    prev_stay_days_sql = "datediff(earlier.discharge_date, earlier.admission_date)"
    cause_sql = f"""
        CASE
            WHEN {READMISSION_FLAG_COLUMN} = 0 THEN NULL
            WHEN earlier = {stay_sql} THEN 'double_entries'
            WHEN {GAP_DAYS_COLUMN} < 0 AND {prev_stay_days_sql} > {max_stay_days} THEN 'unclosed_stays'
            WHEN {GAP_DAYS_COLUMN} <= 0 AND earlier.hospital_id <> hospital_id THEN 'transfers'
            WHEN {GAP_DAYS_COLUMN} < 0 THEN 'overlaps'
            ELSE 'returns'
        END AS cause
    """
    timelines = open_dataset(spark, data_dir).timelines()
    flagged = timelines.flagged(earlier=previous(expr(stay_sql)))
    counts = flagged.groupBy("patient_id", "hospital_id", expr(cause_sql)).count()
    placeholder_ids = find_placeholder_ids(
        timelines.visits, max_yearly_visits
    ).withColumn("shared", lit(True))
    classified = (
        lookup_join(counts, placeholder_ids, ["patient_id"])
        .withColumn("identified", expr("patient_id IS NOT NULL AND shared IS NULL"))
        .withColumn(
            "cause", expr("if(identified OR cause IS NULL, cause, 'unidentified')")
        )
    )

    def count_visits_sql(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    return classified.groupBy("hospital_id").agg(
        F.sum("count").alias("total_visits"),
        expr(count_visits_sql("cause IS NOT NULL")).alias("total_readmissions"),
        *[expr(count_visits_sql(f"cause = '{name}'")).alias(name) for name in CAUSES],
        rate(count_visits_sql("cause IS NOT NULL"), "sum(count)").alias(
            "readmission_rate"
        ),
        rate(
            count_visits_sql("cause = 'returns'"), count_visits_sql("identified")
        ).alias("return_rate"),
    )
