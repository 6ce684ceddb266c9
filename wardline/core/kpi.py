"""The five readmission KPI measures.

They are derived from four additive partial aggregates that roll up to any grain. Reports aggregate
visits by their compact ids first and then join names to the small result, which keeps descriptive
text out of visit-level shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wardline.core.timelines import (
    READMISSION_FLAG_COLUMN,
    TIMELINE_ORDER,
    Timelines,
    days_since_discharge,
    readmission_flag,
)
from wardline.feeds import MONEY_TOTAL_TYPE, VISIT
from wardline.functions.measures import money_sum, rate
from wardline.operators import sizing
from wardline.operators.lookups import join_on, lookup_join
from wardline.operators.scans import previous, scan

KPI_GRAIN = ("hospital_id", "hospital_name", "diagnosis_desc")
NAME_COLUMNS = ("hospital_name", "diagnosis_desc")
AGGREGATE_GRAIN = ("hospital_id", "diagnosis_code")
AGGREGATE_TYPES = {
    "visits": "bigint",
    "readmissions": "bigint",
    "priced_visits": "bigint",
    "cost": MONEY_TOTAL_TYPE,
}


def aggregate_visits(flagged_visits: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count visits, readmissions and priced visits, and sum the cost, for each group."""
    return flagged_visits.groupBy(*group_cols).agg(
        expr("count(*) AS visits"),
        expr(f"sum({READMISSION_FLAG_COLUMN}) AS readmissions"),
        expr("count(cost) AS priced_visits"),
        expr("sum(cost) AS cost"),
    )


def kpi_measures() -> list[Column]:
    """Return expressions that roll up partial aggregates into the five KPI measures."""
    return [
        expr("sum(visits) AS total_visits"),
        expr("sum(readmissions) AS total_readmissions"),
        rate("sum(readmissions)", "sum(visits)").alias("readmission_rate"),
        money_sum("cost").alias("total_cost"),
        expr("try_divide(double(sum(cost)), sum(priced_visits)) AS avg_cost"),
    ]


def build_kpi_from_aggregates(
    aggregates: DataFrame, hospitals: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Build the KPI table from aggregates by hospital id and diagnosis code, and both dimensions.

    Codes with the same description are merged. Unmatched codes go in each hospital's null group.
    """
    enriched = lookup_join(
        aggregates, hospitals.select("hospital_id", "hospital_name"), ["hospital_id"]
    )
    descriptions = diagnoses.select("diagnosis_code", "diagnosis_desc")
    return (
        lookup_join(enriched, descriptions, ["diagnosis_code"])
        .groupBy(*KPI_GRAIN)
        .agg(*kpi_measures())
    )


def build_kpi_from_fact(
    fact: DataFrame, spread_like: DataFrame | None = None
) -> DataFrame:
    """Build the KPI table using the hospital and diagnosis names stored on each visit at load time.

    Otherwise identical visits sort in load order: they can differ only in a name that was still
    null at the earlier load, and nulls sort first. `fact` must have no duplicate visit ids. See
    `scan` for `spread_like`.
    """
    aggregates = _compute_kpi_aggregates(
        fact.selectExpr(*VISIT.columns, *NAME_COLUMNS), spread_like
    )
    return aggregates.groupBy(*KPI_GRAIN).agg(*kpi_measures())


def _compute_kpi_aggregates(
    visits: DataFrame, spread_like: DataFrame | None
) -> DataFrame:
    """Compute partial aggregates at the KPI grain.

    Only readmissions need sorted timelines, so for large inputs the other aggregates are computed
    directly from the table scan.
    """
    if not sizing.is_small(visits):
        totals = aggregate_visits(
            visits.withColumn(READMISSION_FLAG_COLUMN, lit(0)), *KPI_GRAIN
        ).drop("readmissions")
        groups = sizing.materialize(
            totals.withColumn("group_no", monotonically_increasing_id())
        )
        if sizing.input_bytes(groups) <= sizing.limit(groups, sizing.BROADCAST_BYTES):
            group_lookup = broadcast(groups.select(*KPI_GRAIN, "group_no"))
            keyed_visits = join_on(
                visits, group_lookup, KPI_GRAIN, "inner", null_is_key=True
            )
            return groups.join(
                _count_readmissions_by_group(keyed_visits, spread_like), "group_no"
            )
    return aggregate_visits(
        Timelines(visits, spread_like, ties=NAME_COLUMNS).flagged(), *KPI_GRAIN
    )


def _count_readmissions_by_group(
    visits: DataFrame, spread_like: DataFrame | None
) -> DataFrame:
    """Count readmissions per `group_no`.

    Only visits with a null id can tie in the sort, so only those rows include tiebreaker values.
    """
    sort_cols = ["admission_date", VISIT.key, "discharge_date"]
    tiebreaker_cols = [
        name for name in (*TIMELINE_ORDER, *NAME_COLUMNS) if name not in sort_cols
    ]
    tiebreaker = when(isnull(VISIT.key), struct(*tiebreaker_cols)).alias("ties")
    projected = visits.select("patient_id", *sort_cols, tiebreaker, "group_no")
    scans = {"previous_discharge": previous("discharge_date")}
    ordered = scan(projected, ["patient_id"], [*sort_cols, "ties"], scans, spread_like)
    readmissions = F.sum(readmission_flag(days_since_discharge()))
    return ordered.groupBy("group_no").agg(readmissions.alias("readmissions"))
