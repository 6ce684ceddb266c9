"""Reconciliation of the bronze, silver and gold layers, and restatement of published KPIs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from wardline.core.conform import get_latest_visits, build_dimension
from wardline.core.kpi import AGGREGATE_GRAIN, aggregate_visits
from wardline.core.timelines import Timelines
from wardline.feeds import DEFAULT_CUTOFF, DIAGNOSIS, VISIT
from wardline.functions.measures import money_or_zero, money_sum
from wardline.functions.values import cast_exprs
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import union_by_name
from wardline.plans.gold import published_kpi
from wardline.sources.datasets import Dataset, open_dataset

_LEDGER_COLUMNS = (
    "bronze_rows",
    "bronze_cost",
    "superseded_rows",
    "superseded_cost",
    "silver_rows",
    "silver_cost",
    "gold_rows",
    "gold_visits",
    "gold_cost",
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hospital's visit count and cost from bronze through silver to gold.

    Superseded rows are derived from bronze alone, so bronze equals silver plus superseded, and
    gold equals silver, exactly when no rows are dropped, duplicated or still waiting to load.
    """
    dataset = open_dataset(spark, data_dir)
    raw_visits = dataset.raw(VISIT)

    def aggregate_by_hospital(visits: DataFrame) -> DataFrame:
        return visits.groupBy("hospital_id").agg(
            expr("count(*) n"), expr("sum(cost) cost")
        )

    layer_totals = [
        aggregate_by_hospital(raw_visits.withColumns(cast_exprs(VISIT))).selectExpr(
            "hospital_id",
            "n AS bronze_rows",
            "cost AS bronze_cost",
            "n AS superseded_rows",
            "cost AS superseded_cost",
        ),
        aggregate_by_hospital(get_latest_visits(raw_visits)).selectExpr(
            "hospital_id", "-n AS superseded_rows", "-cost AS superseded_cost"
        ),
        aggregate_by_hospital(dataset.visits()).toDF(
            "hospital_id", "silver_rows", "silver_cost"
        ),
        published_kpi(dataset).selectExpr(
            "hospital_id",
            "1 AS gold_rows",
            "total_visits AS gold_visits",
            "total_cost AS gold_cost",
        ),
    ]
    sum_exprs = [
        (money_or_zero if name.endswith("_cost") else zeroifnull)(F.sum(name)).alias(
            name
        )
        for name in _LEDGER_COLUMNS
    ]
    return union_by_name(layer_totals).groupBy("hospital_id").agg(*sum_exprs)


def kpi_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Report how late-arriving data changed the KPIs published at `cutoff`.

    Both snapshots cover visits admitted before the cutoff date. The old one uses only data that
    landed before `cutoff`; the new one uses all data. Only groups that differ are returned.
    """
    dataset = open_dataset(spark, data_dir)
    admission_filter = col("admission_date") < cutoff.astimezone(timezone.utc).date()
    landing_filters = {"old": col("landed_at") < cutoff, "new": lit(True)}
    measure_aggs = {"visits": F.sum, "readmissions": F.sum, "cost": money_sum}
    snapshots = union_by_name(
        _totals_as_of(dataset, landing_filter, admission_filter).withColumnsRenamed(
            {measure: f"{prefix}_{measure}" for measure in measure_aggs}
        )
        for prefix, landing_filter in landing_filters.items()
    )
    column_aggs = {
        f"{prefix}_{measure}": agg_fn
        for measure, agg_fn in measure_aggs.items()
        for prefix in landing_filters
    }
    return (
        snapshots.groupBy("hospital_id", "diagnosis_desc")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in column_aggs.items()])
        .filter(
            " OR ".join(
                f"old_{measure} IS DISTINCT FROM new_{measure}"
                for measure in measure_aggs
            )
        )
        .fillna(0, subset=[name for name in column_aggs if not name.endswith("_cost")])
        .selectExpr(
            "hospital_id",
            "diagnosis_desc",
            "CASE 0 WHEN old_visits THEN 'added' WHEN new_visits THEN 'removed' ELSE 'changed' END"
            " AS change",
            *column_aggs,
        )
    )


def _totals_as_of(
    dataset: Dataset, landing_filter: Column, admission_filter: Column
) -> DataFrame:
    raw_visits = dataset.raw(VISIT).filter(landing_filter)
    timelines = Timelines(
        get_latest_visits(raw_visits).selectExpr(*VISIT.columns), spread_like=raw_visits
    )
    diagnoses = build_dimension(
        dataset.raw(DIAGNOSIS).filter(landing_filter), DIAGNOSIS
    )
    aggregates = aggregate_visits(
        timelines.flagged().filter(admission_filter), *AGGREGATE_GRAIN
    )
    return lookup_join(
        aggregates, diagnoses.selectExpr(*DIAGNOSIS.columns), [DIAGNOSIS.key]
    )
