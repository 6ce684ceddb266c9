"""Clinical reports: time to readmission, diagnosis co-occurrence and chart review samples."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    product,
    sha2,
    sort_array,
)

from wardline.core.timelines import READMISSION_FLAG_COLUMN, GAP_DAYS_COLUMN
from wardline.operators.lookups import lookup_join, with_group_totals
from wardline.operators.ranks import top_n_per_group
from wardline.operators.scans import lead, previous
from wardline.operators.sizing import materialize, shuffle_partitions
from wardline.sources.datasets import open_dataset


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to readmission for each diagnosis category.

    `survival` is the probability of not being readmitted by a given day after discharge.
    Observation ends on the latest admission date, where stays with no later visit are censored.
    """
    dataset = open_dataset(spark, data_dir)
    stays = dataset.timelines("diagnosis_desc").along(back=lead("admission_date"))
    is_case = (
        isnotnull("patient_id")
        & datediff("discharge_date", "admission_date").isNotNull()
    )
    # A stay discharged by the patient's next admission needs no censoring check, so the visits can
    # be pre-aggregated to a few counts per diagnosis and day before the observation end is known.
    stay_counts = materialize(
        stays.groupBy(
            "diagnosis_desc",
            is_case.alias("is_case"),
            expr("if(back >= discharge_date, NULL, discharge_date) AS ended"),
            expr(
                "if(back < discharge_date, 0, datediff(back, discharge_date)) AS days_out"
            ),
        ).agg(
            count("*").alias("stays"), F.max("admission_date").alias("last_admission")
        )
    )
    cases = (
        stay_counts.withColumn(
            "observed_until", stay_counts.agg(F.max("last_admission")).scalar()
        )
        .filter("is_case AND (ended IS NULL OR ended <= observed_until)")
        .withColumn("days", expr("coalesce(days_out, datediff(observed_until, ended))"))
    )
    durations = (
        dataset.attach_category(cases)
        .groupBy("diagnosis_category", "days")
        .agg(
            expr("sum(stays) AS cases"),
            expr("sum(nvl2(days_out, stays, 0)) AS returned"),
        )
    )
    category_window = Window.partitionBy("diagnosis_category")
    return (
        durations.withColumn(
            "at_risk", F.sum("cases").over(category_window.orderBy(desc("days")))
        )
        .filter("returned > 0")
        .select(
            "diagnosis_category",
            col("days").alias("days_after_discharge"),
            "at_risk",
            "returned",
            product(expr("1 - returned / at_risk"))
            .over(category_window.orderBy("days"))
            .alias("survival"),
        )
    )


def readmission_diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmissions for each pair of previous diagnosis and readmission diagnosis.

    `share` is the pair's fraction of all readmissions following the previous diagnosis. `lift`
    divides it by the readmission diagnosis's fraction of all readmissions, so values far above 1
    suggest a relapse or complication. Placeholder patient ids are excluded because their visits
    belong to different people.
    """
    pairs = (
        open_dataset(spark, data_dir)
        .timelines("diagnosis_desc")
        .of_people()
        .flagged(earlier_desc=previous("diagnosis_desc"))
        .filter(f"{READMISSION_FLAG_COLUMN} = 1")
        .groupBy("earlier_desc", "diagnosis_desc")
        .agg(count("*").alias("readmissions"))
    )
    pairs_with_totals = pairs
    for scope, group_keys in {
        "leaving": ["earlier_desc"],
        "coming": ["diagnosis_desc"],
        "all": [],
    }.items():
        pairs_with_totals = with_group_totals(
            pairs_with_totals, group_keys, {f"{scope}_total": F.sum("readmissions")}
        )
    share_sql = "readmissions / leaving_total"
    return pairs_with_totals.selectExpr(
        *pairs.columns,
        f"{share_sql} AS share",
        f"{share_sql} / (coming_total / all_total) AS lift",
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, min_patients: int = 5, min_per_thousand: int = 1
) -> DataFrame:
    """Find frequent itemsets of diagnosis codes and count the readmitted patients in each.

    An itemset is returned if it occurs in at least `min_patients` patients and in at least
    `min_per_thousand` of every thousand patients with a diagnosis code.
    """
    timelines = open_dataset(spark, data_dir).timelines().identified()
    diagnoses = materialize(
        timelines.flagged()
        .groupBy("patient_id", col("diagnosis_code").alias("code"))
        .agg(F.max(READMISSION_FLAG_COLUMN).alias("readmitted"))
    )
    coded_diagnoses = diagnoses.filter("code IS NOT NULL")
    patient_count = coded_diagnoses.select("patient_id").distinct().count()
    min_count = max(min_patients, -(-patient_count * min_per_thousand // 1000))

    # Frequent itemsets contain only frequent codes, which bounds a placeholder id's basket size.
    frequent_codes = (
        coded_diagnoses.groupBy("code").count().filter(f"count >= {min_count}")
    )
    rarest_first = sort_array(
        collect_list(expr("if(count > 0, struct(count, code), NULL)"))
    )
    baskets = materialize(
        lookup_join(diagnoses, frequent_codes, ["code"])
        .groupBy("patient_id")
        .agg(
            rarest_first["code"].alias("codes"), F.max("readmitted").alias("readmitted")
        )
        .filter("size(codes) >= 2")
        .drop("patient_id")
    )
    itemsets = _find_frequent_itemsets(baskets, min_count)
    readmitted_counts = _count_itemset_support(
        itemsets, baskets.filter("readmitted = 1")
    )
    return itemsets.join(readmitted_counts, "diagnosis_codes", "left").selectExpr(
        "diagnosis_codes",
        "size(diagnosis_codes) AS set_size",
        "patients",
        f"try_divide(patients, {patient_count}) AS support",
        "coalesce(holders, 0) AS readmitted_patients",
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets of two or more codes found in at least `min_count` baskets.

    The `code` column holds each itemset's rarest code.
    """
    num_partitions = shuffle_partitions(baskets)
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    model = FPGrowth(
        itemsCol="codes", minSupport=min_support, numPartitions=num_partitions
    ).fit(baskets)
    return materialize(
        model.freqItemsets.filter(
            f"size(items) >= 2 AND freq >= {min_count}"
        ).selectExpr(
            "sort_array(items) AS diagnosis_codes",
            "items[0] AS code",
            "freq AS patients",
        )
    )


def _count_itemset_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count baskets containing each itemset, joining on its rarest code to limit candidates."""
    baskets_by_code = (
        baskets.groupBy("codes").count().withColumn("code", explode("codes"))
    )
    return (
        lookup_join(
            baskets_by_code,
            itemsets.select("code", "diagnosis_codes"),
            ["code"],
            "inner",
        )
        .filter("forall(diagnosis_codes, wanted -> array_contains(codes, wanted))")
        .groupBy("diagnosis_codes")
        .agg(F.sum("count").alias("holders"))
    )


def chart_review_sample(
    spark: SparkSession, data_dir: str, charts: int = 20, label: str = "review"
) -> DataFrame:
    """Draw a deterministic sample of readmissions per hospital for manual chart review.

    Visits are ranked by a hash of `label` and the visit id, so `label` acts as the seed.
    `weight` is the number of readmissions that each sampled chart represents.
    """
    output_columns = ["visit_id", "patient_id", "admission_date", GAP_DAYS_COLUMN]
    candidates = materialize(
        open_dataset(spark, data_dir)
        .timelines()
        .flagged()
        .filter(
            f"{READMISSION_FLAG_COLUMN} = 1 AND visit_id IS NOT NULL AND hospital_id IS NOT NULL"
        )
        .select("hospital_id", *output_columns)
    )
    sample_hash = sha2(concat(lit(f"{label}|"), "visit_id"), 256)
    return (
        top_n_per_group(candidates, ["hospital_id"], [sample_hash], charts, "draw_no")
        .join(candidates.groupBy("hospital_id").count(), "hospital_id")
        .selectExpr(
            "hospital_id",
            "draw_no",
            *output_columns,
            f"count / least(count, {charts}) AS weight",
        )
    )
