"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.models import (
    bootstrap,
    forecast,
    hospital_effects,
    matching,
    nowcast,
    pricing,
    risk,
    segments,
)
from wardline.patients import history, identity, stays
from wardline.plans import gold, replays, silver
from wardline.quality import (
    artifacts,
    corrections,
    files,
    privacy,
    profiles,
    reconciliation,
    rows,
)
from wardline.reports import (
    capacity,
    clinical,
    costs,
    flows,
    kpi_reports,
    rates,
    trends,
)
from wardline.streaming import alerts, kpi_upkeep, late_patients, monitors

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    replays.full_refresh,
    replays.incremental_refresh,
    replays.refresh_restart,
    replays.bronze_diagnosis,
    replays.bronze_hospital,
    replays.bronze_patient,
    replays.bronze_visit,
    replays.bronze_visit_by_name,
    replays.bronze_inferred_load,
    replays.patient_erasure,
    replays.delivery_rollback,
    replays.visit_upsert,
    replays.fact_visit_late_dimensions,
    replays.fact_visit_repair,
    silver.dim_diagnosis,
    silver.dim_hospital,
    silver.dim_patient,
    silver.fact_visit,
    silver.dim_patient_latest,
    silver.fact_visit_masked,
    gold.visit_readmissions,
    gold.hospital_disease_kpi,
    kpi_reports.hospitals_by_readmission_rate,
    kpi_reports.readmissions_by_diagnosis,
    kpi_reports.readmissions_by_category,
    kpi_reports.worst_hospitals_for_category,
    kpi_reports.hospital_spend_by_category,
    kpi_reports.top_diagnoses_per_hospital,
    rates.hospital_scorecard,
    rates.kpi_rollup,
    rates.monthly_readmission_trend,
    rates.readmission_threshold_sweep,
    rates.readmissions_by_age_and_gender,
    rates.case_mix_adjusted_readmissions,
    trends.readmission_control_chart,
    trends.rate_change_attribution,
    flows.readmissions_by_discharging_hospital,
    flows.readmission_flows,
    flows.hospital_catchment,
    flows.hospital_flow_rank,
    costs.high_readmission_spend,
    costs.cost_outlier_visits,
    costs.approx_cost_percentiles,
    clinical.time_to_readmission,
    clinical.chart_review_sample,
    clinical.frequent_diagnosis_sets,
    clinical.readmission_diagnosis_pairs,
    capacity.length_of_stay_profile,
    capacity.daily_bed_occupancy,
    capacity.approx_distinct_patients,
    files.csv_schema_inference,
    files.csv_rescued_lines,
    files.csv_header_drift,
    rows.visit_quarantine,
    rows.orphan_keys,
    rows.orphan_key_repairs,
    rows.double_entered_visits,
    artifacts.readmission_artifacts,
    corrections.ignored_corrections,
    corrections.visit_change_log,
    corrections.delivery_lag,
    reconciliation.layer_reconciliation,
    reconciliation.kpi_restatement,
    profiles.raw_column_profile,
    privacy.reidentification_risk,
    privacy.k_anonymous_visits,
    profiles.approx_hot_keys,
    history.patient_history,
    history.visit_patient_as_of,
    stays.overlapping_stays,
    stays.care_episodes,
    stays.prior_utilization,
    stays.patient_cost_ranking,
    identity.patient_identity_clusters,
    identity.linked_patient_readmissions,
    monitors.stream_resend_filter,
    monitors.stream_open_stays,
    monitors.stream_feed_quality,
    alerts.stream_readmission_alerts,
    kpi_upkeep.stream_kpi_upkeep,
    late_patients.stream_late_patient_match,
    bootstrap.readmission_rate_bootstrap,
    risk.readmission_risk_model,
    risk.risk_model_calibration,
    risk.readmission_risk_factors,
    pricing.visit_cost_model,
    segments.patient_segments,
    forecast.weekly_admission_forecast,
    nowcast.admission_nowcast,
    hospital_effects.risk_standardized_rates,
    matching.probabilistic_patient_matching,
    matching.probable_patient_clusters,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
