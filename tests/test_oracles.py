"""Each job equals its SQL statement of the same result, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from clinspark.plans import admissions, diagnoses, extracts, icu, ingest, outcomes, readmission, vitals, warehouse
from tests.oracle import assert_same_rows

CASES = [
    (admissions, "admission_types", "ADMISSION_TYPES_SQL"),
    (admissions, "admissions_of_type", "ADMISSIONS_OF_TYPE_SQL"),
    (admissions, "admission_length_of_stay", "ADMISSION_LENGTH_OF_STAY_SQL"),
    (admissions, "median_los", "MEDIAN_LOS_SQL"),
    (admissions, "los_quantiles_by_admission_type", "LOS_QUANTILES_BY_ADMISSION_TYPE_SQL"),
    (admissions, "mortality_by_admission_type", "MORTALITY_BY_ADMISSION_TYPE_SQL"),
    (admissions, "patient_admission_summary", "PATIENT_ADMISSION_SUMMARY_SQL"),
    (admissions, "age_at_admission", "AGE_AT_ADMISSION_SQL"),
    (admissions, "age_band_distribution", "AGE_BAND_DISTRIBUTION_SQL"),
    (admissions, "mortality_by_age_band", "MORTALITY_BY_AGE_BAND_SQL"),
    (admissions, "age_at_death_by_gender", "AGE_AT_DEATH_BY_GENDER_SQL"),
    (diagnoses, "los_by_diagnosis", "LOS_BY_DIAGNOSIS_SQL"),
    (diagnoses, "top_diagnoses_by_los", "TOP_DIAGNOSES_BY_LOS_SQL"),
    (diagnoses, "diagnosis_code_frequency", "DIAGNOSIS_CODE_FREQUENCY_SQL"),
    (diagnoses, "diagnosis_pairs", "DIAGNOSIS_PAIRS_SQL"),
    (diagnoses, "orphan_diagnoses", "ORPHAN_DIAGNOSES_SQL"),
    (icu, "icu_readmissions", "ICU_READMISSIONS_SQL"),
    (icu, "icu_stays_per_admission", "ICU_STAYS_PER_ADMISSION_SQL"),
    (icu, "icu_los_by_careunit", "ICU_LOS_BY_CAREUNIT_SQL"),
    (icu, "careunit_changes", "CAREUNIT_CHANGES_SQL"),
    (icu, "careunit_transfer_flow", "CAREUNIT_TRANSFER_FLOW_SQL"),
    (icu, "icu_first_day_features", "ICU_FIRST_DAY_FEATURES_SQL"),
    (vitals, "vital_alerts", "VITAL_ALERTS_SQL"),
    (vitals, "alert_points", "ALERT_POINTS_SQL"),
    (vitals, "vital_alert_counts_by_patient", "VITAL_ALERT_COUNTS_BY_PATIENT_SQL"),
    (vitals, "alert_rate_by_careunit", "ALERT_RATE_BY_CAREUNIT_SQL"),
    (vitals, "stay_vital_summary", "STAY_VITAL_SUMMARY_SQL"),
    (vitals, "readings_per_item", "READINGS_PER_ITEM_SQL"),
    (vitals, "alert_episodes", "ALERT_EPISODES_SQL"),
    (vitals, "late_chart_rows", "LATE_CHART_ROWS_SQL"),
    (vitals, "icu_hourly_vitals", "ICU_HOURLY_VITALS_SQL"),
    (vitals, "record_consistency_checks", "RECORD_CONSISTENCY_CHECKS_SQL"),
    (vitals, "chartevents_flag_check", "CHARTEVENTS_FLAG_CHECK_SQL"),
    (readmission, "readmission_labels", "READMISSION_LABELS_SQL"),
    (readmission, "readmission_rate_by_admission_type", "READMISSION_RATE_BY_ADMISSION_TYPE_SQL"),
    (readmission, "readmission_rate_by_diagnosis", "READMISSION_RATE_BY_DIAGNOSIS_SQL"),
    (readmission, "readmission_dataset", "READMISSION_DATASET_SQL"),
    (readmission, "category_indexes", "CATEGORY_INDEXES_SQL"),
    (admissions, "mortality_by_cohort", "MORTALITY_BY_COHORT_SQL"),
    (vitals, "time_parse_failures", None),
    (extracts, "parse_patient_lines", "PARSE_PATIENT_LINES_SQL"),
    (extracts, "average_age_at_death_job", "AVERAGE_AGE_AT_DEATH_JOB_SQL"),
    (extracts, "avg_age_by_year", "AVG_AGE_BY_YEAR_SQL"),
    (extracts, "word_count_job", "WORD_COUNT_JOB_SQL"),
    (extracts, "top_words", "TOP_WORDS_SQL"),
    (ingest, "csv_folder_ingest", "CSV_FOLDER_INGEST_SQL"),
    (warehouse, "admissions_typed_table", None),
    (warehouse, "patients_typed_table", None),
    (warehouse, "admissions_upsert", None),
    (warehouse, "chartevents_dedup", None),
    (warehouse, "bucketed_warehouse_copies", None),
    (warehouse, "los_by_diagnosis_report", None),
    (warehouse, "mortality_by_cohort_bucketed", None),
    (readmission, "readmission_rate_by_age_band", "READMISSION_RATE_BY_AGE_BAND_SQL"),
    (ingest, "service_transfers", "SERVICE_TRANSFERS_SQL"),
    (icu, "careunit_occupancy_hourly", "CAREUNIT_OCCUPANCY_HOURLY_SQL"),
    (outcomes, "charlson_comorbidity", "CHARLSON_COMORBIDITY_SQL"),
    (outcomes, "careunit_adjusted_mortality", "CAREUNIT_ADJUSTED_MORTALITY_SQL"),
    (outcomes, "readmission_free_curve", "READMISSION_FREE_CURVE_SQL"),
]

# Jobs whose statement lives with another job of the same result.
SHARED_SQL = {
    "time_parse_failures": (admissions, "TIME_PARSE_FAILURES_SQL"),
    "admissions_typed_table": (admissions, "ADMISSIONS_TYPED_TABLE_SQL"),
    "patients_typed_table": (admissions, "PATIENTS_TYPED_TABLE_SQL"),
    "admissions_upsert": (admissions, "ADMISSIONS_UPSERT_SQL"),
    "chartevents_dedup": (admissions, "CHARTEVENTS_DEDUP_SQL"),
    "bucketed_warehouse_copies": (admissions, "BUCKETED_WAREHOUSE_COPIES_SQL"),
    "los_by_diagnosis_report": (diagnoses, "LOS_BY_DIAGNOSIS_SQL"),
    "mortality_by_cohort_bucketed": (admissions, "MORTALITY_BY_COHORT_SQL"),
}


def _sql(module, name, const):
    if const is None:
        module, const = SHARED_SQL[name]
    return getattr(module, const)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name, sql):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, sf001, _sql(module, name, sql))


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, module, name, sql):
    df = getattr(module, name)(spark, odd)
    assert_same_rows(df, odd, _sql(module, name, sql))
