"""Plan checks: row work stays in JVM expressions and scans read only the needed columns."""

from __future__ import annotations

import re

import pytest

from clinspark.plans import admissions, diagnoses, extracts, icu, ingest, readmission, trends, vitals

BATCH_JOBS = [
    (admissions, "admission_length_of_stay"), (admissions, "median_los"), (admissions, "patient_admission_summary"),
    (admissions, "mortality_by_age_band"), (admissions, "age_at_death_by_gender"), (admissions, "mortality_by_cohort"),
    (diagnoses, "los_by_diagnosis"), (diagnoses, "diagnosis_code_frequency"), (diagnoses, "approx_patients_per_code"),
    (diagnoses, "orphan_diagnoses"), (icu, "icu_readmissions"), (icu, "icu_stays_per_admission"),
    (icu, "careunit_occupancy_hourly"), (vitals, "vital_alerts"), (vitals, "alert_rate_by_careunit"),
    (vitals, "stay_vital_summary"), (vitals, "alert_episodes"), (vitals, "late_chart_rows"),
    (vitals, "readings_per_item"), (vitals, "time_parse_failures"), (readmission, "readmission_labels"),
    (readmission, "readmission_rate_by_diagnosis"), (readmission, "readmission_dataset"),
    (extracts, "parse_patient_lines"), (extracts, "top_words"), (ingest, "infer_column_types"),
    (ingest, "service_transfers"), (trends, "icu_trend_anomalies"), (trends, "vitals_forecast"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_in_the_plan(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(vitals.vital_alerts(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) == 4 for s in schemas)
    plan = _plan(vitals.late_chart_rows(spark, sf0001))
    assert "IsNotNull(charttime)" in plan and "IsNotNull(storetime)" in plan
