"""Readmission jobs: labels, rates, training rows, splits and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.numeric import rounded_percentage
from clinspark.operators import cohorts, declared, discharge_model, model, readmission
from clinspark.plans._io import tables
from clinspark.plans.admissions import sql_round_ratio, sql_time
from clinspark.session import shared_dir
from clinspark.sources.schemas import schema_of
from clinspark.sources.tables import scan_csv


def readmission_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-day readmission label of each distinct admission row."""
    (adm,) = tables(spark, folder, "admissions")
    return readmission.readmission_labels(adm)


READMISSION_LABELS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (row_id) row_id, subject_id, hadm_id,
             {sql_time('admittime')} AS admittime, {sql_time('dischtime')} AS dischtime FROM admissions),
n AS (SELECT *, lead(admittime) OVER (PARTITION BY subject_id
                                     ORDER BY admittime ASC NULLS FIRST, hadm_id ASC NULLS FIRST, row_id)
                AS next_admission_time FROM a),
d AS (SELECT *, (epoch(next_admission_time) - epoch(dischtime)) / 86400.0 AS days_to_next_admit FROM n)
SELECT row_id, subject_id, hadm_id, timezone('UTC', next_admission_time) AS next_admission_time, days_to_next_admit,
       CASE WHEN days_to_next_admit BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmission_label
FROM d
"""


def readmission_rate_by_admission_type(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, readmissions and rate per stored admission type."""
    (adm,) = tables(spark, folder, "admissions")
    return readmission.readmission_rate_by_admission_type(readmission.readmission_labels(adm, keep=("admission_type",)))


READMISSION_RATE_BY_ADMISSION_TYPE_SQL = f"""
WITH l AS ({READMISSION_LABELS_SQL}),
t AS (SELECT DISTINCT ON (row_id) row_id, admission_type FROM admissions),
g AS (SELECT t.admission_type, count(*) AS admissions, CAST(sum(l.readmission_label) AS BIGINT) AS readmissions
      FROM l JOIN t ON l.row_id = t.row_id GROUP BY t.admission_type)
SELECT admission_type, admissions, readmissions,
       {sql_round_ratio('readmissions', 'admissions', 100)} AS readmission_rate_percentage FROM g
"""


def readmission_rate_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, readmissions and rate per trimmed diagnosis code."""
    adm, dx = tables(spark, folder, "admissions", "diagnoses_icd")
    return readmission.readmission_rate_by_diagnosis(readmission.readmission_labels(adm), dx)


READMISSION_RATE_BY_DIAGNOSIS_SQL = f"""
WITH l AS ({READMISSION_LABELS_SQL}),
h AS (SELECT hadm_id, max(readmission_label) AS label FROM l WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
c AS (SELECT DISTINCT hadm_id, trim(icd9_code) AS icd9_code FROM diagnoses_icd
      WHERE hadm_id IS NOT NULL AND icd9_code IS NOT NULL AND trim(icd9_code) <> ''),
g AS (SELECT c.icd9_code, count(*) AS admissions, CAST(sum(h.label) AS BIGINT) AS readmissions
      FROM c JOIN h ON c.hadm_id = h.hadm_id GROUP BY c.icd9_code)
SELECT icd9_code, admissions, readmissions,
       {sql_round_ratio('readmissions', 'admissions', 100)} AS readmission_rate_percentage FROM g
"""


def readmission_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows: label, gender, admission type and age at admission."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    return model.readmission_dataset(adm, pat).select(
        "row_id", "hadm_id", "readmission_label", "gender", "admission_type", "approx_age")


READMISSION_DATASET_SQL = f"""
WITH l AS ({READMISSION_LABELS_SQL}),
a AS (SELECT DISTINCT ON (row_id) row_id, admission_type, {sql_time('admittime')} AS admittime FROM admissions),
p AS (SELECT DISTINCT ON (row_id) row_id, subject_id, gender, {sql_time('dob')} AS dob FROM patients),
j AS (SELECT l.row_id, l.hadm_id, l.readmission_label, p.gender, a.admission_type,
             (epoch(a.admittime) - epoch(p.dob)) / 31557600.0 AS approx_age
      FROM l JOIN a ON l.row_id = a.row_id JOIN p ON l.subject_id = p.subject_id)
SELECT * FROM j WHERE approx_age IS NOT NULL
"""


def readmission_split(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-level train/test sides of the training rows (seed 42, 20% test)."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    ds = model.readmission_dataset(adm, pat)
    return model.patient_split(ds).select("row_id", "hadm_id", "subject_id", "side")


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered indexes of gender and admission type over the training rows."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    return model.category_indexes(model.readmission_dataset(adm, pat))


CATEGORY_INDEXES_SQL = f"""
WITH d AS ({READMISSION_DATASET_SQL}),
c AS (SELECT 'gender' AS column_name, gender AS category, count(*) AS frequency FROM d WHERE gender IS NOT NULL GROUP BY gender
      UNION ALL
      SELECT 'admission_type', admission_type, count(*) FROM d WHERE admission_type IS NOT NULL GROUP BY admission_type)
SELECT column_name, category, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS DOUBLE) AS category_index
FROM c
"""


def readmission_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: label, split 80/20 at random (seed 42), fit, score held-out rows.

    Logs the area under the ROC curve and a preview; returns the scored rows.
    """
    adm, pat = tables(spark, folder, "admissions", "patients")
    # A random split samples each partition; materialising the rows first keeps
    # train and test disjoint and complete even if a stage is recomputed.
    rows = _materialized(model.usable_rows(model.readmission_dataset(adm, pat)))
    train, test = model.random_split(rows)
    predictions = _materialized(model.train_and_score(train, test))
    model.report(predictions)
    return predictions


def _materialized(df: DataFrame) -> DataFrame:
    """Write rows once to the checkpoint folder so later steps and the caller reuse them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _patient_split_predictions(spark: SparkSession, folder: str) -> DataFrame:
    adm, pat = tables(spark, folder, "admissions", "patients")
    rows = model.patient_split(model.usable_rows(model.readmission_dataset(adm, pat)))
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    return _materialized(model.train_and_score(train, test))


def readmission_model_from_extracts(spark: SparkSession, admissions_csv: str, patients_csv: str) -> DataFrame:
    """The end-to-end model job over CSV extract files (header, quoted multi-line fields).

    Reads both extracts with their fixed schemas, labels 30-day
    readmissions, splits 80/20 at random (seed 42), fits on the train rows,
    logs the AUC and a preview, and returns the scored test rows.
    """
    adm = scan_csv(spark, admissions_csv, schema=schema_of("admissions"), multi_line=True)
    pat = scan_csv(spark, patients_csv, schema=schema_of("patients"), multi_line=True)
    rows = _materialized(model.usable_rows(model.readmission_dataset(adm, pat)))
    train, test = model.random_split(rows)
    predictions = _materialized(model.train_and_score(train, test))
    model.report(predictions)
    return predictions


def discharge_model_from_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Learn at discharge who is readmitted within 30 days, from delivered CSV files; returns the scored admissions of held-out patients.

    ``folders`` names where the files of ``admissions``, ``transfers`` and ``labevents`` lie: a header, then columns in
    declared order, quoted fields with line breaks included. Each file is read by as many tasks as its size
    needs. Logs the area under the ROC curve.
    """
    loaded = (declared.scan_declared_csv(spark, folders[name], name) for name in ("admissions", "transfers", "labevents"))
    rows = _materialized(discharge_model.discharge_features(*loaded))
    train, test = model.train_test_split(rows, key="subject_id")
    predictions = _materialized(discharge_model.predict_at_discharge(discharge_model.fit_discharge_model(train), test))
    model.report(predictions)
    return predictions


def readmission_model_patient_split(spark: SparkSession, folder: str) -> DataFrame:
    """The model fitted on train-side patients and scored on held-out patients."""
    predictions = _patient_split_predictions(spark, folder)
    model.report(predictions)
    return predictions


def readmission_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the model on held-out patients (one row)."""
    return model.roc_auc(_patient_split_predictions(spark, folder))


def readmission_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 30-day readmissions per ten-year band of age at admission."""
    adm, pat = tables(spark, folder, "admissions", "patients")
    rows = cohorts.age_bands(model.readmission_dataset(adm, pat))
    return (rows.groupBy("age_band")
                .agg(F.count(F.lit(1)).alias("admissions"),
                     F.sum("readmission_label").cast("bigint").alias("readmissions"))
                .withColumn("readmission_rate_percentage", rounded_percentage("readmissions", "admissions")))


READMISSION_RATE_BY_AGE_BAND_SQL = f"""
WITH d AS ({READMISSION_DATASET_SQL}),
g AS (SELECT CAST(10 * floor(approx_age / 10) AS INTEGER) AS age_band, count(*) AS admissions,
             CAST(sum(readmission_label) AS BIGINT) AS readmissions FROM d GROUP BY 1)
SELECT age_band, admissions, readmissions,
       {sql_round_ratio('readmissions', 'admissions', 100)} AS readmission_rate_percentage FROM g
"""
