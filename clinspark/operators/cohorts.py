"""Admission and patient cohorts: projections, filters and typed views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.times import (age_at_admission, length_of_stay, parse_extract_time,
                                       parse_line_time)
from clinspark.sources.schemas import TEXT_TIME_COLUMNS

COHORT_COLUMNS = ["row_id", "subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                  "admission_type", "admission_location"]


def distinct_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per ``key``: stored copies of a row count once.

    Copies are whole-row duplicates, so which copy survives does not matter.
    Runs as a hash aggregate with map-side combine; a key has at most a few
    copies, so it spreads evenly across tasks.
    """
    return df.dropDuplicates([key])


def project_admissions(adm: DataFrame) -> DataFrame:
    """The admission columns the cohort work uses, stored values unchanged."""
    return adm.select(*COHORT_COLUMNS)


def admissions_of_type(adm: DataFrame, kind: str = "EMERGENCY") -> DataFrame:
    """Admissions whose stored type equals ``kind`` exactly (case and blanks count)."""
    return project_admissions(adm).filter(F.col("admission_type") == F.lit(kind))


def admission_types(adm: DataFrame) -> DataFrame:
    """Distinct stored admission types, NULL included."""
    return adm.select("admission_type").distinct()


def typed_admissions(adm: DataFrame) -> DataFrame:
    """Admissions with its text times parsed; unreadable text is NULL."""
    return adm.withColumns({c: parse_extract_time(c) for c in TEXT_TIME_COLUMNS["admissions"]
                            if c in adm.columns})


def typed_patients(pat: DataFrame) -> DataFrame:
    """Patients with its text dates parsed; unreadable text is NULL."""
    return pat.withColumns({c: parse_extract_time(c) for c in TEXT_TIME_COLUMNS["patients"]
                            if c in pat.columns})


def admission_stays(adm: DataFrame) -> DataFrame:
    """One row per distinct admission row with parsed times and calendar-day stay."""
    return (distinct_rows(adm.select("row_id", "subject_id", "hadm_id", parse_extract_time("admittime").alias("admittime"),
                                     parse_extract_time("dischtime").alias("dischtime")))
             .withColumn("length_of_stay", length_of_stay("admittime", "dischtime")))


def normalize_admissions(adm: DataFrame, prefix_subject: bool = False) -> DataFrame:
    """Rename the stay times to ``admission_admittime``/``admission_dischtime`` and parse them.

    With ``prefix_subject`` the patient id becomes ``admission_subject_id``,
    which keeps it apart from the patient table's column after a join.
    """
    renames = {"admittime": "admission_admittime", "dischtime": "admission_dischtime"}
    if prefix_subject:
        renames["subject_id"] = "admission_subject_id"
    out = adm.withColumnsRenamed(renames)
    return out.withColumns({c: parse_extract_time(c) for c in ("admission_admittime", "admission_dischtime")})


def valid_stays(df: DataFrame, col: str = "length_of_stay") -> DataFrame:
    """Rows whose stay is known and not negative."""
    return df.filter(F.col(col) >= 0)


def require_not_null(df: DataFrame, cols) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def admission_ages(adm: DataFrame, pat: DataFrame, extra=()) -> DataFrame:
    """Approximate age at each admission: admissions joined to patients on subject_id.

    Copies count once in each table; every matching pair gives a row. ``extra``
    names admission columns to carry along.
    """
    a = distinct_rows(adm.select("row_id", "hadm_id", "subject_id", "admittime", *extra))
    p = distinct_rows(pat.select(F.col("row_id").alias("patient_row_id"), "subject_id", "dob", "gender"),
                      "patient_row_id")
    joined = a.join(p, "subject_id", "inner")
    return joined.withColumn(
        "approx_age", age_at_admission(parse_extract_time("dob"), parse_extract_time("admittime")))


def age_bands(df: DataFrame, age_col: str = "approx_age", width: int = 10) -> DataFrame:
    """Add ``age_band`` = width * floor(age / width) for rows with a known age."""
    return (df.filter(F.col(age_col).isNotNull())
              .withColumn("age_band", (F.floor(F.col(age_col) / width) * width).cast("int")))


def parse_patient_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Birth and death times from raw patient extract lines.

    Each line is split at every comma (quotes are not honoured). Header lines
    (field 0 is ``ROW_ID``), lines with fewer than 5 fields, lines whose
    trimmed field 3 or 4 is not a ``M/d/yyyy H:m`` time, and lines with an
    empty death field are dropped.
    """
    fields = F.split(F.col(line_col), ",", -1)
    dob_text = F.regexp_replace(F.get(fields, 3), r"^\s+|\s+$", "")
    dod_text = F.regexp_replace(F.get(fields, 4), r"^\s+|\s+$", "")
    return (lines
            .withColumns({"_f0": F.get(fields, 0), "_n": F.size(fields),
                          "dob": parse_line_time(dob_text), "dod": parse_line_time(dod_text)})
            .filter((F.col("_f0") != "ROW_ID") & (F.col("_n") >= 5)
                    & F.col("dob").isNotNull() & F.col("dod").isNotNull())
            .drop("_f0", "_n"))
