"""Jobs over whole CSV extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import declared, exposure, references, timeline
from clinspark.plans._io import tables
from clinspark.session import fresh_database
from clinspark.sources.warehouse import materialize


def declared_extract_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load extract files into declared tables (of a new database unless one is named) and report each column."""
    (files,) = tables(spark, folder, "extract_files")
    return declared.load_declared(spark, files, database or fresh_database(spark, "extracts"))


def discharge_labs(spark: SparkSession, folder: str) -> DataFrame:
    """The last result of each admission and lab item before discharge, read from the lab extract files."""
    files, adm = tables(spark, folder, "extract_files", "admissions")
    return declared.last_results_before_discharge(declared.typed_records(files, "labevents"), adm)


def ward_infection_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Ward stays shared with a patient who had tested positive, from the transfer and lab extract files."""
    (files,) = tables(spark, folder, "extract_files")
    return exposure.ward_infection_exposure(declared.typed_records(files, "transfers"), declared.typed_records(files, "labevents"))


def patient_timeline(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """All events of every patient in order, stored as table ``patient_timeline`` (of a new database unless one is named)."""
    pat, adm, icu, chart, files = tables(spark, folder, "patients", "admissions", "icustays", "chartevents", "extract_files")
    events = timeline.patient_events(pat, adm, icu, chart, declared.typed_records(files, "transfers"), declared.typed_records(files, "labevents"))
    return materialize(timeline.number_events(events), f"{database or fresh_database(spark, 'timeline')}.patient_timeline")


def warehouse_reference_checks(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load services, transfers and lab results into their declared tables, then list ids without a record in all tables."""
    database = database or fresh_database(spark, "references")
    files, lines = tables(spark, folder, "extract_files", "extract_lines")
    loaded = {name: declared.append_declared(declared.typed_records(files, name), database, name) for name in ("transfers", "labevents")}
    loaded["services"] = declared.append_declared(declared.typed_lines(lines, "services"), database, "services")
    stored = ["patients", "admissions", "diagnoses_icd", "icustays", "chartevents", "d_items"]
    return references.reference_checks(loaded | dict(zip(stored, tables(spark, folder, *stored))))
