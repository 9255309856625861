"""Ids that point to records the warehouse doesn't hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

#: Each id column, the table that holds its records, and the tables that refer to it.
REFERENCES = {
    "subject_id": ("patients", ["admissions"]),
    "hadm_id": ("admissions", ["diagnoses_icd", "icustays", "transfers", "labevents", "services"]),
    "icustay_id": ("icustays", ["chartevents", "transfers"]),
    "itemid": ("d_items", ["chartevents", "labevents"]),
}


def missing_ids(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Ids in ``column`` of ``child`` that ``parent`` lacks, and how many distinct records (``row_id``) carry each.

    The distinct ids are compared first, so rows are only shuffled for ids that are missing, and
    an id that very many rows share costs no more than others. NULL ids are never missing; rows
    without ``row_id`` don't count.
    """
    rows = child.select("row_id", F.col(column).cast("bigint").alias("missing_id")).dropna()
    known = parent.select(F.col(column).cast("bigint").alias("missing_id"))
    missing = rows.select("missing_id").distinct().join(known, "missing_id", "left_anti")
    return rows.join(missing, "missing_id").distinct().groupBy("missing_id").agg(F.count(F.lit(1)).alias("child_rows"))


def reference_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The missing ids of all ``REFERENCES`` among the named tables."""
    found = [missing_ids(tables[child], tables[parent], column)
             .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "child_rows")
             for column, (parent, children) in REFERENCES.items() for child in children]
    return reduce(DataFrame.unionByName, found)
