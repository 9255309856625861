"""Whole CSV extract files loaded into tables with declared column types.

Files are given as rows (``file_path``, ``content``). The file name names the table; its
records bind to the declared columns by position. Work on a file runs where its row is, so
loading needs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField

from clinspark.functions.times import parse_extract_time, parse_message_time
from clinspark.functions.types import cast_text
from clinspark.sources.csv_records import csv_records
from clinspark.sources.schemas import TYPED_DDL, declared_schema_of

LOADED_TABLES = ("patients", "admissions", "transfers", "labevents")
# A record ends at a line break outside quotes.
RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'


def _is_file_of(name: str) -> Column:
    return F.substring_index("file_path", "/", -1) == f"{name.upper()}.csv"


def declared_texts(records: DataFrame, name: str) -> DataFrame:
    """Fields of each ``record`` as text in the declared columns of table ``name``; empty and missing fields are NULL."""
    schema = declared_schema_of(name)
    text = ", ".join(f"{column} string" for column in schema.names)
    return (records.select(F.from_csv(F.rtrim("record", F.lit("\r")), text, {"escape": '"', "multiLine": "true"}).alias("text"))
            .select(*[F.nullif(f"text.{column}", F.lit("")).alias(column) for column in schema.names]))


def file_records(files: DataFrame, name: str) -> DataFrame:
    """Records of the files of table ``name``, each file in one ``content``, as text in its declared columns."""
    records = F.slice(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)), 2, F.lit(2**31 - 1))
    return declared_texts(files.where(_is_file_of(name)).select(F.explode(records).alias("record")), name)


def typed_value(name: str, field: StructField) -> Column:
    """A text column of table ``name`` in its declared type; NULL where the text doesn't fit."""
    kind = field.dataType.simpleString()
    if kind == "timestamp":
        return parse_extract_time(field.name) if name in TYPED_DDL else parse_message_time(field.name)
    if kind in ("bigint", "int"):
        return cast_text(field.name, "INTEGER").try_cast(kind)
    return cast_text(field.name, "REAL") if kind == "double" else F.col(field.name)


def _typed(texts: DataFrame, name: str) -> DataFrame:
    return texts.select(*[typed_value(name, f).alias(f.name) for f in declared_schema_of(name)])


def typed_records(files: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` with its declared types."""
    return _typed(file_records(files, name), name)


def typed_lines(lines: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` from extract lines (``file_path``, ``line_no``, ``line``), one record to a line below a header."""
    data = lines.where(_is_file_of(name) & ~F.col("line_no").eqNullSafe(1))
    return _typed(declared_texts(data.select(F.col("line").alias("record")), name), name)


def scan_declared_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of table ``name`` from the CSV files at ``path``, whose columns stand in declared order below a header.

    A large file is read by several tasks, also if quoted fields hold line breaks.
    """
    return _typed(declared_texts(csv_records(spark, path).where("NOT header"), name), name)


def column_report(files: DataFrame, name: str) -> DataFrame:
    """Per column of table ``name``: the files' records, values, and texts that don't fit the column's type."""
    counts = []
    for field in declared_schema_of(name):
        value = typed_value(name, field)
        counts.append(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                               F.count(F.lit(1)).alias("row_count"), F.count(value).alias("filled_count"),
                               F.count_if(value.isNull() & F.col(field.name).isNotNull()).alias("unreadable_count")))
    return file_records(files, name).agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def append_declared(rows: DataFrame, database: str, name: str) -> DataFrame:
    """Append typed rows to table ``name`` of a database, declared with its fixed schema if absent; returns the table."""
    spark = rows.sparkSession
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared_schema_of(name))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")
    rows.write.insertInto(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def load_declared(spark: SparkSession, files: DataFrame, database: str, names=LOADED_TABLES) -> DataFrame:
    """Append the files' records to their tables, declared if absent, and report what each column got.

    Texts that don't fit their column's type are stored as NULL and counted in the report.
    """
    for name in names:
        append_declared(typed_records(files, name), database, name)
    return reduce(DataFrame.unionAll, [column_report(files, name) for name in names])


def last_results_before_discharge(labs: DataFrame, adm: DataFrame, parts: int = 16) -> DataFrame:
    """The last result of each admission and lab item up to the admission's latest discharge time.

    An admission's results are spread over ``parts`` join keys, so that one with very many is
    no single task's work; the latest of each part are then merged. The discharge times, repeated for each
    part, are shuffled: Spark takes them for as few as the admissions and would broadcast too many.
    """
    left = (adm.select("hadm_id", parse_extract_time("dischtime").alias("discharged")).where("hadm_id IS NOT NULL AND discharged IS NOT NULL")
            .groupBy("hadm_id").agg(F.max("discharged").alias("discharged"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    known = (labs.where("hadm_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL")
             .withColumn("part", F.pmod(F.xxhash64("row_id", "charttime"), F.lit(parts)).cast("int")))
    result = F.struct("row_id", "charttime", "value", "valuenum", "flag")
    return (known.join(left.hint("merge"), ["hadm_id", "part"]).where("charttime <= discharged")
            .groupBy("hadm_id", "itemid").agg(F.max_by(result, F.struct("charttime", "row_id")).alias("last"))
            .select("hadm_id", "itemid", "last.*"))
