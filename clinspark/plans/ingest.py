"""Ingestion jobs over the raw extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import ingest
from clinspark.plans._io import tables
from clinspark.session import fresh_database


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Guessed type of each column of each CSV extract file from its first ten data lines."""
    (lines,) = tables(spark, folder, "extract_lines")
    return ingest.infer_column_types(lines)


def csv_folder_ingest(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load each CSV extract into one table per file name; report the tables."""
    (lines,) = tables(spark, folder, "extract_lines")
    return ingest.ingest_lines(spark, lines, database or fresh_database(spark))


def describe_ingested_schema(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Schema of every table after the CSV folder ingest."""
    (lines,) = tables(spark, folder, "extract_lines")
    db = database or fresh_database(spark)
    report = ingest.ingest_lines(spark, lines, db)
    names = [r["table_name"] for r in report.select("table_name").collect()]
    return ingest.describe_tables(spark, db, names)


def ingest_folder(spark: SparkSession, path: str, database: str | None = None) -> DataFrame:
    """Load the .csv files directly inside folder ``path`` (not recursive) as extract lines.

    Each file is read as text lines numbered within the file, then loaded
    like ``csv_folder_ingest``.
    """
    text = (spark.read.option("pathGlobFilter", "*.csv").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    # Ids grow by one from line to line of a file's first block, which holds the header and
    # the sampled lines; all that matters of later lines is that their numbers are larger.
    starts = text.filter(F.col("_block") == 0).groupBy("file_path").agg(F.min("_id").alias("_start"))
    number = F.when(F.col("_block") == 0, F.col("_id") - F.col("_start") + 1).otherwise(F.col("_id") + (1 << 40))
    lines = text.join(starts, "file_path").select("file_path", number.alias("line_no"), "line")
    return ingest.ingest_lines(spark, lines, database or fresh_database(spark))


CSV_FOLDER_INGEST_SQL = """
WITH f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name
           FROM extract_lines WHERE file_path LIKE '%.csv'),
t AS (SELECT file_path, substr(file_name, 1, length(file_name) - 4) AS table_name FROM f),
h AS (SELECT t.table_name, unnest(string_split(l.line, ',')) AS column_name
      FROM extract_lines l JOIN t ON l.file_path = t.file_path WHERE l.line_no = 1),
r AS (SELECT t.table_name, count(*) AS row_count FROM extract_lines l JOIN t ON l.file_path = t.file_path
      WHERE l.line_no > 1 GROUP BY t.table_name)
SELECT t.table_name, count(DISTINCT t.file_path) AS files, coalesce(any_value(r.row_count), 0) AS row_count,
       CAST((SELECT count(DISTINCT lower(column_name)) FROM h WHERE h.table_name = t.table_name) AS INTEGER) AS column_count
FROM t LEFT JOIN r ON t.table_name = r.table_name GROUP BY t.table_name
"""


def service_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between hospital services, counted per (previous, current) service pair.

    Reads every SERVICES.csv extract: the header names the columns, so files
    with other column orders work; rows without a current service are left out.
    """
    (lines,) = tables(spark, folder, "extract_lines")
    services = ingest.csv_lines(lines).filter(F.col("file_name") == "SERVICES.csv")
    width = services.filter(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",", -1)))).first()[0] or 1
    data = ingest.with_headers(services).withColumn("_fields", ingest.csv_fields(F.col("line"), width))
    moves = data.select(*[ingest.named_field(name).alias(name) for name in ("prev_service", "curr_service")])
    return (moves.filter(F.col("curr_service").isNotNull())
                 .groupBy("prev_service", "curr_service").agg(F.count(F.lit(1)).alias("transfers")))


SERVICE_TRANSFERS_SQL = """
WITH s AS (SELECT l.line, h.cols FROM extract_lines l
           JOIN (SELECT file_path, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS cols
                 FROM extract_lines WHERE line_no = 1 AND file_path LIKE '%/SERVICES.csv') h
             ON l.file_path = h.file_path
           WHERE l.line_no > 1),
f AS (SELECT string_split(line, ',') AS v, cols FROM s),
m AS (SELECT nullif(v[list_position(cols, 'prev_service')], '') AS prev_service,
             nullif(v[list_position(cols, 'curr_service')], '') AS curr_service FROM f)
SELECT prev_service, curr_service, count(*) AS transfers FROM m
WHERE curr_service IS NOT NULL GROUP BY 1, 2
"""
