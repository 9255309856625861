"""Jobs over raw extract lines: patient-line ages and note word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import cohorts, reports, text
from clinspark.plans._io import tables
from clinspark.session import run_dir
from clinspark.sources.tables import scan_lines
from clinspark.sources.warehouse import write_key_value


def patient_lines(lines: DataFrame) -> DataFrame:
    """Lines of PATIENTS.csv files (any batch folder)."""
    return lines.filter(F.col("file_path").endswith("/PATIENTS.csv"))


def note_lines(lines: DataFrame) -> DataFrame:
    """Lines of .txt note files."""
    return lines.filter(F.col("file_path").endswith(".txt"))


def parse_patient_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and death times of raw patient lines; headers, short lines, bad dates and living patients dropped."""
    (lines,) = tables(spark, folder, "extract_lines")
    return cohorts.parse_patient_lines(patient_lines(lines)).select("line_id", "dob", "dod")


def average_age_at_death_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mean age at death over patient lines, written as one ``key<TAB>value`` line."""
    (lines,) = tables(spark, folder, "extract_lines")
    result = reports.average_age_at_death(cohorts.parse_patient_lines(patient_lines(lines)))
    return _stored_average(result, output or run_dir(spark, "average-age"))


def average_age_at_death_from_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The same job over patient extract text files (one row per line)."""
    lines = scan_lines(spark, path).withColumnRenamed("value", "line")
    result = reports.average_age_at_death(cohorts.parse_patient_lines(lines))
    return _stored_average(result, output)


def _stored_average(result: DataFrame, output: str) -> DataFrame:
    """Write the average as a text line to a new folder and read it back, so it is computed once."""
    write_key_value(result.withColumn("key", F.lit("average_age")), "key", "average_age", output)
    return read_key_value(result.sparkSession, output, "key", "average_age", "double").select("average_age")


def avg_age_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of death year minus birth year over raw patient lines."""
    (lines,) = tables(spark, folder, "extract_lines")
    return reports.average_age_by_year(cohorts.parse_patient_lines(patient_lines(lines)))


def word_count_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Word counts of note lines, written as ``word<TAB>count`` lines.

    Each run writes a new output folder (by default a fresh run folder);
    earlier output is left untouched.
    """
    (lines,) = tables(spark, folder, "extract_lines")
    counts = text.word_count(note_lines(lines))
    target = output or run_dir(spark, "word-count")
    write_key_value(counts, "word", "count", target)
    return read_key_value(spark, target, "word", "count")


def word_count_from_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The same job over note text files; ``output`` must not exist yet."""
    counts = text.word_count(scan_lines(spark, path), "value")
    write_key_value(counts, "word", "count", output)
    return read_key_value(spark, output, "word", "count")


def read_key_value(spark: SparkSession, path: str, key: str, value: str, kind: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back (the key holds no tab)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias(key),
                                        F.get(parts, 1).cast(kind).alias(value))


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The 20 most frequent words of the note files, ranked."""
    (lines,) = tables(spark, folder, "extract_lines")
    return text.top_words(text.word_count(note_lines(lines)), n)


# Portable SQL for the line jobs: a 1-2 digit M/d/yyyy H:m time, zero-padded before parsing.
_LINE_TIME = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}') "
              "THEN try_strptime(lpad(split_part({c}, '/', 1), 2, '0') || '/' || lpad(split_part({c}, '/', 2), 2, '0')"
              " || '/' || split_part(split_part({c}, '/', 3), ' ', 1) || ' ' "
              "|| lpad(split_part(split_part({c}, ' ', 2), ':', 1), 2, '0') || ':' "
              "|| lpad(split_part(split_part({c}, ' ', 2), ':', 2), 2, '0'), '%m/%d/%Y %H:%M') END)")

PARSE_PATIENT_LINES_SQL = f"""
WITH l AS (SELECT line_id, string_split(line, ',') AS f FROM extract_lines
           WHERE file_path LIKE '%/PATIENTS.csv' OR file_path = 'PATIENTS.csv'),
t AS (SELECT line_id, f[1] AS f0, len(f) AS n,
             {_LINE_TIME.format(c="trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))")} AS dob,
             {_LINE_TIME.format(c="trim(f[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))")} AS dod
      FROM l)
SELECT line_id, timezone('UTC', dob) AS dob, timezone('UTC', dod) AS dod FROM t
WHERE f0 <> 'ROW_ID' AND n >= 5 AND dob IS NOT NULL AND dod IS NOT NULL
"""

AVERAGE_AGE_AT_DEATH_JOB_SQL = f"""
WITH p AS ({PARSE_PATIENT_LINES_SQL}),
a AS (SELECT CAST(sum(CAST(floor((epoch(dod) - epoch(dob)) / 86400) AS BIGINT)) AS DOUBLE) / count(*) / 365.2425
             AS average_age FROM p)
SELECT average_age FROM a WHERE average_age IS NOT NULL
"""

AVG_AGE_BY_YEAR_SQL = f"""
WITH p AS ({PARSE_PATIENT_LINES_SQL}),
a AS (SELECT CAST(sum(year(dod) - year(dob)) AS DOUBLE) / count(*) AS average_age FROM p)
SELECT CAST(average_age AS DOUBLE) AS average_age FROM a WHERE average_age IS NOT NULL
"""

WORD_COUNT_JOB_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM extract_lines
           WHERE file_path LIKE '%.txt')
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_JOB_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY rank LIMIT 20
"""
