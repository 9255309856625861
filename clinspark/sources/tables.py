"""Readers for the intensive-care tables and raw extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.sources.schemas import TABLE_DDL


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    Later ``select``/``filter`` calls are pushed into the scan by Catalyst, so
    only referenced columns and matching row groups are read.
    """
    return spark.read.parquet(table_path(folder, name))


def scan_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read CSV extracts with a header.

    With ``schema=None`` the types are inferred (one extra pass over the data);
    passing a schema avoids it. Quoted fields may span lines when
    ``multi_line`` is set, which makes each file one split; use
    ``multi_line=False`` for large files without embedded line breaks.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a ``value`` column."""
    return spark.read.text(path)


def external_table(spark: SparkSession, name: str, path: str, table: str | None = None,
                   header: bool = True, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Declare a CSV-backed table with its fixed schema, if absent, and return it.

    Values bind to the declared columns by position; a cell that does not
    parse as its column's type reads as NULL. Quoted fields may span lines;
    ``time_format`` is how the files write times.
    """
    table = table or name
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({TABLE_DDL[name]}) USING csv "
        f"OPTIONS (header '{str(header).lower()}', mode 'PERMISSIVE', multiLine 'true', escape '\"', "
        f"timestampFormat '{time_format}') LOCATION '{path}'"
    )
    return spark.table(table)
