"""CSV extract ingestion: type guessing, table creation, widening and appends.

Extract files are given as lines (``file_path``, ``line_no``, ``line``), as
read from text files. A file whose name ends with ``.csv`` loads into the
table named by the file name without the suffix. Line 1 is the header.
One pass over all lines stores them apart by table; type guessing and loading
then read only the lines of their own table, and each line is parsed once.
Only metadata (headers and guessed types, one row per file column) goes
through the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.types import SPARK_TYPES, cast_text, guessed_type, value_type_flags
from clinspark.session import run_dir

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"


REJECTED_CELLS = "rejected_cells"


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of .csv files with their folder, file name and table name."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    folder = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    return (lines.filter(F.col("file_path").endswith(CSV_SUFFIX))
                 .withColumn("file_name", name).withColumn("folder", folder)
                 .withColumn("table_name", F.expr("substring(file_name, 1, length(file_name) - 4)")))


def staged_lines(lines: DataFrame, folder: str) -> DataFrame:
    """The lines of all CSV files, stored in ``folder`` apart by table, so that a table's lines are found without reading others."""
    csv_lines(lines).select("table_name", "file_path", F.col("line_no").cast("bigint").alias("line_no"), "line").write.partitionBy("table_name").parquet(folder)
    return lines.sparkSession.read.schema("file_path string, line_no bigint, line string, table_name string").parquet(folder)


def header_columns(lines: DataFrame) -> DataFrame:
    """(file_path, column_position, column_name) from line 1 split on commas."""
    return (csv_lines(lines).filter(F.col("line_no") == 1)
            .select("file_path", F.posexplode(F.split("line", ",", -1)).alias("pos", "column_name"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("column_position"), "column_name"))


def csv_fields(line, width: int):
    """Array of the first ``width`` CSV fields of a line (quotes honoured; missing -> NULL)."""
    schema = ", ".join(f"c{i} string" for i in range(1, width + 1))
    parsed = F.from_csv(line, schema, {"mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(1, width + 1)])


def _max_width(headers: DataFrame) -> int:
    row = headers.agg(F.max("column_position").alias("w")).first()
    return int(row["w"] or 0)


def infer_column_types(lines: DataFrame, sample_rows: int = 10, rule: str = "any") -> DataFrame:
    """Guessed type of every column of every CSV file from its first data lines.

    ``rule="any"``: the first type (DATE, BOOLEAN, INTEGER, REAL) that any
    non-empty sample value fits wins, else TEXT. ``rule="all"`` picks the
    first type that every non-empty value fits. Columns without values are
    TEXT.
    """
    headers = header_columns(lines)
    width = _max_width(headers)
    if width == 0:
        return headers.withColumn("inferred_type", F.lit("TEXT"))
    sample = (csv_lines(lines).filter((F.col("line_no") >= 2) & (F.col("line_no") <= sample_rows + 1))
              .select("file_path", F.posexplode(csv_fields(F.col("line"), width)).alias("pos", "value"))
              .filter(F.col("value").isNotNull() & (F.col("value") != ""))
              .select("file_path", (F.col("pos") + 1).cast("int").alias("column_position"),
                      value_type_flags("value").alias("f")))
    combine = F.bool_or if rule == "any" else F.bool_and
    flags = sample.groupBy("file_path", "column_position").agg(
        combine("f.is_date").alias("d"), combine("f.is_boolean").alias("b"),
        combine("f.is_integer").alias("i"), combine("f.is_real").alias("r"))
    out = headers.join(flags, ["file_path", "column_position"], "left")
    false = F.lit(False)
    return out.select("file_path", "column_position", "column_name",
                      guessed_type(F.coalesce("d", false), F.coalesce("b", false),
                                   F.coalesce("i", false), F.coalesce("r", false)).alias("inferred_type"))


@dataclass
class TablePlan:
    """How one table is built from its files."""
    name: str
    files: int
    width: int  # fields of its widest header
    first: list[tuple[str, str]]  # (name, guessed type) of the first file's columns
    added: list[tuple[str, str]]  # of those that later files bring

    @property
    def columns(self) -> list[tuple[str, str]]:
        """All columns of the table, in order."""
        return self.first + self.added


def plan_tables(types: DataFrame) -> dict[str, TablePlan]:
    """The columns of each table, from the headers of its files in ascending path order.

    A column takes its name and type from the first file that has it (names are
    compared case-insensitively, as Spark does). The driver receives one row per
    table and column, however many files there are.
    """
    named = types.withColumn("table_name", F.regexp_extract("file_path", r"([^/]*)\.csv$", 1))
    met = F.struct("file_path", "column_position", "column_name", "inferred_type")
    columns = named.groupBy("table_name", F.lower("column_name").alias("_key")).agg(F.min(met).alias("c"))
    files = named.groupBy("table_name").agg(F.count_distinct("file_path").alias("files"), F.min("file_path").alias("first_file"),
                                            F.max("column_position").alias("width"))
    plans: dict[str, TablePlan] = {}
    for r in columns.join(files, "table_name").orderBy("table_name", "c").collect():
        plan = plans.setdefault(r["table_name"], TablePlan(r["table_name"], r["files"], r["width"], [], []))
        part = plan.first if r["c"]["file_path"] == r["first_file"] else plan.added
        part.append((r["c"]["column_name"], r["c"]["inferred_type"]))
    return plans


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {SPARK_TYPES[t]}" for c, t in columns)


def with_headers(csv: DataFrame, spread: int = 16) -> DataFrame:
    """Data lines of CSV files, each with its file's lower-case column names in ``_header``.

    The lines of one file are dealt to ``spread`` groups, as one file may hold most of them.
    """
    headers = (csv.filter(F.col("line_no") == 1)
               .select("file_path", F.transform(F.split("line", ",", -1), lambda x: F.lower(F.trim(x))).alias("_header"))
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    return csv.filter(F.col("line_no") > 1).withColumn("_part", (F.col("line_no") % spread).cast("int")).join(headers, ["file_path", "_part"])


def named_field(name: str, fields: Column | str = "_fields") -> Column:
    """The text of the column ``name`` in a line's fields, wherever its file has it."""
    place = F.array_position("_header", F.lit(name.lower()))
    return F.when(place > 0, F.get(fields, (place - 1).cast("int")))


def table_rows(lines: DataFrame, plan: TablePlan) -> DataFrame:
    """Typed rows of a table's lines, matched to columns by header name: ``file_path``, ``line_no``, ``row`` and ``rejected``.

    ``rejected`` lists the cells (column and text) that their column's type can't hold.
    """
    data = (with_headers(lines.filter(F.col("table_name") == plan.name))
            .select("file_path", "line_no", "_header", csv_fields(F.col("line"), plan.width).alias("_fields")))
    typed = {name: cast_text(named_field(name), kind).cast(SPARK_TYPES[kind]) for name, kind in plan.columns}
    unfit = [F.when(value.isNull() & (named_field(name) != ""), F.struct(F.lit(name).alias("column_name"), named_field(name).alias("value")))
             for name, value in typed.items()]
    return data.select("file_path", "line_no", F.struct(*[c.alias(name) for name, c in typed.items()]).alias("row"),
                       F.array_compact(F.array(*unfit)).alias("rejected"))


def load_table(lines: DataFrame, plan: TablePlan, database: str, folder: str) -> None:
    """Create the table if absent, add the columns its files bring, append the rows by name.

    ``lines`` are staged lines. They are parsed once into ``folder``, from where the rows go to the table
    and the cells that their column's type can't hold, as text, to ``rejected_cells`` of the same database.
    """
    spark, full = lines.sparkSession, f"{database}.{plan.name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(plan.first)}) USING parquet")
    add_missing_columns(full, plan.columns)
    parsed = table_rows(lines, plan)
    parsed.write.parquet(folder)
    rows = spark.read.schema(parsed.schema).parquet(folder)
    append_by_name(rows.select("row.*"), full)
    rejected = (rows.where(F.size("rejected") > 0)
                .select(F.lit(plan.name).alias("table_name"), "file_path", "line_no", F.inline("rejected")))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{REJECTED_CELLS} "
              "(table_name string, file_path string, line_no bigint, column_name string, value string) USING parquet")
    rejected.write.insertInto(f"{database}.{REJECTED_CELLS}")


def ingest_lines(spark: SparkSession, lines: DataFrame, database: str, sample_rows: int = 10) -> DataFrame:
    """Load every CSV file of ``lines`` into ``database``; report one row per table.

    Report columns: table_name, files, row_count (data lines loaded),
    column_count (columns after widening).
    """
    folder = run_dir(spark, "ingest")
    staged = staged_lines(lines, f"{folder}/lines")
    plans = plan_tables(infer_column_types(staged, sample_rows))
    for number, plan in enumerate(plans.values()):
        load_table(staged, plan, database, f"{folder}/rows-{number}")
        for f in spark.table(f"{database}.{plan.name}").schema.fields:
            log.info("table %s.%s: %s %s", database, plan.name, f.name, f.dataType.simpleString())
    counts = staged.filter(F.col("line_no") > 1).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    meta = spark.createDataFrame([(p.name, p.files, len(p.columns)) for p in plans.values()],
                                 "table_name string, files bigint, column_count int")
    return (meta.join(counts, "table_name", "left")
                .select("table_name", "files", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                        "column_count"))


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Position, name, type and nullability of every column of the given tables."""
    rows = []
    for name in names:
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, i, c.name, c.dataType, bool(c.nullable)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def infer_dataframe_types(df: DataFrame, sample_rows: int | None = 10, order_by=None,
                          rule: str = "any") -> DataFrame:
    """Guess a type per string column of a DataFrame from its first rows (or all rows).

    ``sample_rows=None`` profiles the whole table in one aggregation.
    Returns (column_name, inferred_type).
    """
    sample = df
    if sample_rows is not None:
        sample = (df.orderBy(*order_by) if order_by else df).limit(sample_rows)
    combine = F.bool_or if rule == "any" else F.bool_and
    aggs = []
    for c in df.columns:
        v = F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""), F.col(c).cast("string"))
        flags = value_type_flags(v)
        for k in ("is_date", "is_boolean", "is_integer", "is_real"):
            aggs.append(combine(F.when(v.isNotNull(), flags[k])).alias(f"{c}__{k}"))
    one = sample.agg(*aggs)
    false = F.lit(False)
    parts = [F.struct(F.lit(c).alias("column_name"), guessed_type(
        *[F.coalesce(F.col(f"{c}__{k}"), false) for k in ("is_date", "is_boolean", "is_integer", "is_real")]
    ).alias("inferred_type")) for c in df.columns]
    return one.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def create_inferred_table(df: DataFrame, name: str, types: dict[str, str]) -> None:
    """Create table ``name`` from a DataFrame's columns and guessed types, if absent."""
    columns = [(c, types.get(c, "TEXT")) for c in df.columns]
    df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(columns)}) USING parquet")


def add_missing_columns(name: str, columns: list[tuple[str, str]]) -> list[str]:
    """Add the (name, guessed type) columns the table lacks; never drops or retypes."""
    spark = SparkSession.active()
    existing = {c.lower() for c in spark.table(name).columns}
    missing = [(c, t) for c, t in columns if c.lower() not in existing]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(missing)})")
    return [c for c, _ in missing]


def append_by_name(rows: DataFrame, name: str) -> None:
    """Append rows to a table by column name, whatever the letter case; columns they lack are NULL."""
    lookup = {c.lower(): c for c in rows.columns}
    target = rows.sparkSession.table(name).columns
    rows.select(*[F.col(f"`{lookup[c.lower()]}`") if c.lower() in lookup else F.lit(None).alias(c) for c in target]).write.insertInto(name)


def append_rows(df: DataFrame, name: str, types: dict[str, str]) -> None:
    """Append text rows by column name, converted to the guessed types; absent columns are NULL."""
    append_by_name(df.select(*[cast_text(F.col(c), types.get(c, "TEXT")).cast(SPARK_TYPES[types.get(c, "TEXT")]).alias(c) for c in df.columns]), name)


def bulk_load_csv(spark: SparkSession, path: str, table: str, rule: str = "all",
                  sample_rows: int | None = None) -> DataFrame:
    """Create a table from a CSV file if absent (types guessed) and append all its rows.

    The file is read as text columns with its header; guessed types then
    convert each column (unreadable values become NULL). Columns the table
    lacks are added; loading twice appends the rows twice.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    types = {r["column_name"]: r["inferred_type"]
             for r in infer_dataframe_types(raw, sample_rows, rule=rule).collect()}
    create_inferred_table(raw, table, types)
    add_missing_columns(table, [(c, types.get(c, "TEXT")) for c in raw.columns])
    append_rows(raw, table, types)
    return spark.table(table)
