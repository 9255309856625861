"""Records of large CSV files, read by many tasks, also where quoted fields hold line breaks.

Spark cuts text files into blocks at line breaks, and a line break may lie inside a quoted
field. Whether it does depends on the number of quotes before it. So quotes are first counted
per block; sums over the blocks of a file then tell which blocks begin inside a field. With
that, each task cuts its own blocks into records. A record that crosses blocks comes in
pieces, which are put together afterwards: two pieces a block at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

WHOLE, ENDS, STARTS = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they stand in the files; a carriage return before a line break stays."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block")))


def blocks_inside_fields(lines: DataFrame) -> set[tuple[str, int]]:
    """The (file, block) pairs that begin inside a quoted field.

    The driver holds one entry per block at most, that is one per ``spark.sql.files.maxPartitionBytes`` of input.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counted = lines.groupBy("file_path", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return {(r["file_path"], r["block"]) for r in counted.withColumn("before", before).where("before % 2 = 1").collect()}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file_path`` and ``record`` (text, line breaks of quoted fields included) of all records of the CSV files at ``path``.

    ``header`` marks the first record of each file. Records without any character are left out. A quote
    that is never closed makes the rest of its file one record, as it does for any CSV reader.
    """
    lines = _lines(spark, path)
    inside = spark.sparkContext.broadcast(blocks_inside_fields(lines))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, is_open, kind, first = None, [], False, WHOLE, False
        for batch in batches:
            out = []
            for line, path, block in zip(batch["value"], batch["file_path"], batch["block"]):
                if at != (path, block):
                    if held:
                        out.append((*at, kind + STARTS, "\n".join(held), first))
                    at, held, is_open = (path, block), [], (path, block) in inside.value
                    # The end of a record that began in an earlier block.
                    kind, first = (ENDS if is_open else WHOLE), block == 0
                held.append(line)
                if line.count('"') % 2:
                    is_open = not is_open
                if not is_open:
                    out.append((*at, kind, "\n".join(held), first))
                    held, kind, first = [], WHOLE, False
            yield pd.DataFrame(out, columns=["file_path", "block", "kind", "record", "header"])
        if held:
            yield pd.DataFrame([(*at, kind + STARTS, "\n".join(held), first)], columns=["file_path", "block", "kind", "record", "header"])

    cells = lines.mapInPandas(cut, "file_path string, block bigint, kind int, record string, header boolean")
    pieces = cells.where(F.col("kind") != WHOLE)
    # In file order, a record's first piece only starts it; pieces that end one, or fill a whole block, follow.
    order = Window.partitionBy("file_path").orderBy("block", "kind")
    joined = (pieces.withColumn("number", F.sum((F.col("kind") == STARTS).cast("int")).over(order))
              .groupBy("file_path", "number").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "kind", "record"))), lambda p: p["record"]), "\n").alias("record"),
                                                  F.bool_or("header").alias("header")))
    return (cells.where(F.col("kind") == WHOLE).select("file_path", "record", "header").unionByName(joined.select("file_path", "record", "header"))
            .withColumn("record", F.rtrim("record", F.lit("\r"))).where("record != ''"))
