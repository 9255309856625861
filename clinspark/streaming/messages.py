"""Vital-sign messages: JSON encoding, publishing, reading and decoding.

The same functions accept batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.numeric import nan_to_null
from clinspark.functions.times import MESSAGE_TIME_PATTERN, parse_message_time

# Fields of a vital-sign message. Keys are matched exactly, in lower case.
MESSAGE_SCHEMA = ("row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
                  "charttime string, valuenum double, valueuom string")
MESSAGE_FIELDS = ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "valuenum",
                  "valueuom"]
# Columns of the raw message table / topic records.
RAW_MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_ts timestamp, topic string, value string"
# JSON writer options: times as text in UTC, NULL fields written as null.
JSON_OPTIONS = {"timestampFormat": MESSAGE_TIME_PATTERN, "timeZone": "UTC", "ignoreNullFields": "false"}


def encode_messages(df: DataFrame, key_col: str | None = "row_id") -> DataFrame:
    """One UTF-8 JSON object per row with every column (lower-case keys), in ``value``.

    NaN doubles are written as null; timestamps as ``yyyy-MM-dd HH:mm:ss``
    text in UTC. ``key_col`` (optional) is kept as a column next to value.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = nan_to_null(c)
        cols.append(c.alias(f.name.lower()))
    value = F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value")
    return df.select(F.col(key_col), value) if key_col else df.select(value)


CORRUPT_COLUMN = "_corrupt_record"


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (NaN and Infinity numbers allowed).

    Read as the content of an array, such a text gives exactly one element;
    two objects, trailing text and single quotes give another number or none.
    """
    held = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return (F.size(held) == 1) & F.get(held, F.lit(0)).isNotNull()


def decode_vitals(messages: DataFrame, value_col: str = "value", keep=("msg_offset",)) -> DataFrame:
    """Typed measurement rows from JSON messages, one per message.

    Bytes are read as UTF-8 text. A value that is not a JSON object gives
    NULL in every field; an integer field holding a fraction, NaN or text is
    NULL; NaN valuenum is NULL; charttime must be ``yyyy-MM-dd HH:mm:ss``.
    Adds ``readable`` (whether the value was a JSON object).
    """
    text = F.col(value_col).cast("string")
    # A field that does not fit its type is NULL on its own. The typed parse stops after the
    # first object, so a second one tells whether the text is one whole object.
    parsed = F.from_json(text, f"{MESSAGE_SCHEMA}, {CORRUPT_COLUMN} string",
                         {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"})
    readable = F.coalesce(is_json_object(text), F.lit(False))
    kept = [F.col(k) for k in keep if k in messages.columns]
    # Filters on the fields can't pass a generator, so they don't repeat the parse below it.
    out = messages.select(*kept, F.inline(F.array(F.struct(readable.alias("readable"), parsed.alias("_m")))))
    fields = {f: F.when(F.col("readable"), F.col(f"_m.{f}")) for f in MESSAGE_FIELDS}
    fields["valuenum"] = nan_to_null(fields["valuenum"])
    fields["charttime"] = parse_message_time(fields["charttime"])
    return out.select(*kept, *[fields[f].alias(f) for f in MESSAGE_FIELDS], "readable")


def publish_messages(df: DataFrame, target: str, record_limit: int | None = None,
                     kind: str = "folder", options: dict | None = None,
                     chunk_size: int | None = None) -> int:
    """Send rows as JSON messages to a message folder or a Kafka topic; return the count sent.

    With ``record_limit`` only the rows with the smallest row_id are sent.
    A folder receives text files with one JSON message per line, at most
    ``chunk_size`` messages per file when given; ``kind="kafka"``
    writes records (key = row_id) to topic ``target`` and needs the Kafka
    connector on the classpath and ``kafka.bootstrap.servers`` in ``options``.
    """
    rows = df
    if record_limit is not None:
        from clinspark.operators.reports import smallest_rows
        rows = smallest_rows(df, "row_id", record_limit)
    messages = encode_messages(rows)
    if kind == "kafka":
        writer = (messages.select(F.col("row_id").cast("string").alias("key"), "value")
                  .write.format("kafka").option("topic", target))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return rows.count()
    sent = rows.count()
    writer = messages.select("value").write.mode("append")
    if chunk_size:
        writer = writer.option("maxRecordsPerFile", chunk_size)
    writer.text(target)
    return sent


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by ``publish_messages`` with their row_id."""
    return spark.read.text(folder).select(
        F.get_json_object("value", "$.row_id").cast("bigint").alias("row_id"), "value")


def read_message_stream(spark: SparkSession, source: str, kind: str = "parquet",
                        file_name: str | None = None, max_files_per_trigger: int | None = None,
                        options: dict | None = None) -> DataFrame:
    """Subscribe to vital-sign messages as a streaming DataFrame.

    ``kind="parquet"`` reads message-table files (columns of
    ``RAW_MESSAGE_SCHEMA``) from folder ``source``, optionally only files
    named ``file_name``; ``kind="text"`` reads message folders (one JSON per
    line); ``kind="kafka"`` subscribes to topic ``source`` from the latest
    offsets, tolerating lost offsets (``maxOffsetsPerTrigger`` in options
    bounds a micro-batch).
    """
    if kind == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "latest").option("failOnDataLoss", "false"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("offset").alias("msg_offset"),
                                    F.col("partition").alias("msg_partition"),
                                    F.col("timestamp").alias("msg_ts"), "topic",
                                    F.col("value").cast("string").alias("value"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source
    if file_name:
        # A one-character class makes the name a glob, which matches the table
        # whether it is stored as a single file or as a folder of part files.
        path = f"{source.rstrip('/')}/{file_name[:-1]}[{file_name[-1]}]"
    if kind == "text":
        return reader.text(path)
    return reader.schema(RAW_MESSAGE_SCHEMA).parquet(path)
