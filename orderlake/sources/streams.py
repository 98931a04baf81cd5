"""Streaming sources: the order message log and append-only lake tables.

Tables are stored as a folder of files or as a single file; both stream the
same rows.  Deployments whose messages come from a broker use
:func:`broker_message_stream` instead; it yields the same envelope columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from orderlake.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def _load(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    """Stream the table at ``path``: all files of a folder, or a single file.

    A file stream watches folders only, so a single file is picked by its name
    from the folder around it.  A missing table is an error, not an empty stream.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        raise FileNotFoundError(f"no table to stream at {path}")
    if files.getFileStatus(location).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", location.getName()).load(location.getParent().toString())


def message_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message log at ``path`` as an unbounded stream, from its earliest file.

    Files that disappear before they are read are skipped, as a broker source
    skips offsets no longer retained.
    """
    reader = (
        spark.readStream.format(fmt)
        .schema(MESSAGE_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _load(reader, spark, path).select(*MESSAGE_COLUMNS)


def broker_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The message log from a Kafka topic, from the earliest offset.

    Needs the Kafka connector on the classpath; offsets that are no longer
    retained are skipped rather than failing the query.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An append-only table read incrementally: existing files first.

    The schema is declared, never inferred; the checkpoint of the consuming
    query records which files were read.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _load(reader, spark, path)
