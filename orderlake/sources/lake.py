"""Lake tables on plain files: reading, snapshot writes, publishing, batch logs.

Writes never replace files in place.  A new table version is written to a
fresh snapshot folder and the table's name then stands for it, so a failed
write leaves the previous version readable and a plan may overwrite a table
it reads from.  Appends that must be safe to retry carry the batch id and an
attempt stamp; readers keep only the latest attempt of each batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Current contents of a lake table by path."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def new_snapshot_path(base: str) -> str:
    """A fresh, time-ordered snapshot folder below ``base``."""
    return f"{base}/snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new snapshot folder below ``base``; return its path.

    Partitioned snapshots are clustered by the partition columns first, so
    each partition folder gets one file instead of one per task.  The
    number of writer tasks is fixed to the session's parallelism: left to
    adaptive coalescing, a small table would be written by one task that
    creates every partition folder in turn.
    """
    path = new_snapshot_path(base)
    out = df
    if partition_by:
        writers = df.sparkSession.sparkContext.defaultParallelism
        out = out.repartition(writers, *[F.col(c) for c in partition_by])
    # A snapshot folder is new and is read only after it is published, so
    # task-level commits (no serial rename of every file at job end) are safe.
    writer = (
        out.write.format(fmt)
        .mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    if partition_by:
        _keep_columns(df, path, fmt)
    return path


def _keep_columns(df: DataFrame, path: str, fmt: str) -> None:
    """Give a partitioned table without rows, which has no file, one that tells its columns."""
    try:
        read_table(df.sparkSession, path, fmt)
    except AnalysisException:
        df.limit(0).write.format(fmt).mode("append").save(path)


def append_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Append rows to the partition folders of the table at ``path``, one file for each."""
    writers = df.sparkSession.sparkContext.defaultParallelism
    df.repartition(writers, *partition_by).write.format(fmt).partitionBy(*partition_by).mode("append").save(path)
    _keep_columns(df, path, fmt)


def publish_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Let ``name`` stand for the snapshot at ``path``; return that snapshot.

    The name is a persistent view, replaced in one step: readers see the old
    snapshot or the new one, with its columns, and never none.  What is
    returned reads the snapshot itself, so publishing again doesn't change it.
    """
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {fmt}.`{path}`")
    return read_table(spark, path, fmt, schema).select(*schema.fieldNames())


def replace_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` by ``df``: write a snapshot, then publish it."""
    path = write_snapshot(df, base, fmt=fmt, partition_by=partition_by)
    return publish_table(spark, name, path, df.schema, fmt=fmt)


def append_rows(spark: SparkSession, name: str, df: DataFrame, base: str) -> DataFrame:
    """Append ``df`` to table ``name``; columns that it lacks are added, NULL on its older rows."""
    return replace_table(spark, name, spark.table(name).unionByName(df, allowMissingColumns=True), base)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int | Column,
    attempt: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Append one batch (or many, with a batch-id column) to a batch log.

    Each call is one attempt; retrying a batch appends a newer attempt that
    replaces the earlier one for readers of :func:`read_batch_log`.
    """
    stamp = time.time_ns() if attempt is None else attempt
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    (
        df.withColumn("_batch", batch.cast("long"))
        .withColumn("_attempt", F.lit(stamp).cast("long"))
        .write.format(fmt)
        .mode("append")
        .save(path)
    )


def read_batch_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    keep_batch: bool = False,
    many_batches: bool = False,
) -> DataFrame:
    """Rows of a batch log, keeping only the latest attempt of each batch.

    The latest attempts form a small table (one row per batch) that is
    broadcast to the log's rows.  These stay where they are read: dealt out
    by batch, a large batch would meet in one task.  ``many_batches`` is for
    logs of countless small batches, whose list may be too long to broadcast.
    """
    full = T.StructType(
        list(schema.fields)
        + [T.StructField("_batch", T.LongType()), T.StructField("_attempt", T.LongType())]
    )
    log = read_table(spark, path, fmt=fmt, schema=full)
    latest = log.groupBy("_batch").agg(F.max("_attempt").alias("_attempt"))
    kept = log.join(latest if many_batches else F.broadcast(latest), ["_batch", "_attempt"], "left_semi")
    return kept.select(*schema.fieldNames(), *(["_batch"] if keep_batch else []))


def write_version(df: DataFrame, base: str, number: int) -> str:
    """Write version ``number`` of the table at ``base`` as a folder of its own; return its path.

    A version that is written again takes the place of the earlier attempt, whose files stay.
    """
    path = f"{base}/version-{number:020d}-{time.time_ns():020d}"
    df.write.parquet(path)
    return path


def versions(spark: SparkSession, base: str) -> dict[int, str]:
    """The completely written versions of the table at ``base`` by number, each by its latest attempt."""
    location = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/version-*/_SUCCESS")
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    paths = sorted((status.getPath().getParent() for status in found or []), key=lambda path: path.getName())
    return {int(path.getName().split("-")[1]): path.toString() for path in paths}


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """The path of the newest version (of those numbered below ``below``), or None."""
    found = {n: path for n, path in versions(spark, base).items() if below is None or n < below}
    return found[max(found)] if found else None
