"""A feed of every change of a keyed table, with the rows before and after.

Each batch of the table's upsert log makes one version.  The feed is a lasting table of
folders, one for each run, numbered by the last version it holds; a run that
fails leaves nothing that readers see, and the next one starts after the last complete
folder.  Only newer batches are read, and of the table before them only changed keys
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.keyed import latest_per_key
from orderlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from orderlake.sources.lake import versions, write_version
from orderlake.streaming.compaction import accepted_rows, read_current
from orderlake.streaming.refine import LANDING_ORDER, SILVER_KEYS

FEED_SCHEMA = T.StructType(
    [*SILVER_SCHEMA.fields, T.StructField("_change_type", T.StringType()), T.StructField("_commit_version", T.LongType())]
)


def _image(row: Column, kind: str) -> Column:
    return F.struct(row.alias("row"), F.lit(kind).alias("kind"))


def row_changes(before: DataFrame | None, written: DataFrame) -> DataFrame:
    """Changes that ``written`` (one row per key and ``batch_id``) makes to the table ``before``.

    A key new to the table gives an insert, a known one its row before and after, even if
    both are equal.
    """
    rows = written.select(F.struct(*SILVER_COLUMNS).alias("row"), "batch_id")
    if before is not None:
        touched = written.select(*[F.col(k).alias(f"_{k}") for k in SILVER_KEYS]).distinct()
        same = F.col("order_id").eqNullSafe(F.col("_order_id")) & F.col("status").eqNullSafe(F.col("_status"))
        known = before.join(touched, same, "left_semi")
        rows = rows.unionByName(known.select(F.struct(*SILVER_COLUMNS).alias("row"), F.lit(None).cast("long").alias("batch_id")))
    # A key has one row per batch at most; NULL, the table before, sorts first.
    history = Window.partitionBy(*[F.col(f"row.{k}") for k in SILVER_KEYS]).orderBy("batch_id")
    paired = rows.withColumn("old", F.lag("row").over(history)).filter(F.col("batch_id").isNotNull())
    update = F.array(_image(F.col("old"), "update_preimage"), _image(F.col("row"), "update_postimage"))
    images = F.when(F.col("old").isNull(), F.array(_image(F.col("row"), "insert"))).otherwise(update)
    changes = paired.select(F.explode(images).alias("image"), "batch_id")
    return changes.select("image.row.*", F.col("image.kind").alias("_change_type"), F.col("batch_id").alias("_commit_version"))


def publish_changes(spark: SparkSession, root: str, through: int | None = None) -> None:
    """Append to the feed below ``root`` what the log's batches since its last version (up to ``through``) changed."""
    published = max(versions(spark, f"{root}/changes"), default=None)
    newer = accepted_rows(spark, root, published, through)
    last = newer.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    before = None if published is None else read_current(spark, root, published)
    written = latest_per_key(newer.filter(F.col("batch_id") <= last), [*SILVER_KEYS, "batch_id"], LANDING_ORDER)
    write_version(row_changes(before, written), f"{root}/changes", last)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All published changes."""
    paths = list(versions(spark, f"{root}/changes").values())
    return spark.read.schema(FEED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FEED_SCHEMA)
