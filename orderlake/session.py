"""Session settings and the shared work folder for written tables.

Every job that writes tables writes them below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  On a cluster that setting
names a shared file system such as HDFS or an object store; jobs never fall
back to a machine-local folder there.  Only a local-mode session with no
setting gets a fresh temporary folder, which is what tests and single-machine
runs use.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ArrowStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Settings a job relies on: UTC session time, adaptive execution with skew
# handling and partition coalescing, Arrow transfer for the few pandas steps,
# and RocksDB for streaming state (one entry per restaurant and hour, kept
# off-heap with incremental checkpoints).
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "orderlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All order times are UTC; formatting and day boundaries assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session.  A local-mode session without one gets a new
    temporary folder, set as its checkpoint folder; a cluster session without
    one is a configuration error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or object store) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the checkpoint folder and read it back.

    For intermediates that later steps reference several times: Spark would
    otherwise re-run their shuffles once per reference.  The table lives in
    the cluster's shared checkpoint folder, so it survives the loss of the
    executors that computed it, and it is columnar, so later steps read only
    the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession)}/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def freeing_memory(step: ArrowStep) -> ArrowStep:
    """``step`` for ``mapInArrow``, which at its end returns the memory it used to the machine.

    Python workers live on after a task, and other work needs the memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run
