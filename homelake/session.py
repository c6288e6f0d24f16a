"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(app_name: str = "homelake", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, AQE, dynamic
    partition overwrite, Snappy Parquet).  Extra settings win over defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    _size_listing(spark, conf)
    return spark


def _size_listing(spark: SparkSession, conf: dict) -> None:
    # Listing a day-partitioned table runs one task per partition folder, up
    # to this many tasks; thousands of one-folder tasks cost more than the
    # listing itself, so size it to the cores available.
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if key not in conf:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(key, str(min(10000, 4 * cores)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lake writes of the rebuild jobs and lineage cuts go there, never to a
    machine-local folder.  The setting must be present; local runs and tests
    set it when they create their session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so its temporary folder is shared
        # by every task; clusters must name a shared folder instead.
        value = tempfile.mkdtemp(prefix="homelake-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder (not created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again: several
    readers compute it once and each reads only the columns it needs."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
