"""Session helpers shared by every job.

All event times are UTC instants, so every job pins the session time zone to
UTC before it derives dates or hours.  Jobs that write (staging tables,
warehouse versions, stream checkpoints) put their output under a shared
folder the cluster names: ``spark.checkpoint.dir`` when set, otherwise the
session's ``spark.sql.warehouse.dir``.  Neither is a machine-local scratch
folder chosen by the library.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates, hours and weeks are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint dir, else the warehouse dir.

    On a cluster a warehouse dir on the local disk won't do, since each machine has its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        ck = jsc.sc().getCheckpointDir()
        root = ck.get() if ck.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/encore-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table from a data folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A folder of Parquet files, or None where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame over the cluster's cores, unless it arrives in many partitions.

    Parsing JSON and repairing text is CPU work done per row; a small input
    (one backlog file, a thin micro-batch) would otherwise run in one task.
    Spark cuts files smaller than its usual partitions into one piece per core, but all rows of
    a row group go to one piece and the others stay empty.  So about one partition per core says
    little; only inputs with clearly more have full pieces, and these pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < 2 * target else df
