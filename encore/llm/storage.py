"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_run_folder


FREE_SHUFFLE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, free_shuffle: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files instead of repeating the work, also
    after an executor is lost.  With ``free_shuffle`` the write's own shuffle files are
    removed as soon as it ends, and not only when the driver's memory is next cleared.
    """
    path, conf = new_run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLE)
    conf.set(FREE_SHUFFLE, "true" if free_shuffle else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, n: int) -> Iterator[None]:
    """Jobs run inside read ``n`` rows at a time, and send as many to Python at once.  Large rows then take less memory."""
    settings = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, n)
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
