"""Streaming-job and consumer metric panels over scraped metric samples.

Every panel first reduces raw samples to one value per series per step
(:func:`latest_per_step`), since summing raw samples would count a series
once per scrape.  Metric names are parameters with the exporters' names as
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.series import counter_rate, latest_per_step, sum_by
from encore.session import use_utc
from encore.sources.tables import read_staging

# Exported metric names the panels read.
CONSUMER_LAG = "kafka_consumergroup_lag"
CONSUMER_OFFSET = "kafka_consumergroup_current_offset"
RUNNING_JOBS = "flink_jobmanager_numRunningJobs"
RECORDS_OUT_PER_SECOND = "flink_taskmanager_job_task_operator_numRecordsOutPerSecond"
RECORDS_OUT = "flink_taskmanager_job_task_operator_numRecordsOut"
COORDINATOR_CPU = "flink_jobmanager_Status_JVM_CPU_Load"
WORKER_CPU = "flink_taskmanager_Status_JVM_CPU_Load"
WORKER_HEAP = "flink_taskmanager_Status_JVM_Memory_Heap_Used"
WORKER_MANAGED = "flink_taskmanager_Status_Flink_Memory_Managed_Used"
COORDINATOR_HEAP = "flink_jobmanager_Status_JVM_Memory_Heap_Used"
# Source operators are named with this prefix.
SOURCE_PREFIX = "Source"

DEFAULT_STEP = 60


def _sources(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("labels")["operator_name"].startswith(SOURCE_PREFIX))


def series_latest(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return latest_per_step(samples, step)


def consumer_lag_by_topic(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(latest_per_step(samples, step, [CONSUMER_LAG]), ["consumergroup", "topic"], "lag")


def consumer_lag_by_partition(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return latest_per_step(samples, step, [CONSUMER_LAG]).select("ts", "labels", F.col("value").alias("lag"))


def consumption_rate(samples: DataFrame, step: int = DEFAULT_STEP, window: int = 300) -> DataFrame:
    rates = counter_rate(samples, CONSUMER_OFFSET, step, window).where(F.col("rate").isNotNull())
    return rates.groupBy("ts", F.col("labels")["consumergroup"].alias("consumergroup"),
                         F.col("labels")["topic"].alias("topic")).agg(F.sum("rate").alias("rate"))


def running_jobs(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(latest_per_step(samples, step, [RUNNING_JOBS]), [], "running_jobs")


def ingest_rate_total(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(_sources(latest_per_step(samples, step, [RECORDS_OUT_PER_SECOND])), [],
                  "records_per_second")


def ingest_rate_by_source(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(_sources(latest_per_step(samples, step, [RECORDS_OUT_PER_SECOND])),
                  ["operator_name"], "records_per_second")


def records_total_by_source(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(_sources(latest_per_step(samples, step, [RECORDS_OUT])), ["operator_name"], "records")


def ingest_rate_by_worker(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(_sources(latest_per_step(samples, step, [RECORDS_OUT_PER_SECOND])),
                  ["instance"], "records_per_second")


def records_total_by_worker(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(_sources(latest_per_step(samples, step, [RECORDS_OUT])), ["instance"], "records")


def cpu_load_by_process(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return latest_per_step(samples, step, [COORDINATOR_CPU, WORKER_CPU])


def memory_by_process(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return latest_per_step(samples, step, [WORKER_HEAP, WORKER_MANAGED, COORDINATOR_HEAP])


def memory_breakdown(samples: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    return sum_by(latest_per_step(samples, step, [WORKER_HEAP, WORKER_MANAGED]), [], "total",
                  keep_metric=True)


def _job(panel):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        use_utc(spark)
        return panel(read_staging(spark, data_dir, "metric_samples"))
    job.__name__ = f"{panel.__name__}_job"
    job.__doc__ = f"{panel.__name__} over the metric samples of a data folder, default step."
    return job


series_latest_job = _job(series_latest)
consumer_lag_by_topic_job = _job(consumer_lag_by_topic)
consumer_lag_by_partition_job = _job(consumer_lag_by_partition)
consumption_rate_job = _job(consumption_rate)
running_jobs_job = _job(running_jobs)
ingest_rate_total_job = _job(ingest_rate_total)
ingest_rate_by_source_job = _job(ingest_rate_by_source)
records_total_by_source_job = _job(records_total_by_source)
ingest_rate_by_worker_job = _job(ingest_rate_by_worker)
records_total_by_worker_job = _job(records_total_by_worker)
cpu_load_by_process_job = _job(cpu_load_by_process)
memory_by_process_job = _job(memory_by_process)
memory_breakdown_job = _job(memory_breakdown)
