"""Pipeline-health queries over the landed staging tables.

Landing marks, delivery audits, replay removal, landing delay and lateness:
the numbers that show whether ingestion is complete, duplicate-free and
timely, and how large a watermark must be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.quantiles import exact_percentiles
from encore.session import new_run_folder, use_utc
from encore.sources.tables import read_staging

STAGING = list(schemas.TOPICS)


def event_key(topic: str) -> list[str]:
    """Columns identifying one event in a staging table (events carry no id)."""
    return ["userId", schemas.SESSION_COLUMN[topic], "itemInSession", "ts"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, newest processed_time and newest event time."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows"), F.max("processed_time").alias("max_processed_time"),
               F.max("ts").alias("max_ts"))
        .select(F.lit(name).alias("table_name"), "rows", "max_processed_time", "max_ts")
        for name, df in tables.items()])


def delivery_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: landed rows, distinct events, redelivered rows and exact repeats.

    Distinct counts are grouped aggregations (NULL equal to NULL), so each
    pre-aggregates map-side before its shuffle.
    """
    frames = []
    for name, df in tables.items():
        landed = df.agg(F.count(F.lit(1)).alias("n"))
        events = df.groupBy(*event_key(name)).count().agg(F.count(F.lit(1)).alias("n"))
        distinct_rows = df.groupBy(*df.columns).count().agg(F.count(F.lit(1)).alias("n"))
        frames.append(landed.select(
            F.lit(name).alias("table_name"), F.col("n").alias("landed_rows"),
            events.scalar().alias("distinct_events"),
            (F.col("n") - events.scalar()).alias("redelivered_rows"),
            (F.col("n") - distinct_rows.scalar()).alias("exact_repeats")))
    return _union(frames)


def dedup_earliest(df: DataFrame, key: list[str], order: str = "processed_time") -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the smallest ``order`` value.

    ``min_by`` over a struct of the row is a partial aggregate, so a key
    repeated many times is reduced map-side instead of in one task.
    """
    cols = df.columns
    packed = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return packed.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def _latencies(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.where(F.col("ts").isNotNull()).select(
            F.lit(name).alias("topic"),
            (F.unix_millis("processed_time") - F.unix_millis("ts")).cast("double").alias("latency_ms"))
        for name, df in tables.items()])


def _every_table(tables: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """``found`` with a row for every table; those without event times count 0 rows."""
    names = found.sparkSession.createDataFrame([(name,) for name in tables], "topic string")
    return names.join(found, "topic", "left").fillna(0, ["rows"])


def ingest_latency(tables: dict[str, DataFrame]) -> DataFrame:
    """Landing delay per topic: rows, mean, max and exact p50/p95 in milliseconds."""
    lat = _latencies(tables)
    stats = lat.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"), F.avg("latency_ms").alias("avg_ms"),
                                     F.max("latency_ms").alias("max_ms"))
    pct = exact_percentiles(lat, ["topic"], "latency_ms", [0.5, 0.95], bucket_width=1000.0,
                            names=["p50_ms", "p95_ms"])
    found = stats.join(pct, "topic", "left").select("topic", "rows", "avg_ms", "max_ms", "p50_ms", "p95_ms")
    return _every_table(tables, found)


def ingest_latency_estimate(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Landing-delay percentiles per topic from one sketch pass; rank error about rows/accuracy."""
    found = _latencies(tables).groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return _every_table(tables, found.select("topic", "rows", *[
        F.col("p")[i].alias(name) for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])]))


def late_arrivals(tables: dict[str, DataFrame], lateness_seconds: float = 5.0) -> DataFrame:
    """Per topic and event hour: rows, rows later than the allowed lateness, largest delay."""
    frames = []
    for name, df in tables.items():
        delay_ms = F.unix_millis("processed_time") - F.unix_millis("ts")
        frames.append(df.where(F.col("ts").isNotNull()).groupBy(
            F.lit(name).alias("topic"), F.date_trunc("hour", "ts").alias("event_hour")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_ms > F.lit(lateness_seconds * 1000.0)).alias("late_rows"),
            (F.max(delay_ms) / F.lit(1000.0)).alias("max_delay_seconds")))
    return _union(frames)


def read_landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three staging tables of a data folder, by name."""
    use_utc(spark)
    return {t: read_staging(spark, data_dir, t) for t in STAGING}


def high_water_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing marks of the three staging tables of a data folder."""
    return high_water_marks(read_landed(spark, data_dir))


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery audit of the three staging tables of a data folder."""
    return delivery_audit(read_landed(spark, data_dir))


def dedup_listen_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated listen table beside the run's other output and return it."""
    use_utc(spark)
    listens = read_staging(spark, data_dir, "listen_events")
    path = new_run_folder(spark, "dedup_listen_events") + "/listen_events_dedup"
    dedup_earliest(listens, event_key("listen_events")).write.parquet(path)
    return spark.read.schema(schemas.LISTEN_EVENTS).parquet(path)


def ingest_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact landing-delay statistics per staging table of a data folder."""
    return ingest_latency(read_landed(spark, data_dir))


def ingest_latency_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched landing-delay percentiles per staging table of a data folder."""
    return ingest_latency_estimate(read_landed(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows later than five seconds per topic and event hour of a data folder."""
    return late_arrivals(read_landed(spark, data_dir))
