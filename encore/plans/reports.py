"""Dashboard queries over the wide table and the staging tables.

Listening charts read ``wide_streams``; session and login panels read the
staging tables, since the wide table carries no session id or login outcome.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.warehouse import wide_from_dir
from encore.session import use_utc
from encore.sources.tables import read_staging

GRAINS = {"hour": "hour", "day": "day", "week": "week"}


def top_artists(wide: DataFrame, first_date: _dt.date | None = None,
                last_date: _dt.date | None = None, k: int = 10) -> DataFrame:
    """The k most-played artists between two UTC dates (inclusive), ties by name.

    Counting is a partial aggregation; only the k best rows per partition are
    kept before the final ordering, so the ranking never gathers all artists.
    """
    rows = wide
    day = F.to_date("timestamp")
    if first_date is not None:
        rows = rows.where(day >= F.lit(first_date))
    if last_date is not None:
        rows = rows.where(day <= F.lit(last_date))
    plays = rows.groupBy("artistName").agg(F.count(F.lit(1)).alias("plays"))
    best = plays.orderBy(F.col("plays").desc(), F.col("artistName").asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("artistName").asc())))
    return ranked.select(F.col("rank").cast("int"), "artistName", "plays")


def plays_per_hour(wide: DataFrame) -> DataFrame:
    """Plays per calendar hour; hours without plays are absent."""
    return wide.groupBy("dateHour").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_state(wide: DataFrame) -> DataFrame:
    """Plays per state name."""
    return wide.groupBy("state").agg(F.count(F.lit(1)).alias("plays"))


def tier_breakdown(wide: DataFrame) -> DataFrame:
    """Listeners per level and their share of all listeners; switchers count in both levels."""
    counted = wide.rollup("level").agg(F.grouping_id().alias("is_total"), F.count_distinct("userId").alias("listeners"))
    total = F.max(F.when(F.col("is_total") == 1, F.col("listeners"))).over(Window.partitionBy())  # one row per level
    return (counted.withColumn("share", F.try_divide(F.col("listeners").cast("double"), total))
            .where("is_total = 0").select("level", "listeners", "share"))


def active_users(wide: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct listeners per time bucket (hour, day, or week starting Monday)."""
    bucket = F.date_trunc(GRAINS[grain], "timestamp").alias("bucket")
    return wide.groupBy(bucket).agg(F.count_distinct("userId").alias("active_users"))


def active_users_estimate(wide: DataFrame, grain: str = "day", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per bucket (relative s.d. ``rsd``)."""
    bucket = F.date_trunc(GRAINS[grain], "timestamp").alias("bucket")
    return wide.groupBy(bucket).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("active_users_estimate"))


def active_sessions(page_views: DataFrame) -> DataFrame:
    """Each (user, session) with its first and last event time and event count."""
    rows = page_views.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"))


def avg_session_duration(page_views: DataFrame) -> DataFrame:
    """Number of sessions and mean first-to-last duration in seconds."""
    sessions = active_sessions(page_views)
    seconds = (F.unix_millis("session_end") - F.unix_millis("session_start")) / F.lit(1000.0)
    return sessions.agg(F.count(F.lit(1)).alias("sessions"),
                        F.avg(seconds).alias("avg_duration_seconds"))


def auth_success_rate(auth: DataFrame) -> DataFrame:
    """Attempts with a known outcome, successes, and their ratio."""
    return auth.agg(F.count("success").alias("attempts"),
                    F.count_if(F.col("success")).alias("successes")).select(
        "attempts", "successes",
        F.try_divide(F.col("successes").cast("double"), F.col("attempts")).alias("success_rate"))


def top_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 artists over the whole wide table."""
    return top_artists(wide_from_dir(spark, data_dir))


def plays_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per hour of the wide table built from a data folder."""
    return plays_per_hour(wide_from_dir(spark, data_dir))


def plays_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per state of the wide table built from a data folder."""
    return plays_by_state(wide_from_dir(spark, data_dir))


def tier_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid listener shares of the wide table built from a data folder."""
    return tier_breakdown(wide_from_dir(spark, data_dir))


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per UTC day of the wide table built from a data folder."""
    return active_users(wide_from_dir(spark, data_dir))


def active_users_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per UTC day (HyperLogLog, 1% relative s.d.)."""
    return active_users_estimate(wide_from_dir(spark, data_dir))


def active_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the page-view table of a data folder."""
    use_utc(spark)
    return active_sessions(read_staging(spark, data_dir, "page_view_events"))


def avg_session_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and mean duration of the page-view table of a data folder."""
    use_utc(spark)
    return avg_session_duration(read_staging(spark, data_dir, "page_view_events"))


def auth_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login success rate of the auth table of a data folder."""
    use_utc(spark)
    return auth_success_rate(read_staging(spark, data_dir, "auth_events"))
