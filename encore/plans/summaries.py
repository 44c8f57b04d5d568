"""Daily summaries of the wide table that follow it, recounting only days that changed.

A summary table holds, with each day's rows, the version of the wide table's day that
they were taken from.  Bringing it up to date compares these with the current versions
and summarises the days that differ.  A run that stops early has no effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.store import WarehouseStore, day_text
from encore.plans.warehouse import wide_from_dir
from encore.session import new_run_folder

WIDE = ("analytics", "wide_streams")
COUNTS = ("reports", "daily_counts")
LISTENERS = ("reports", "daily_listeners")
SKETCH_BITS = 14  # standard error 0.8%


def follow_days(store: WarehouseStore, target: tuple[str, str], summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring a summary of the wide table up to date and return it.

    ``summarise`` turns wide rows into summary rows with a date column ``day``, so that no
    row depends on more than one day.
    """
    current = store.day_folders(*WIDE)
    seen: dict[str, str] = {}
    if store.exists(*target):
        kept = store.read(*target).select(day_text("day"), "taken_from").distinct()
        seen = {r[0]: r[1] for r in kept.collect()}
    changed = [d for d in {*current, *seen} if current.get(d) != seen.get(d)]
    if changed or not store.exists(*target):
        versions = F.create_map(*[F.lit(x) for d in changed if d in current for x in (d, current[d])]).cast("map<string,string>")
        rows = summarise(store.read_days(*WIDE, changed)).withColumn("taken_from", versions[day_text("day")])
        if store.exists(*target):
            store.replace_days(*target, rows, "day", changed)
        else:
            store.save(*target, rows, by_day="day")
    return store.read(*target).drop("taken_from")


def chart_counts(wide: DataFrame) -> DataFrame:
    """Plays per day and item of each dashboard chart: 'hour', 'state', 'level' and 'artist'."""
    items = {"hour": F.lpad(F.col("hour").cast("string"), 2, "0"), "state": F.col("state"), "level": F.col("level"),
             "artist": F.col("artistName")}
    charts = F.explode(F.array(*[F.struct(F.lit(chart).alias("chart"), item.alias("item")) for chart, item in items.items()]))
    return (wide.select(F.to_date("timestamp").alias("day"), charts.alias("c"))
            .groupBy("day", "c.chart", "c.item").agg(F.count("*").alias("plays")))


def refresh_dashboard_counts(store: WarehouseStore) -> DataFrame:
    """The stored counts behind the dashboard charts, after recounting the days that changed."""
    return follow_days(store, COUNTS, chart_counts)


def listener_sketches(wide: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct listeners of each day."""
    return (wide.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("listeners")))


def listeners_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct listeners of any range of days, as one row ``listeners``."""
    return (sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("listeners")), F.lit(0)).cast("double").alias("listeners")))


def active_users_rolling(sketches: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Estimated listeners of each day, and of the ``week`` and ``month`` days that end with it.

    There is a row for every day from the first to the last.  Each sketch is merged into
    the days it counts for; plays are not read.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    reach = sketches.select("listeners", F.posexplode(F.sequence("day", F.date_add("day", month - 1))).alias("age", "day"))

    def listeners(within: int):
        sketch = F.hll_union_agg(F.when(F.col("age") < within, F.col("listeners")))
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    merged = reach.groupBy("day").agg(listeners(1).alias("daily"), listeners(week).alias("weekly"), listeners(month).alias("monthly"))
    return days.join(merged, "day", "left").fillna(0.0).select("day", "daily", "weekly", "monthly")


def active_users_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly listeners from stored daily sketches of the wide table."""
    store = WarehouseStore(spark, new_run_folder(spark, "active_users_rolling"), register=False)
    store.save(*WIDE, wide_from_dir(spark, data_dir), by_day="timestamp")
    return active_users_rolling(follow_days(store, LISTENERS, listener_sketches))
