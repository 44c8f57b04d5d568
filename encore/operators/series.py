"""Metric time series: one value per series per step, label sums and counter rates.

A series is a metric plus its whole label map.  A map cannot key a window
or a distinct, so the series key is the label map's entries sorted by label
name; the map is rebuilt from that key for output.  Steps are multiples of
``step`` seconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def series_key(labels="labels") -> Column:
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(col))


def step_start(ts, step_seconds: int) -> Column:
    """Start of the step holding ``ts``: the largest multiple of ``step`` not after it."""
    step = int(step_seconds * _MICROS)
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / F.lit(step)).cast("long") * F.lit(step))


def latest_per_step(samples: DataFrame, step_seconds: int = 60, metrics=None) -> DataFrame:
    """(ts, metric, labels, value): each series' latest sample within each step.

    Of samples sharing the latest time the largest value wins; samples stored
    twice count once.  The reduction is a partial aggregate (``max_by``), so
    a series scraped often is reduced map-side.
    """
    rows = samples
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(list(metrics)))
    reduced = rows.groupBy(step_start("ts", step_seconds).alias("ts"), "metric",
                           series_key().alias("_series")).agg(
        F.max_by("value", F.struct("ts", "value")).alias("value"))
    return reduced.select("ts", "metric", F.map_from_entries("_series").alias("labels"), "value")


def sum_by(latest: DataFrame, labels: list[str], value_name: str = "value",
           keep_metric: bool = False) -> DataFrame:
    """Sum the per-step values of the series by step (and metric) and the given labels."""
    keys = [F.col("ts")] + ([F.col("metric")] if keep_metric else [])
    keys += [F.col("labels")[name].alias(name) for name in labels]
    return latest.groupBy(*keys).agg(F.sum("value").alias(value_name))


def counter_rate(samples: DataFrame, metric: str, step_seconds: int = 60,
                 window_seconds: int = 300) -> DataFrame:
    """Per-second increase of each counter series over trailing windows (t - window, t].

    A drop between consecutive samples is a counter reset: the increase of
    that pair is the new value.  The rate divides the window's increase by the
    seconds from its first to its last sample, and is NULL with fewer than two
    samples.  Each sample is copied into the at most window/step windows that
    hold it, so the work stays a grouped aggregation.
    Returns (ts, labels, rate) for every series and step with a sample.
    """
    step = int(step_seconds * _MICROS)
    width = int(window_seconds * _MICROS)
    rows = (samples.where(F.col("metric") == metric)
            .groupBy(series_key().alias("_series"), F.unix_micros("ts").alias("_us"))
            .agg(F.max("value").alias("_v")))
    by_series = Window.partitionBy("_series").orderBy("_us")
    rows = rows.withColumns({"_prev_us": F.lag("_us").over(by_series),
                             "_prev_v": F.lag("_v").over(by_series)})
    rows = rows.withColumn(
        "_delta", F.when(F.col("_v") >= F.col("_prev_v"), F.col("_v") - F.col("_prev_v"))
        .otherwise(F.col("_v")))
    first_t = F.ceil(F.col("_us") / F.lit(step)).cast("long") * F.lit(step)
    last_t = F.col("_us") + F.lit(width - 1)
    windows = F.when(first_t <= last_t, F.sequence(first_t, last_t, F.lit(step).cast("long"))) \
        .otherwise(F.array().cast("array<bigint>"))
    spread = rows.select("_series", "_us", "_prev_us", "_delta", F.explode(windows).alias("_t"))
    in_window = F.col("_prev_us").isNotNull() & (F.col("_prev_us") > F.col("_t") - F.lit(width))
    per_window = spread.groupBy("_series", "_t").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.sum(F.when(in_window, F.col("_delta"))).alias("_increase"))
    rate = F.when(F.col("_n") >= 2, F.coalesce(F.col("_increase"), F.lit(0.0))
                  / ((F.col("_last") - F.col("_first")) / F.lit(float(_MICROS))))
    return per_window.select(F.timestamp_micros("_t").alias("ts"),
                             F.map_from_entries("_series").alias("labels"), rate.alias("rate"))
