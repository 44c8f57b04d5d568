"""Pipeline-health queries: replay removal, percentiles and estimates."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.quantiles import approx_percentiles, exact_percentiles
from encore.plans import pipeline
from encore.sources.tables import read_staging


def test_dedup_keeps_earliest_landing_per_event(spark, sf001):
    listens = read_staging(spark, sf001, "listen_events")
    key = pipeline.event_key("listen_events")
    out = pipeline.dedup_listen_events_job(spark, sf001)
    n_keys = listens.groupBy(*key).count().count()
    assert out.count() == n_keys
    assert out.groupBy(*key).count().where("count > 1").count() == 0
    # every output row is an input row holding its key's smallest processed_time
    earliest = listens.groupBy(*key).agg(F.min("processed_time").alias("m"))
    joined = out.join(earliest, [out[k].eqNullSafe(earliest[k]) for k in key])
    assert joined.where(F.col("processed_time") != F.col("m")).count() == 0
    assert out.exceptAll(listens).count() == 0
    # running it again changes nothing
    again = pipeline.dedup_earliest(out, key)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def _exact(values, p):
    arr = np.sort(np.asarray(values, dtype=float))
    pos = p * (len(arr) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return arr[lo] + (pos - lo) * (arr[hi] - arr[lo])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.integers(-5000, 5000), st.sampled_from([7, 7, 7, 0]))),
                min_size=1, max_size=60),
       st.sampled_from([1.0, 10.0, 1000.0]))
def test_exact_percentiles_match_sorted_positions(spark, rows, width):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    got = {r.g: (r.p50, r.p95, r.p0, r.p100) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.95, 0.0, 1.0], bucket_width=width).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        want = tuple(_exact(vals, p) for p in (0.5, 0.95, 0.0, 1.0))
        assert got[g] == pytest.approx(want)


def test_latency_estimate_is_within_rank_error(spark, sf001):
    tables = pipeline.read_landed(spark, sf001)
    est = {r.topic: r for r in pipeline.ingest_latency_estimate(tables).collect()}
    lat = pipeline._latencies(tables).toPandas()
    for topic, part in lat.groupby("topic"):
        vals = np.sort(part["latency_ms"].to_numpy())
        n = len(vals)
        assert est[topic].rows == n
        for p, v in ((0.5, est[topic].p50_ms), (0.95, est[topic].p95_ms), (0.99, est[topic].p99_ms)):
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_approx_percentiles_handle_odd_values(spark):
    df = spark.createDataFrame([("x", None), ("x", 5.0), ("x", 5.0), ("y", -1.0)], "g string, v double")
    got = {r.g: r.p50 for r in approx_percentiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {"x": 5.0, "y": -1.0}


def test_staging_schema_matches_tables(spark, sf001):
    import pyarrow.parquet as pq
    for topic in schemas.TOPICS:
        names = pq.ParquetFile(os.path.join(sf001, f"{topic}.parquet")).schema_arrow.names
        assert names == schemas.staging_schema(topic).fieldNames()
