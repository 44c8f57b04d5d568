"""Metric-series operators on small made-up samples."""

from __future__ import annotations

import datetime as dt

import pytest

from encore import schemas
from encore.operators.series import counter_rate, latest_per_step, sum_by

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 30, 0, 0, 0, tzinfo=UTC)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _naive(ts):
    """Collected timestamps come back as naive UTC datetimes."""
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_counter_rate_allows_for_a_reset(spark):
    labels = {"consumergroup": "g", "topic": "t"}
    rows = [(_at(s), "offset", labels, v) for s, v in ((1, 100.0), (16, 130.0), (31, 10.0), (46, 40.0))]
    df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
    out = {_naive(r.ts): r.rate for r in counter_rate(df, "offset", 60, 300).collect()}
    # every step whose trailing five minutes hold all four samples; none after
    assert sorted(out) == [_naive(_at(60 * k)) for k in range(1, 6)]
    assert all(v == pytest.approx(70 / 45) for v in out.values())


def test_latest_per_step_ignores_label_order_and_repeats(spark):
    rows = [
        (_at(5), "m", {"a": "1", "b": "2"}, 1.0),
        (_at(50), "m", {"b": "2", "a": "1"}, 2.0),
        (_at(50), "m", {"b": "2", "a": "1"}, 3.0),
        (_at(50), "m", {"b": "2", "a": "1"}, 3.0),
        (_at(65), "m", {"a": "1", "b": "3"}, 9.0),
    ]
    df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
    got = sorted((_naive(r.ts), tuple(sorted(r.labels.items())), r.value) for r in latest_per_step(df, 60).collect())
    assert got == [(_naive(_at(0)), (("a", "1"), ("b", "2")), 3.0),
                   (_naive(_at(60)), (("a", "1"), ("b", "3")), 9.0)]
    summed = {_naive(r.ts): r.total for r in sum_by(latest_per_step(df, 60), [], "total").collect()}
    assert summed == {_naive(_at(0)): 3.0, _naive(_at(60)): 9.0}
