"""Stored summaries of the wide table against full counts."""

import datetime as dt

from pyspark.sql import functions as F

from encore.plans.store import WarehouseStore
from encore.plans.summaries import (
    COUNTS,
    LISTENERS,
    WIDE,
    active_users_rolling,
    chart_counts,
    follow_days,
    listener_sketches,
    listeners_between,
    refresh_dashboard_counts,
)


def wide(spark, rows):
    """Wide rows made up for the test: (day of 2025, hour, state, artist, user)."""
    times = [(dt.datetime(2025, 1, 1, h, 5, tzinfo=dt.timezone.utc) + dt.timedelta(days=d), h, s, "free", a, u) for d, h, s, a, u in rows]
    return spark.createDataFrame(times, "timestamp timestamp, hour int, state string, level string, artistName string, userId long")


def test_counts_follow_the_days_that_change(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path), register=False)
    first = wide(spark, [(0, 1, "Ohio", "A", 1), (0, 1, "Ohio", "a", 1), (1, 23, None, "A", 2), (5, 3, "Utah", "B", 3)])
    store.save(*WIDE, first, by_day="timestamp")
    assert sorted(refresh_dashboard_counts(store).collect()) == sorted(chart_counts(first).collect())
    assert ("hour", "01", 2) in [tuple(r)[1:] for r in refresh_dashboard_counts(store).collect()]
    before = store.day_folders(*COUNTS)
    store.replace_days(*WIDE, wide(spark, [(1, 4, "Ohio", "C", 2), (9, 1, "Utah", "B", 1)]), "timestamp",
                       ["2025-01-02", "2025-01-06", "2025-01-10"])
    got = refresh_dashboard_counts(store)
    assert sorted(map(str, got.collect())) == sorted(map(str, chart_counts(store.read(*WIDE)).collect()))
    after = store.day_folders(*COUNTS)
    assert list(sorted(after)) == ["2025-01-01", "2025-01-02", "2025-01-10"]
    assert after["2025-01-01"] == before["2025-01-01"]
    refresh_dashboard_counts(store)
    assert store.day_folders(*COUNTS) == after


def test_rolling_listeners_are_within_the_stated_error(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path), register=False)
    played = [(d, h, "Ohio", "A", (d * 37 + h * 11 + i) % 900) for d in [*range(0, 12), 45] for h in range(3) for i in range(0, 40 * (d % 4), 3)]
    played += [(3, 1, "Ohio", "A", None), (20, 1, "Ohio", "A", None), *played[:50]]
    store.save(*WIDE, wide(spark, played), by_day="timestamp")
    sketches = follow_days(store, LISTENERS, listener_sketches)
    got = active_users_rolling(sketches).orderBy("day").collect()
    users = {d: {u for day, *_, u in played if day == d and u is not None} for d in range(60)}
    days = sorted({p[0] for p in played})
    assert [r.day for r in got] == [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in range(days[0], days[-1] + 1)]
    for d, row in enumerate(got, days[0]):
        for estimate, length in ((row.daily, 1), (row.weekly, 7), (row.monthly, 30)):
            exact = len(set().union(*(users[i] for i in range(max(0, d - length + 1), d + 1))))
            assert abs(estimate - exact) <= 0.05 * exact
    exact = len(set().union(*(users[i] for i in range(2, 10))))
    assert abs(listeners_between(sketches, "2025-01-03", "2025-01-10").first()[0] - exact) <= 0.05 * exact
    assert listeners_between(sketches, "2024-01-03", "2024-01-10").first()[0] == 0
    assert active_users_rolling(sketches.where(F.lit(False))).count() == 0
