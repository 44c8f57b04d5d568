"""Session rows and listener peaks against plain loops over the rows."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from encore import schemas
from encore.plans.sessions import COUNTS, peak_listeners, wide_sessions
from encore.sources.tables import read_staging
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(spark, request):
    return {t: read_staging(spark, os.path.join(data_root(), request.param), t) for t in schemas.TOPICS}


def test_one_row_per_session(events):
    sessions = defaultdict(list)
    for topic, table in events.items():
        for r in table.collect():
            session = r["sessionid" if topic == "listen_events" else "sessionId"]
            if session is not None:
                sessions[session].append((COUNTS[topic], r))
    want = {}
    for session, rows in sessions.items():
        single = {(kind, r.userId, r.itemInSession, r.ts) for kind, r in rows}
        failed = {(r.userId, r.itemInSession, r.ts) for kind, r in rows if kind == "logins" and r.success is False}
        times = [r.ts for _, r in rows if r.ts]
        users = [(r.ts, r.userId) for _, r in rows if r.ts and r.userId is not None]
        levels = [(r.ts, r.level) for _, r in rows if r.ts and r.level is not None]
        last = max((t for t, _ in levels), default=None)
        want[session] = (min(users)[1] if users else None, min(times, default=None), max(times, default=None),
                         *(sum(k == kind for k, *_ in single) for kind in COUNTS.values()), len(failed),
                         min(levels)[1] if levels else None, min((lv for t, lv in levels if t == last), default=None))
    got = {r.sessionId: tuple(r)[1:] for r in wide_sessions(events).collect()}
    assert got == want


def listeners_by_loop(rows):
    plays, second = defaultdict(list), dt.timedelta(seconds=1)
    for r in rows:
        if r.userId is not None and r.ts and r.duration is not None and 1 <= r.duration <= 86400:
            plays[r.userId].append((r.ts, r.ts + math.floor(r.duration) * second))
    spans = [(u, s, e) for u, found in plays.items() for s, e in set(found)]
    hours = {}
    for _, start, end in spans:
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            hours.setdefault(hour, set()).add(max(start, hour))
            hour += 3600 * second
    out = {}
    for hour, instants in hours.items():
        near = [(u, s, e) for u, s, e in spans if s < hour + 3600 * second and e > hour]
        counts = {i: len({u for u, s, e in near if s <= i < e}) for i in instants}
        peak = max(counts.values())
        out[hour] = (peak, min(i for i, n in counts.items() if n == peak))
    return out


def test_peak_of_every_hour(events):
    listens = events["listen_events"]
    assert {r.hour: (r.peak, r.peak_at) for r in peak_listeners(listens).collect()} == listeners_by_loop(listens.collect())


def test_peak_counts_each_user_once(spark):
    at = dt.datetime(2025, 3, 1, 10, 59, 0)
    rows = [(1, 0, 30.9), (1, 10, 5.0), (1, 30, 20.0), (2, 50, 3700.0), (3, 55, 5.0), (3, 60, 10.0), (4, 0, 0.5), (None, 0, 9.0)]
    listens = spark.createDataFrame([(u, at + dt.timedelta(seconds=s), d) for u, s, d in rows], "userId long, ts timestamp, duration double")
    got = {r.hour.hour: (r.peak, r.peak_at) for r in peak_listeners(listens).collect()}
    assert got == {10: (2, at + dt.timedelta(seconds=55)), 11: (2, at + dt.timedelta(seconds=60)), 12: (1, dt.datetime(2025, 3, 1, 12))}
