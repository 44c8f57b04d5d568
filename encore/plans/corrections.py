"""Take back or correct plays that the warehouse already holds, rewriting only the days concerned.

The event tables are kept by day in the warehouse store, beside the models built from them.
A correction writes new versions of the days on which rows change, brings the dimensions
up to date, and builds the plays of those days anew.  All of it is published at once, so
a correction that stops early has no effect and can be run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.incremental import update_plays, update_users
from encore.plans.store import days_in, on_days
from encore.plans.warehouse import Dimensions, dim_locations

MODELS = [("dim", "dim_users"), ("dim", "dim_locations"), ("analytics", "fact_streams"), ("analytics", "wide_streams")]


def keep_events(store, topic: str, events: DataFrame) -> DataFrame:
    """Keep an event table by day in the store, in place of what it held."""
    return store.save("staging", topic, events, by_day="ts")


def _rebuild(store, listens: DataFrame, changed: DataFrame, state_codes: DataFrame) -> None:
    """Bring the warehouse to the plays ``listens``; ``changed`` are the rows added or taken away."""
    mark = store.mark("dim", "dim_users")
    old_users = store.read("dim", "dim_users")
    dims = Dimensions(
        users=update_users(store, listens, changed, mark),
        songs=store.read("dim", "dim_songs"), artists=store.read("dim", "dim_artists"),
        locations=store.save("dim", "dim_locations", dim_locations(listens, state_codes), mark=mark),
        calendar=store.read("dim", "dim_datetime"))
    update_plays(store, listens, changed, old_users, dims, store.mark("analytics", "fact_streams"))


def reload_days(store, corrected: DataFrame, days: Iterable[str], state_codes: DataFrame) -> DataFrame:
    """Replace the plays of ``days`` (such as '2025-03-12') by ``corrected``; returns the wide table.

    Rows of ``corrected`` on other days are ignored.  A day without corrected rows ends
    up empty.  Rows that are the same before and after change nothing.
    """
    stored, corrected = store.read_days("staging", "listen_events", days), on_days(corrected, "ts", days)
    changed = stored.exceptAll(corrected).unionByName(corrected.exceptAll(stored))
    changed_days = days_in(changed, "ts")
    if changed_days:
        others = [d for d in store.day_folders("staging", "listen_events") if d not in changed_days]
        with store.batch():
            new = store.replace_days("staging", "listen_events", on_days(corrected, "ts", changed_days), "ts", changed_days)
            _rebuild(store, store.read_days("staging", "listen_events", others).unionByName(new), changed, state_codes)
    return store.read("analytics", "wide_streams")


def _session(topic: str) -> str:
    return next(f.name for f in schemas.staging_schema(topic) if f.name.lower() == "sessionid")


def erase_users(store, users: Iterable[int], state_codes: DataFrame) -> DataFrame:
    """Erase users from the event tables and the warehouse, older versions included.

    A row is theirs if it has their ``userId``, or none but a session id under which one of
    them appears in any event table.  Returns ``table_name``, ``rows_before`` and
    ``rows_after`` for the three event tables and the four models with user data.
    Users without rows change nothing.
    """
    tables = [("staging", topic) for topic in schemas.TOPICS] + MODELS
    before = {name: store.read(schema, name).count() for schema, name in tables}
    theirs = F.col("userId").isin([int(u) for u in users])
    events = {topic: store.read("staging", topic) for topic in schemas.TOPICS}
    sessions = None
    for topic, rows in events.items():
        found = rows.where(theirs).select(F.col(_session(topic)).alias("_session")).where("_session is not null")
        sessions = found if sessions is None else sessions.unionByName(found)
    sessions = sessions.distinct()

    with store.batch():
        for topic, rows in events.items():
            unnamed, same = rows.where("userId is null"), F.col(_session(topic)) == F.col("_session")
            gone = rows.where(theirs).unionByName(unnamed.join(sessions, same, "left_semi"))
            days = days_in(gone, "ts")
            if not days:
                continue
            left = rows.where(F.col("userId").isNotNull() & ~theirs).unionByName(unnamed.join(sessions, same, "left_anti"))
            store.replace_days("staging", topic, on_days(left, "ts", days), "ts", days)
            if topic == "listen_events":
                _rebuild(store, left, gone, state_codes)
    store.clear_old_versions(tables)
    counts = [(name, before[name], store.read(schema, name).count()) for schema, name in tables]
    return store.spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long")
