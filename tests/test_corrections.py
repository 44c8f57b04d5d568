"""Erasing users and reloading days end equal to a full build, and leave other days' files alone."""

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.corrections import MODELS, erase_users, keep_events, reload_days
from encore.plans.store import WarehouseStore, on_days
from encore.plans.warehouse import read_model_inputs, refresh_warehouse
from encore.sources.tables import read_staging


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def warehouse_of(spark, folder, events, songs, states):
    store = WarehouseStore(spark, str(folder), register=False)
    for topic, rows in events.items():
        keep_events(store, topic, rows)
    refresh_warehouse(spark, store.read("staging", "listen_events"), songs, states, store)
    return store


@pytest.fixture(scope="module")
def inputs(spark, odd):
    _, songs, states = read_model_inputs(spark, odd)
    return {topic: read_staging(spark, odd, topic) for topic in schemas.TOPICS}, songs, states


def test_erased_users_leave_nothing(spark, tmp_path, inputs):
    events, songs, states = inputs
    quiet = events["listen_events"].where("userId is not null").groupBy("userId").count().orderBy("count", "userId").first().userId
    sessions = {r[0] for topic in events.values() for r in topic.where(F.col("userId") == quiet)
                .select([c for c in topic.columns if c.lower() == "sessionid"][0]).collect()} - {None}
    left = {}
    for topic, rows in events.items():
        session = F.col([c for c in rows.columns if c.lower() == "sessionid"][0])
        theirs = (F.col("userId") == quiet) | (F.col("userId").isNull() & session.isin(list(sessions)))
        left[topic] = rows.where(~F.coalesce(theirs, F.lit(False)))

    store = warehouse_of(spark, tmp_path / "a", events, songs, states)
    before = store.day_folders("analytics", "fact_streams")
    old_users = store.location("dim", "dim_users")
    got = {r.table_name: (r.rows_before, r.rows_after) for r in erase_users(store, [quiet, -5], states).collect()}
    want = warehouse_of(spark, tmp_path / "b", left, songs, states)
    tables = [("staging", t) for t in events] + MODELS
    for schema, name in tables:
        assert same(store.read(schema, name), want.read(schema, name)), name
        assert got[name][1] == want.read(schema, name).count() <= got[name][0]
    after = store.day_folders("analytics", "fact_streams")
    assert 0 < len([d for d in after if after[d] != before.get(d)]) < len(after)
    assert spark.read.parquet(old_users).count() == 0
    assert all(spark.read.parquet(f).count() == 0 for f in set(before.values()) - set(after.values()))

    again = erase_users(store, [quiet], states).collect()
    assert all(r.rows_before == r.rows_after == got[r.table_name][1] for r in again)
    assert store.day_folders("analytics", "fact_streams") == after


def test_reloaded_days_equal_a_full_build(spark, tmp_path, inputs):
    events, songs, states = inputs
    listens, days = events["listen_events"], ["2025-03-12", "2025-03-14", "2025-03-15"]
    delivered = on_days(listens, "ts", days[:2])
    others = listens.where("ts is null or to_date(ts) not in ('2025-03-12', '2025-03-14', '2025-03-15')")
    faulty = delivered.where("sessionid % 2 = 0").withColumn("level", F.lit("free")).unionByName(on_days(listens, "ts", days[2:]))
    store = warehouse_of(spark, tmp_path / "a", {"listen_events": others.unionByName(faulty)}, songs, states)
    before = store.day_folders("analytics", "fact_streams")
    reload_days(store, delivered, days, states)
    want = warehouse_of(spark, tmp_path / "b", {"listen_events": others.unionByName(delivered)}, songs, states)
    for schema, name in [("staging", "listen_events"), *MODELS]:
        assert same(store.read(schema, name), want.read(schema, name)), name
    after = store.day_folders("analytics", "fact_streams")
    assert "2025-03-15" in before and "2025-03-15" not in after
    assert [d for d in after if after[d] == before.get(d)]
    reload_days(store, delivered, days, states)
    assert store.day_folders("analytics", "fact_streams") == after
