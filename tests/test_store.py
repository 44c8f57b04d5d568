"""Warehouse refresh and lookup seeding write complete, repeatable tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from encore.plans.store import WarehouseStore, by_days
from encore.plans.warehouse import read_model_inputs, refresh_warehouse
from encore.session import shared_root
from encore.sources.tables import seed_lookups_job


def test_refresh_twice_gives_identical_tables(spark, sf0001):
    listens, songs, states = read_model_inputs(spark, sf0001)
    store = WarehouseStore(spark, f"{shared_root(spark)}/test-store-{uuid.uuid4().hex[:6]}")
    first = {r.table_name: r.rows for r in refresh_warehouse(spark, listens, songs, states, store).collect()}
    snapshot = {t: store.read("dim" if t.startswith("dim") else "analytics", t) for t in first}
    second = {r.table_name: r.rows for r in refresh_warehouse(spark, listens, songs, states, store).collect()}
    assert first == second
    assert set(first) == {"dim_users", "dim_songs", "dim_artists", "dim_locations", "dim_datetime",
                          "fact_streams", "wide_streams"}
    for t, old in snapshot.items():
        new = store.read("dim" if t.startswith("dim") else "analytics", t)
        assert old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0
    assert spark.table("analytics.wide_streams").count() == first["wide_streams"]
    assert first["dim_datetime"] == 37514


def test_seed_lookups_keeps_every_row(spark, sf0001):
    out = {r.table_name: r.rows for r in seed_lookups_job(spark, sf0001).collect()}
    songs = spark.read.parquet(f"{sf0001}/songs.parquet")
    assert out == {"state_codes": 57, "songs": songs.count()}
    assert spark.table("staging.songs").exceptAll(songs.select(*songs.columns)).count() == 0
    assert spark.table("staging.state_codes").where(F.col("stateCode").isNull()).count() == 0


def test_seed_csv_with_byte_order_mark(spark, tmp_path):
    from encore import schemas
    from encore.sources.tables import read_seed_csv
    path = tmp_path / "state_codes.csv"
    path.write_bytes("﻿stateCode,stateName\nCA,California\nNY,New York\n".encode("utf-8"))
    rows = sorted(tuple(r) for r in read_seed_csv(spark, str(path), schemas.STATE_CODES).collect())
    assert rows == [("CA", "California"), ("NY", "New York")]


def plays(spark, rows):
    """Rows made up for the test: (day of March 2025 or None, name)."""
    times = [(f"2025-03-{d:02d} 10:00:00" if d else None, n) for d, n in rows]
    return spark.createDataFrame(times, "ts string, name string").withColumn("ts", F.col("ts").cast("timestamp"))


def names(df):
    return sorted(r.name for r in df.collect())


def test_a_change_rewrites_only_its_days(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    store.save("test_days", "plays", plays(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]), by_day="ts", mark=None)
    before = store.day_folders("test_days", "plays")
    assert list(before) == ["2025-03-01", "2025-03-02", "2025-03-03", "none"]
    changed = store.replace_days("test_days", "plays", plays(spark, [(2, "C"), (4, "f")]), "ts", ["2025-03-02", "2025-03-03", "2025-03-04"])
    assert names(changed) == ["C", "f"]
    for reader in (store, WarehouseStore(spark, str(tmp_path), register=False)):
        after = reader.day_folders("test_days", "plays")
        assert list(sorted(after)) == ["2025-03-01", "2025-03-02", "2025-03-04", "none"]
        assert {d for d in after if after[d] == before.get(d)} == {"2025-03-01", "none"}
        assert names(reader.read("test_days", "plays")) == ["C", "a", "b", "e", "f"]
        assert names(reader.read("test_days", "plays", "2025-03-02", "2025-03-04")) == ["C", "f"]
        assert reader.read("test_days", "plays", "2025-03-03", "2025-03-03").count() == 0
    assert names(spark.table("test_days.plays")) == ["C", "a", "b", "e", "f"]
    assert names(spark.table("test_days.plays").where("event_day >= '2025-03-02' and event_day < 'n'")) == ["C", "f"]
    assert names(spark.read.parquet(before["2025-03-02"])) == ["c"]
    assert store.clear_old_versions([("test_days", "plays")]) == 2
    assert spark.read.parquet(before["2025-03-02"]).count() == spark.read.parquet(before["2025-03-03"]).count() == 0
    assert names(store.read("test_days", "plays")) == ["C", "a", "b", "e", "f"]


def test_rows_of_a_user_are_stored_side_by_side(spark):
    hashes = [hashlib.md5(str(n).encode()).hexdigest() for n in range(3)]
    keys = [*hashes, "É", "", None, hashes[0].upper(), "0123456789abcdef"]
    rows = [(k, dt.datetime(2025, 1, 1, hour)) for hour in range(5) for k in keys]
    moved = by_days(spark.createDataFrame(rows, "userKey string, ts timestamp").repartition(4), "ts").drop("event_day")
    assert Counter(tuple(r) for r in moved.collect()) == Counter(rows)
    for part in moved.rdd.glom().collect():
        users = [r.userKey for r in part]
        assert len([k for k, _ in groupby(users)]) == len(set(users))
