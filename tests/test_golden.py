"""Golden cases for parsing, time, user history, catalog and locations (all inputs made up)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from encore import schemas
from encore.functions.columns import epoch_millis_to_timestamp
from encore.plans import warehouse
from encore.sources.topics import parse_messages, quarantine_messages

UTC = dt.timezone.utc


def _messages(spark, values, topic="listen_events"):
    rows = [(topic, 0, i, dt.datetime(2025, 3, 28, tzinfo=UTC), None if v is None else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_json_parsing_cases(spark):
    msgs = _messages(spark, ['{"ts":5,"sessionId":7}', '{"ts":5,"sessionid":7}',
                             '{"ts":5,"zip":"02134","userId":""}', '{"ts":5,"extra":1}', "{}",
                             '{"ts":', "null", "42", '[{"ts":1},{"ts":2}]', "", None,
                             '  {"ts":"6","success":"true"}  '])
    got = {r.msg_offset: r for r in parse_messages(msgs, "listen_events").collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 11]
    assert got[0].sessionId == 7 and got[1].sessionId == 7
    assert (got[2].zip, got[2].userId) == (2134, None)
    assert got[3].ts == 5 and all(v is None for k, v in got[4].asDict().items() if k not in ("part_no", "msg_offset"))
    assert got[11].ts == 6
    auth = parse_messages(_messages(spark, ['{"ts":"6","success":"true"}'], "auth_events"), "auth_events")
    assert auth.first().success is True
    assert sorted(r.msg_offset for r in quarantine_messages(msgs).collect()) == [5, 6, 7, 8, 9, 10]


def test_event_time_and_calendar_cases(spark):
    df = spark.createDataFrame([(1736060400123,)], "ts long")
    row = df.select(epoch_millis_to_timestamp("ts").alias("a"),
                    epoch_millis_to_timestamp("ts", literal=True).alias("b")).first()
    assert row.a == dt.datetime(2025, 1, 5, 7, 0, 0, 123000)
    assert row.b == dt.datetime(1970, 1, 21, 2, 14, 20, 400000)
    cal = {r.dateKey: r for r in warehouse.dim_datetime(spark).collect()}
    sun, mon, dec = cal["2025010507"], cal["2025010600"], cal["2025122900"]
    assert (sun.dayOfWeek, sun.weekendFlag) == (0, True)
    assert (mon.dayOfWeek, mon.weekendFlag) == (1, False)
    assert (dec.weekOfYear, dec.year) == (1, 2025)
    assert len(cal) == 37514 and max(r.dateHour for r in cal.values()) == dt.datetime(2029, 4, 13, 1)
    literal = {r.dateKey: r.weekendFlag for r in warehouse.dim_datetime(spark, literal_weekend=True).collect()
               if r.dateKey in ("2025010507", "2025010600")}
    assert literal == {"2025010507": False, "2025010600": True}


def _listens(spark, plays):
    rows = []
    for uid, last, level, when in plays:
        row = {f.name: None for f in schemas.LISTEN_EVENTS.fields}
        row.update(userId=uid, firstName="Ann", lastName=last, gender="F", level=level, ts=when,
                   registration=1, artist="A", song="S", city="C", state="CA", lat=1.5, lon=2.5,
                   processed_time=when + dt.timedelta(seconds=1))
        rows.append(row)
    return spark.createDataFrame(rows, schemas.LISTEN_EVENTS)


def _d(day, hour=12):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def test_user_history_cases(spark):
    listens = _listens(spark, [
        (1, "Lee", "free", _d(1)), (1, "Lee", "free", _d(2)), (1, "Lee", "paid", _d(3)), (1, "Lee", "free", _d(5)),
        (2, "Lee", "free", _d(1, 9)), (2, "Lee", "paid", _d(1, 10)), (2, "Lee", "free", _d(1, 11)),
        (3, "Lee", "free", _d(1)), (3, "Ray", "free", _d(2)),
    ])
    users = warehouse.dim_users(listens)
    versions = {}
    for r in users.collect():
        versions.setdefault(r.userId, []).append(
            (r.level, r.rowActivationDate.isoformat(), r.rowExpirationDate.isoformat(), r.currentRow))
    assert sorted(versions[1]) == sorted([("free", "2025-01-01", "2025-01-03", 0),
                                          ("paid", "2025-01-03", "2025-01-05", 0),
                                          ("free", "2025-01-05", "9999-12-31", 1)])
    assert sorted(versions[2]) == sorted([("free", "2025-01-01", "2025-01-01", 0),
                                          ("paid", "2025-01-01", "2025-01-01", 0),
                                          ("free", "2025-01-01", "9999-12-31", 1)])
    assert sorted(versions[3]) == [("free", "2025-01-01", "9999-12-31", 1),
                                   ("free", "2025-01-02", "9999-12-31", 1)]
    key = users.where((F.col("userId") == 1) & (F.col("rowActivationDate") == dt.date(2025, 1, 1))).first().userKey
    assert key == hashlib.md5(b"1-2025-01-01-free").hexdigest() == "1a4dbe515a0be6044e5bf3412c9f57ab"

    songs = spark.createDataFrame([("S1", "S", "A", 100.0, None, None, None, None, None, None, None, None, None)],
                                  schemas.SONGS)
    states = spark.createDataFrame([("CA", "California")], schemas.STATE_CODES)
    dims = warehouse.build_dimensions(spark, listens, songs, states)
    fact = warehouse.fact_streams(listens, dims)
    per_user = {r.userId: r.n for r in fact.join(
        dims.users.select("userKey", "userId").distinct(), "userKey", "left")
        .groupBy("userId").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_user == {1: 4, 2: 3, 3: 3}
    wide = warehouse.wide_streams(fact, dims)
    assert {r.userId: r.n for r in wide.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).collect()} == \
        {1: 4, 2: 3, 3: 3}
    literal = warehouse.wide_streams(fact, dims, keep_empty_versions=True)
    assert literal.where(F.col("userId") == 2).count() == 6


def test_catalog_and_location_cases(spark):
    songs = spark.createDataFrame([
        ("S2", "T", '"A"', 200.0, None, None, None, None, None, None, 10.0, 50.0, None),
        ("S1", "T", "A", 100.0, None, None, None, None, None, None, 20.0, 40.0, None),
        ("S3", "U", None, 1.0, None, None, None, None, None, None, None, None, None),
    ], schemas.SONGS)
    artists = {r.artistName: r for r in warehouse.dim_artists(songs).collect()}
    assert (artists["A"].latitude, artists["A"].longitude) == (20.0, 50.0)
    assert "" in artists
    song = {(r.artistName, r.title): r for r in warehouse.dim_songs(songs).collect()}[("A", "T")]
    assert (song.songId, song.duration) == ("S1", 200.0)

    listens = _listens(spark, [(9, "Lee", "free", _d(3))]).withColumn("state", F.lit("ZZ")) \
        .unionByName(_listens(spark, [(9, "Lee", "free", _d(4))]).withColumn("artist", F.lit(None).cast("string")))
    states = spark.createDataFrame([("CA", "California")], schemas.STATE_CODES)
    locs = {r.stateCode: r for r in warehouse.dim_locations(listens, states).collect()}
    assert locs["NA"].stateName == "NA"
    dims = warehouse.build_dimensions(spark, listens, songs, states)
    fact = {r.ts: r for r in warehouse.fact_streams(listens, dims).collect()}
    zz, null_artist = fact[dt.datetime(2025, 1, 3, 12)], fact[dt.datetime(2025, 1, 4, 12)]
    assert zz.locationKey is None and null_artist.artistKey is None
    assert warehouse.wide_streams(warehouse.fact_streams(listens, dims), dims).count() == 0
