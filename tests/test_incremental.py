"""A refresh computes anew only what new plays can change."""

import datetime as dt

from encore import schemas
from encore.plans.incremental import incremental_refresh, touched_identities
from encore.plans.store import WarehouseStore
from encore.plans.warehouse import Dimensions, dim_users, fact_streams, wide_streams

UTC = dt.timezone.utc


def plays(spark, rows):
    """Plays made up for the test: (day of March 2025, userId, level, day of landing if later)."""
    schema = schemas.staging_schema("listen_events")
    made = []
    for day, user, level, *landed in rows:
        time, landing = (dt.datetime(2025, 3, d, 10, tzinfo=UTC) for d in (day, *landed, day)[:2])
        values = {"userId": user, "firstName": "Ann", "lastName": f"L{user}", "gender": "F", "level": level, "ts": time,
                  "processed_time": landing, "registration": 1, "artist": "A", "song": "S", "city": "Troy", "state": "NY",
                  "lat": 1.0, "lon": 2.0}
        made.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(made, schema)


def test_a_level_change_leaves_earlier_plays_alone(spark, tmp_path):
    songs = spark.createDataFrame([("s1", "S", "A")], "song_id string, title string, artist_name string").selectExpr(
        *[f"{f.name}" if f.name in ("song_id", "title", "artist_name") else f"cast(null as {f.dataType.simpleString()}) {f.name}"
          for f in schemas.SONGS.fields])
    states = spark.createDataFrame([("NY", "New York")], schemas.STATE_CODES)
    rows = [(d, u, "free") for d in (1, 2, 3) for u in (1, 2)] + [(1, 3, "free")]
    store = WarehouseStore(spark, str(tmp_path), register=False)
    incremental_refresh(spark, store, plays(spark, rows), songs, states)
    fact, wide = (store.day_folders("analytics", name) for name in ("fact_streams", "wide_streams"))
    for new in ([(4, 1, "paid"), (4, 2, "free")], [(5, 1, "paid"), (5, 2, "paid"), (2, 3, "paid", 5)]):
        rows += new
        listens = plays(spark, rows)
        got = incremental_refresh(spark, store, listens, songs, states)
        dims = Dimensions(*[store.read("dim", f"dim_{name}") for name in ("users", "songs", "artists", "locations", "datetime")])
        dims.users = dim_users(listens)
        want = wide_streams(fact_streams(listens, dims), dims)
        assert want.count() == len(rows)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        if len(new) == 2:  # only the wide table says that the first user's free time is over
            now = store.day_folders("analytics", "fact_streams")
            assert [d for d in now if now[d] != fact.get(d)] == ["2025-03-04"]
            assert store.day_folders("analytics", "wide_streams")["2025-03-01"] != wide["2025-03-01"]


def test_plays_that_go_on_touch_no_history(spark):
    old = plays(spark, [(1, 1, "free"), (2, 1, "paid"), (1, 2, "free"), (1, 3, "free")])
    new = plays(spark, [(3, 1, "paid"), (2, 2, "paid"), (1, 3, "free"), (3, 4, "free"), (3, None, None)])
    touched = touched_identities(dim_users(old), new).select("_ident.userId").collect()
    assert sorted(str(r.userId) for r in touched) == ["2", "3", "4", "None"]
