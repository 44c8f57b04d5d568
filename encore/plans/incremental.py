"""Incremental warehouse refresh from rows landed since the last high-water mark.

The mark (largest ``processed_time`` already built) is stored in the store's
manifest, apart from the tables.  A refresh reads the rows landed after it:

* ``dim_users``: every identity with a new row that may change its history, even a
  late one older than it, has its whole history recomputed from all of its rows;
  other identities keep their stored versions unchanged;
* ``dim_locations``: places seen in new rows are merged by key, raising
  their latest landing time; new places are added;
* ``fact_streams`` and ``wide_streams`` are kept by day.  Only days on which a play or
  one of its keys changes are built anew.  Where a user's version merely ends or is
  described otherwise, the wide table's day takes new rows for that user and keeps
  the others as they are.  Files of other days stay.

Song, artist and calendar dimensions depend on the catalog only and are
carried over.  Every changed table is written as a new version and the whole set is
switched at once with the new mark.  The first run on an empty store is a
full build.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.changes import row_changes
from encore.plans.store import day_text, days_in, on_days
from encore.plans.warehouse import (
    USER_IDENTITY,
    Dimensions,
    build_dimensions,
    dim_artists,
    dim_songs,
    dim_users,
    fact_streams,
    locations_from_places,
    wide_streams,
)

MARK_TABLE = ("dim", "dim_users")


def _identity(df: DataFrame) -> DataFrame:
    return df.withColumn("_ident", F.struct(*[F.col(c) for c in USER_IDENTITY]))


def stored_mark(store):
    """The high-water mark of the last refresh, or None for an empty store."""
    return store.mark(*MARK_TABLE)


def new_rows(listens: DataFrame, mark) -> DataFrame:
    """Rows landed after the mark (all rows when there is no mark)."""
    return listens if mark is None else listens.where(F.col("processed_time") > F.lit(mark))


def _differ(old: DataFrame, new: DataFrame) -> bool:
    """Whether two versions of a table hold different rows."""
    return not row_changes(old, new).isEmpty()


def side_by_side(*steps: Callable) -> list:
    """Results of steps that don't depend on each other, each too small to fill a cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


@contextmanager
def held(df: DataFrame):
    """``df`` computed once into the cluster's memory.  Its size is then known, so joins can broadcast a small one."""
    df = df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def touched_identities(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Identities (``_ident``) whose stored history may be another after rows came or went.

    Since the day after an identity's only current version began, all its plays have that
    version's values.  One more or one less of these changes nothing.
    """
    current = (_identity(stored).where("currentRow = 1").groupBy(F.col("_ident").alias("_known"))
               .agg(F.count("*").alias("_versions"), F.min("level").alias("_level"),
                    F.min("registration").alias("_registration"), F.min("rowActivationDate").alias("_from"))
               .where("_versions = 1"))
    goes_on = ((F.col("_ident") == F.col("_known")) & (F.col("level") == F.col("_level"))
               & F.col("registration").eqNullSafe(F.col("_registration")) & (F.to_date("ts") > F.col("_from")))
    return _identity(changed).join(current, goes_on, "left_anti").select("_ident").distinct()


def update_users(store, listens: DataFrame, changed: DataFrame, mark) -> DataFrame:
    """Save stored versions of untouched identities plus recomputed histories of touched ones.

    ``changed`` are the rows that ``listens`` has gained or lost since the stored history.
    """
    stored = store.read("dim", "dim_users")
    with held(touched_identities(stored, changed)) as touched:
        recomputed = dim_users(_identity(listens).join(touched, "_ident", "left_semi").drop("_ident"))
        kept = _identity(stored).join(touched, "_ident", "left_anti").drop("_ident")
        return store.save("dim", "dim_users", kept.unionByName(recomputed), mark=mark)


def update_locations(stored: DataFrame, fresh: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Merge the places of new rows into the stored locations by key."""
    states = (state_codes.select(
        F.col("stateCode").alias("_code"), F.col("stateName").alias("_name")))
    places = (fresh.select("city", "state", "lat", "lon", "processed_time")
              .join(states, F.col("state") == F.col("_code"), "left")
              .groupBy("city", "_name", "_code", "lat", "lon")
              .agg(F.max("processed_time").alias("processed_time")))
    merged = stored.unionByName(locations_from_places(places))
    return merged.groupBy("locationKey", "city", "stateCode", "stateName", "latitude", "longitude").agg(
        F.max("processed_time").alias("processed_time")).select(
        "locationKey", "city", "stateCode", "stateName", "latitude", "longitude", "processed_time")


def incremental_refresh(spark: SparkSession, store, listens: DataFrame, songs: DataFrame,
                        state_codes: DataFrame, mark=None) -> DataFrame:
    """Bring the store up to date with ``listens`` and the catalog; returns the new wide table.

    ``listens`` is the whole landed table; only rows after the stored mark
    count as new.  Songs and artists are rebuilt each time.  If that changes them,
    or if the user history was updated on its own since the fact was built, all
    plays get their keys anew; else only those of days with a change.  ``mark`` overrides
    the new mark (default: the largest processed_time read).
    """
    new_mark = mark if mark is not None else listens.agg(F.max("processed_time")).first()[0]
    with store.batch():
        if stored_mark(store) is None:
            dims = build_dimensions(spark, listens, songs, state_codes)
            build_plays(store, listens, Dimensions(
                users=store.save("dim", "dim_users", dims.users, mark=new_mark),
                songs=store.save("dim", "dim_songs", dims.songs),
                artists=store.save("dim", "dim_artists", dims.artists),
                locations=store.save("dim", "dim_locations", dims.locations, mark=new_mark),
                calendar=store.save("dim", "dim_datetime", dims.calendar)), new_mark)
        else:
            _refresh_changes(store, listens, songs, state_codes, new_mark)
    return store.read("analytics", "wide_streams")


def _refresh_changes(store, listens: DataFrame, songs: DataFrame, state_codes: DataFrame, new_mark) -> None:
    previous = stored_mark(store)
    old_users, old_songs, old_artists, old_locations, calendar = (
        store.read("dim", name) for name in ("dim_users", "dim_songs", "dim_artists", "dim_locations", "dim_datetime"))
    fresh = new_rows(listens, previous)

    def renewed(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
        return store.save("dim", name, new) if _differ(old, new) else old

    users, new_songs, new_artists, locations = side_by_side(
        lambda: update_users(store, listens, fresh, new_mark),
        lambda: renewed("dim_songs", old_songs, dim_songs(songs)),
        lambda: renewed("dim_artists", old_artists, dim_artists(songs)),
        lambda: store.save("dim", "dim_locations", update_locations(
            old_locations, new_rows(listens, store.mark("dim", "dim_locations")), state_codes), mark=new_mark))
    dims = Dimensions(users=users, songs=new_songs, artists=new_artists, locations=locations, calendar=calendar)
    if (store.mark("analytics", "fact_streams") != previous or new_songs is not old_songs
            or new_artists is not old_artists):
        build_plays(store, listens, dims, new_mark)
    else:
        update_plays(store, listens, fresh, old_users, dims, new_mark)


def build_plays(store, listens: DataFrame, dims: Dimensions, mark) -> None:
    """Save the whole fact and wide table."""
    fact = store.save("analytics", "fact_streams", fact_streams(listens, dims), mark=mark, by_day="ts")
    store.save("analytics", "wide_streams", wide_streams(fact, dims), mark=mark, by_day="timestamp")


def update_plays(store, listens: DataFrame, changed: DataFrame, old_users: DataFrame, dims: Dimensions, mark) -> None:
    """Bring the fact and the wide table to the plays ``listens`` and the user history of ``dims``.

    ``changed`` are the plays added or taken away since, ``old_users`` the history until now.
    """
    with held(changed_user_keys(old_users, dims.users)) as keys:
        played_days, user_days = side_by_side(
            lambda: days_in(changed, "ts"), lambda: days_of_changed_users(listens, old_users, dims.users, keys))
        anew = {*played_days, *(day for day, other_keys in user_days.items() if other_keys)}
        described = user_days.keys() - anew
        fact = store.replace_days("analytics", "fact_streams", fact_streams(on_days(listens, "ts", anew), dims),
                                  "ts", anew, mark=mark)
        wide, others = wide_streams(fact, dims), None
        if described:
            theirs = store.read_days("analytics", "fact_streams", described).join(keys, "userKey", "left_semi")
            wide = wide.unionByName(wide_streams(theirs, dims))
            others = store.read_days("analytics", "wide_streams", described).join(keys, "userKey", "left_anti")
        store.replace_days("analytics", "wide_streams", wide, "timestamp", anew | described, mark=mark, kept=others)


def changed_user_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys (``userKey``) whose versions differ between two histories."""
    return row_changes(old, new).select("userKey").distinct()


def days_of_changed_users(listens: DataFrame, old: DataFrame, new: DataFrame, keys: DataFrame) -> dict[str, bool]:
    """Days of plays in the time of a version with one of ``keys``, and whether plays get other keys there.

    Versions can share a key, and a play joins every version with its key.  So a change
    counts for the time of all versions that have the changed one's key.
    """
    signed = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    versions = (signed.join(keys, "userKey", "left_semi")
                .groupBy("userKey", F.col("userId").alias("_id"), F.col("rowActivationDate").alias("_from"),
                         F.col("rowExpirationDate").alias("_to")).agg(F.sum("_n").alias("_n")))
    played = listens.select("userId", F.to_date("ts").alias("_day")).distinct()
    valid = (F.col("userId") == F.col("_id")) & (F.col("_from") <= F.col("_day")) & (F.col("_day") < F.col("_to"))
    gained = played.join(versions, valid).groupBy("_day", "userId", "userKey").agg(F.sum("_n").alias("_n"))
    days = gained.groupBy(day_text("_day").alias("day")).agg(F.max(F.col("_n") != 0).alias("other_keys"))
    return {r.day: r.other_keys for r in days.collect()}


def replace_song_catalog(store, listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Take a new song catalog into the standing warehouse; returns the wide table.

    Songs and artists are rebuilt, and the plays that the warehouse already holds get
    their keys anew from ``listens``.  Plays landed since its mark wait for the next
    refresh.  Users, locations and the calendar stay.  A catalog that gives the same
    songs and artists writes nothing.
    """
    new_songs, new_artists = dim_songs(songs), dim_artists(songs)
    if not (_differ(store.read("dim", "dim_songs"), new_songs) or _differ(store.read("dim", "dim_artists"), new_artists)):
        return store.read("analytics", "wide_streams")
    mark = store.mark("analytics", "fact_streams")
    held = listens if mark is None else listens.where(F.col("processed_time") <= F.lit(mark))
    with store.batch():
        build_plays(store, held, Dimensions(
            users=store.read("dim", "dim_users"), songs=store.save("dim", "dim_songs", new_songs),
            artists=store.save("dim", "dim_artists", new_artists), locations=store.read("dim", "dim_locations"),
            calendar=store.read("dim", "dim_datetime")), mark)
    return store.read("analytics", "wide_streams")


def incremental_dim_users(store, listens: DataFrame, mark=None) -> DataFrame:
    """Update only the user history; returns the new ``dim_users``."""
    previous = store.mark(*MARK_TABLE)
    new_mark = mark if mark is not None else listens.agg(F.max("processed_time")).first()[0]
    if previous is None:
        return store.save("dim", "dim_users", dim_users(listens), mark=new_mark)
    return update_users(store, listens, new_rows(listens, previous), new_mark)


def incremental_dim_locations(store, listens: DataFrame, state_codes: DataFrame, mark=None) -> DataFrame:
    """Update only the location dimension; returns the new ``dim_locations``."""
    from encore.plans.warehouse import dim_locations
    previous = store.mark("dim", "dim_locations")
    new_mark = mark if mark is not None else listens.agg(F.max("processed_time")).first()[0]
    if previous is None:
        return store.save("dim", "dim_locations", dim_locations(listens, state_codes), mark=new_mark)
    stored = store.read("dim", "dim_locations")
    return store.save("dim", "dim_locations",
                      update_locations(stored, new_rows(listens, previous), state_codes), mark=new_mark)
