"""Warehouse models: five dimensions, the play fact and the wide reporting table.

* ``dim_users``      type-2 history of each user's subscription level, from plays
* ``dim_songs``      catalog deduplicated per cleaned (artist, title)
* ``dim_artists``    one record per cleaned artist name
* ``dim_locations``  distinct places plays came from, with state names
* ``dim_datetime``   hourly calendar
* ``fact_streams``   each play resolved to its five keys (unmatched keys stay NULL)
* ``wide_streams``   the fact joined to all five dimensions

Joins use plain equality (NULL matches nothing).  The dimensions are joined as
written tables, so the planner broadcasts each one whose file size is under
the broadcast threshold and gives the rest a shuffle join, in which adaptive
execution splits hot keys.  The fact and the wide table are kept by day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.columns import (
    calendar_parts,
    clean_name,
    date_key,
    double_text,
    surrogate_key,
)
from encore.operators.history import OPEN_END, value_runs

USER_IDENTITY = ["userId", "firstName", "lastName", "gender"]
CALENDAR_START = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
CALENDAR_HOURS = 37514

DIM_USERS_COLUMNS = ["userKey", "userId", "firstName", "lastName", "gender", "level",
                     "registration", "rowActivationDate", "rowExpirationDate", "currentRow"]
FACT_COLUMNS = ["dateKey", "userKey", "locationKey", "artistKey", "songKey", "ts"]
WIDE_COLUMNS = ["userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp",
                "firstName", "lastName", "gender", "level", "userId", "currentUserRow",
                "songDuration", "tempo", "songName", "city", "state", "latitude", "longitude",
                "hour", "dateHour", "dayOfMonth", "dayOfWeek", "artistLatitude",
                "artistLongitude", "artistName"]


def dim_users(listens: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Type-2 history of subscription level, one row per run of one level.

    Identity is (userId, firstName, lastName, gender) with NULL equal to NULL.
    A version is activated on the UTC date of its run's first play and expires
    on the next version's activation date (9999-12-31 for the last); the
    versions of the latest run are current.
    """
    runs = value_runs(listens, USER_IDENTITY, "level", "ts", extra_keys=["registration"],
                      chunk_seconds=chunk_seconds)
    runs = runs.withColumn("rowActivationDate", F.to_date("first_ts"))
    order = Window.partitionBy("_ident").orderBy(
        F.col("run").asc(), F.col("rowActivationDate").asc_nulls_first(),
        F.col("registration").asc_nulls_first(), F.col("level").asc_nulls_first())
    whole = Window.partitionBy("_ident")
    out = runs.select(
        *[F.col(f"_ident.{c}").alias(c) for c in USER_IDENTITY], "level", "registration",
        "rowActivationDate",
        F.lead("rowActivationDate", 1, OPEN_END).over(order).alias("rowExpirationDate"),
        (F.col("run") == F.max("run").over(whole)).cast("int").alias("currentRow"),
    )
    out = out.withColumn("userId", F.col("userId").cast("long")).withColumn(
        "userKey", surrogate_key(F.col("userId").cast("string"),
                                 F.date_format("rowActivationDate", "yyyy-MM-dd"), F.col("level")))
    return out.select(*DIM_USERS_COLUMNS)


def dim_songs(songs: DataFrame) -> DataFrame:
    """One record per cleaned (artist, title), keyed by the smallest song id.

    Each attribute is its own maximum over the group, so one output row may
    combine values of different catalog lines.
    """
    cleaned = songs.select(
        F.coalesce(clean_name("artist_name"), F.lit("")).alias("artistName"),
        F.coalesce(clean_name("title"), F.lit("")).alias("title"),
        "song_id", "duration", "key", "key_confidence", "loudness", "song_hotttnesss",
        "tempo", "year")
    return cleaned.groupBy("artistName", "title").agg(
        F.min("song_id").alias("songId"),
        F.max("duration").alias("duration"),
        F.max("key").alias("key"),
        F.max("key_confidence").alias("keyConfidence"),
        F.max("loudness").alias("loudness"),
        F.max("song_hotttnesss").alias("songHotness"),
        F.max("tempo").alias("tempo"),
        F.max("year").alias("year"),
    ).select("songId", "artistName", "title", "duration", "key", "keyConfidence",
             "loudness", "songHotness", "tempo", "year")


def dim_artists(songs: DataFrame) -> DataFrame:
    """One record per cleaned artist name with a hashed key and the maxima of its location."""
    cleaned = songs.select(
        F.coalesce(clean_name("artist_name"), F.lit("")).alias("artistName"),
        "artist_latitude", "artist_longitude", "artist_location")
    agg = cleaned.groupBy("artistName").agg(
        F.max("artist_latitude").alias("latitude"),
        F.max("artist_longitude").alias("longitude"),
        F.max("artist_location").alias("location"))
    return agg.select(F.md5("artistName").alias("artistKey"), "latitude", "longitude",
                      "location", "artistName")


def dim_locations(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Distinct places plays came from, named from the state lookup, with their latest landing.

    Unknown state codes become 'NA'; the key hashes the lookup's state name
    before that substitution, so all unknown codes at one place merge.
    """
    states = (state_codes.select(
        F.col("stateCode").alias("_code"), F.col("stateName").alias("_name")))
    joined = listens.select("city", "state", "lat", "lon", "processed_time").join(
        states, F.col("state") == F.col("_code"), "left")
    places = joined.groupBy("city", "_name", "_code", "lat", "lon").agg(
        F.max("processed_time").alias("processed_time"))
    return locations_from_places(places)


def locations_from_places(places: DataFrame) -> DataFrame:
    """Key and name the grouped places (city, _name, _code, lat, lon, processed_time)."""
    return places.select(
        surrogate_key(F.col("city"), F.col("_name"), double_text("lat"), double_text("lon"))
        .alias("locationKey"),
        "city",
        F.coalesce("_code", F.lit("NA")).alias("stateCode"),
        F.coalesce("_name", F.lit("NA")).alias("stateName"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "processed_time")


def dim_datetime(spark: SparkSession, start: _dt.datetime = CALENDAR_START,
                 hours: int = CALENDAR_HOURS, literal_weekend: bool = False) -> DataFrame:
    """Hourly calendar of ``hours`` rows from ``start``; a start without a zone is UTC."""
    start = start if start.tzinfo else start.replace(tzinfo=_dt.timezone.utc)
    date_hour = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp"))
    base = spark.range(hours).select(date_hour.alias("dateHour"))
    parts = calendar_parts("dateHour", literal_weekend)
    return base.select(date_key("dateHour").alias("dateKey"), "dateHour",
                       *[v.alias(k) for k, v in parts.items()])


@dataclass
class Dimensions:
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    locations: DataFrame
    calendar: DataFrame
    calendar_start: _dt.datetime = CALENDAR_START
    calendar_hours: int = CALENDAR_HOURS


def shared_dimensions(dims: Dimensions, folder: str | None = None) -> Dimensions:
    """Dimensions ready to be joined by the fact and the wide table.

    With ``folder`` each computed dimension is written once as a table there
    and read back, so the fact and the wide table do not rebuild it and a
    lost executor never replays its lineage; dimensions read from saved
    tables are used as they are.  Either way every dimension is a file-backed
    table whose size the planner knows: one under the broadcast threshold
    (``spark.sql.autoBroadcastJoinThreshold``) is broadcast, making its join
    map-side with no shuffle of the fact; a larger one gets a shuffle join,
    where adaptive execution splits hot keys.
    """
    if folder is None:
        return dims

    def written(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return Dimensions(users=written("dim_users", dims.users), songs=written("dim_songs", dims.songs),
                      artists=written("dim_artists", dims.artists),
                      locations=written("dim_locations", dims.locations), calendar=dims.calendar,
                      calendar_start=dims.calendar_start, calendar_hours=dims.calendar_hours)


def build_dimensions(spark: SparkSession, listens: DataFrame, songs: DataFrame,
                     state_codes: DataFrame, calendar_start: _dt.datetime = CALENDAR_START,
                     calendar_hours: int = CALENDAR_HOURS) -> Dimensions:
    return Dimensions(
        users=dim_users(listens), songs=dim_songs(songs), artists=dim_artists(songs),
        locations=dim_locations(listens, state_codes),
        calendar=dim_datetime(spark, calendar_start, calendar_hours),
        calendar_start=calendar_start, calendar_hours=calendar_hours)


def fact_streams(listens: DataFrame, dims: Dimensions) -> DataFrame:
    """Resolve each play to its calendar, user version, location, artist and song keys.

    Unmatched keys stay NULL.  A play valid for k user versions appears k times.
    The calendar key is computed from the play's hour (the calendar is a pure
    function of the hour), checked against the calendar's range.
    """
    start = F.lit(dims.calendar_start).cast("timestamp")
    end = F.timestamp_add("HOUR", F.lit(dims.calendar_hours), start)
    hour = F.date_trunc("hour", "ts")
    plays = listens.select(
        "ts", F.col("userId").alias("_uid"), F.to_date("ts").alias("_day"),
        F.col("city").alias("_city"), F.col("state").alias("_state"),
        F.col("lon").alias("_lon"), F.col("lat").alias("_lat"),
        clean_name("artist").alias("_artist"), clean_name("song").alias("_song"),
        F.when((hour >= start) & (hour < end), date_key(hour)).alias("dateKey"))

    users = dims.users.select(F.col("userId").alias("_u_id"), F.col("rowActivationDate").alias("_u_from"),
                              F.col("rowExpirationDate").alias("_u_to"), "userKey")
    plays = plays.join(users, (F.col("_uid") == F.col("_u_id")) & (F.col("_u_from") <= F.col("_day"))
                       & (F.col("_day") < F.col("_u_to")), "left")

    locations = dims.locations.select(
        F.col("city").alias("_l_city"), F.col("stateCode").alias("_l_state"),
        F.col("longitude").alias("_l_lon"), F.col("latitude").alias("_l_lat"), "locationKey")
    plays = plays.join(locations, (F.col("_city") == F.col("_l_city")) & (F.col("_state") == F.col("_l_state"))
                       & (F.col("_lon") == F.col("_l_lon")) & (F.col("_lat") == F.col("_l_lat")), "left")

    artists = dims.artists.select(F.col("artistName").alias("_a_name"), "artistKey")
    plays = plays.join(artists, F.col("_artist") == F.col("_a_name"), "left")

    songs = dims.songs.select(F.col("artistName").alias("_s_artist"), F.col("title").alias("_s_title"),
                              F.col("songId").alias("songKey"))
    plays = plays.join(songs, (F.col("_artist") == F.col("_s_artist")) & (F.col("_song") == F.col("_s_title")),
                       "left")
    return plays.select(*FACT_COLUMNS)


def wide_streams(fact: DataFrame, dims: Dimensions, keep_empty_versions: bool = False) -> DataFrame:
    """The fact joined to all five dimensions; a play with any NULL or unmatched key is absent.

    Only user versions with a non-empty validity interval join: a level that
    changed back and forth within one day leaves versions sharing one key,
    and joining all of them would repeat those plays.  ``keep_empty_versions``
    joins every version, repeats included.
    """
    users = dims.users
    if not keep_empty_versions:
        users = users.where(F.col("rowActivationDate") < F.col("rowExpirationDate"))
    users = users.select(
        F.col("userKey").alias("_uk"), "firstName", "lastName", "gender", "level", "userId",
        F.col("currentRow").alias("currentUserRow"))
    songs = dims.songs.select(F.col("songId").alias("_sk"), F.col("duration").alias("songDuration"),
                              "tempo", F.col("title").alias("songName"))
    locations = dims.locations.select(F.col("locationKey").alias("_lk"), "city",
                                      F.col("stateName").alias("state"), "latitude", "longitude")
    calendar = dims.calendar.select(F.col("dateKey").alias("_dk"), "hour", "dateHour", "dayOfMonth",
                                    "dayOfWeek")
    artists = dims.artists.select(F.col("artistKey").alias("_ak"), F.col("latitude").alias("artistLatitude"),
                                  F.col("longitude").alias("artistLongitude"), "artistName")
    wide = (fact.withColumnRenamed("ts", "timestamp")
            .join(calendar, F.col("dateKey") == F.col("_dk"))
            .join(artists, F.col("artistKey") == F.col("_ak"))
            .join(songs, F.col("songKey") == F.col("_sk"))
            .join(locations, F.col("locationKey") == F.col("_lk"))
            .join(users, F.col("userKey") == F.col("_uk")))
    return wide.select(*WIDE_COLUMNS)


def unmatched_fact_keys(fact: DataFrame) -> DataFrame:
    """Per key column, fact rows and rows whose key is NULL; plus 'any' for rows with a NULL key."""
    keys = ["dateKey", "userKey", "locationKey", "artistKey", "songKey"]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                      *[F.count_if(F.col(k).isNull()).alias(k) for k in keys],
                      F.count_if(any_null).alias("any"))
    pairs = ", ".join([f"'{k}', `{k}`" for k in keys + ["any"]])
    return counts.select(F.expr(f"stack({len(keys) + 1}, {pairs}) as (key_column, null_rows)"),
                         "fact_rows").select("key_column", F.col("fact_rows").cast("long"),
                                             F.col("null_rows").cast("long"))


def read_model_inputs(spark: SparkSession, data_dir: str):
    """The staging tables the models read: listens, song catalog and state lookup."""
    from encore.session import use_utc
    from encore.sources.tables import read_staging
    use_utc(spark)
    return (read_staging(spark, data_dir, "listen_events"), read_staging(spark, data_dir, "songs"),
            read_staging(spark, data_dir, "state_codes"))


def star_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Dimensions built from a data folder with default parameters, each written once."""
    from encore.session import new_run_folder
    return shared_dimensions(build_dimensions(spark, *read_model_inputs(spark, data_dir)),
                             folder=new_run_folder(spark, "dimensions"))


def star_from_dir(spark: SparkSession, data_dir: str):
    """Dimensions and fact built from a data folder with default parameters."""
    dims = star_dimensions(spark, data_dir)
    return dims, fact_streams(read_model_inputs(spark, data_dir)[0], dims)


def wide_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    dims, fact = star_from_dir(spark, data_dir)
    return wide_streams(fact, dims)


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User subscription history from the landed plays."""
    listens, _, _ = read_model_inputs(spark, data_dir)
    return dim_users(listens)


def dim_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated song catalog."""
    _, songs, _ = read_model_inputs(spark, data_dir)
    return dim_songs(songs)


def dim_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension from the catalog."""
    _, songs, _ = read_model_inputs(spark, data_dir)
    return dim_artists(songs)


def dim_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension from the landed plays and the state lookup."""
    listens, _, states = read_model_inputs(spark, data_dir)
    return dim_locations(listens, states)


def fact_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play fact with its five resolved keys."""
    return star_from_dir(spark, data_dir)[1]


def wide_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide reporting table, saved as a table and read back."""
    from encore.session import new_run_folder
    from encore.plans.store import WarehouseStore
    store = WarehouseStore(spark, new_run_folder(spark, "wide_streams"))
    return store.save("analytics", "wide_streams", wide_from_dir(spark, data_dir), by_day="timestamp")


def unmatched_fact_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-key counts of the play fact."""
    return unmatched_fact_keys(star_from_dir(spark, data_dir)[1])


def refresh_warehouse(spark: SparkSession, listens: DataFrame, songs: DataFrame,
                      state_codes: DataFrame, store, calendar_start: _dt.datetime = CALENDAR_START,
                      calendar_hours: int = CALENDAR_HOURS) -> DataFrame:
    """Rebuild every dimension, then the fact, then the wide table, each replaced in full.

    Each later step reads the saved versions of the tables before it, which
    also cuts the lineage between steps; the seven new versions are published
    together at the end.  Returns (table_name, rows).
    """
    built = build_dimensions(spark, listens, songs, state_codes, calendar_start, calendar_hours)
    mark = listens.agg(F.max("processed_time")).first()[0]
    with store.batch():
        saved = Dimensions(
            users=store.save("dim", "dim_users", built.users, mark=mark),
            songs=store.save("dim", "dim_songs", built.songs),
            artists=store.save("dim", "dim_artists", built.artists),
            locations=store.save("dim", "dim_locations", built.locations, mark=mark),
            calendar=store.save("dim", "dim_datetime", built.calendar),
            calendar_start=calendar_start, calendar_hours=calendar_hours)
        joinable = shared_dimensions(saved)
        fact = store.save("analytics", "fact_streams", fact_streams(listens, joinable), mark=mark, by_day="ts")
        wide = store.save("analytics", "wide_streams", wide_streams(fact, joinable), mark=mark, by_day="timestamp")
    tables = [("dim_users", saved.users), ("dim_songs", saved.songs), ("dim_artists", saved.artists),
              ("dim_locations", saved.locations), ("dim_datetime", saved.calendar),
              ("fact_streams", fact), ("wide_streams", wide)]
    counts = None
    for name, df in tables:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the warehouse from a data folder into a fresh store."""
    from encore.session import new_run_folder
    from encore.plans.store import WarehouseStore
    listens, songs, states = read_model_inputs(spark, data_dir)
    store = WarehouseStore(spark, new_run_folder(spark, "refresh_warehouse"))
    return refresh_warehouse(spark, listens, songs, states, store)
