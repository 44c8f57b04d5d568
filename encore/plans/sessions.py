"""Session reporting: one row per session over all event tables, and listeners at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore import schemas
from encore.plans.store import WarehouseStore
from encore.session import new_run_folder, use_utc
from encore.sources.tables import read_staging

LONGEST_PLAY = 86_400
COUNTS = {"listen_events": "plays", "page_view_events": "page_views", "auth_events": "logins"}


def wide_sessions(events: dict[str, DataFrame]) -> DataFrame:
    """One row per session id in any event table; ``events`` maps each topic to its table.

    Deliveries of one event, equal in (userId, itemInSession, ts), count once.  The user is
    that of the earliest row with a user, so logged-out views belong to the session's user.
    All steps are partial aggregates: by event, by instant, then by session.
    """
    rows = None
    for topic in schemas.TOPICS:
        session = next(c for c in events[topic].columns if c.lower() == "sessionid")
        failed = F.col("success") == F.lit(False) if topic == "auth_events" else F.lit(False)
        part = events[topic].where(F.col(session).isNotNull()).select(
            F.col(session).alias("sessionId"), F.lit(COUNTS[topic]).alias("kind"), F.col("userId").cast("long").alias("userId"),
            "itemInSession", "ts", "level", F.coalesce(failed, F.lit(False)).alias("failed"))
        rows = part if rows is None else rows.unionByName(part)
    single = rows.groupBy("sessionId", "kind", "userId", "itemInSession", "ts").agg(
        F.min("level").alias("level"), F.max("failed").alias("failed"))
    instants = single.groupBy("sessionId", "ts").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in COUNTS.values()],
        F.count_if("failed").alias("failed_logins"), F.min("userId").alias("userId"), F.min("level").alias("level"))

    def at(pick, value: str):
        return pick(F.when(F.col(value).isNotNull() & F.col("ts").isNotNull(), F.struct("ts", value)))[value]

    return instants.groupBy("sessionId").agg(
        at(F.min, "userId").alias("userId"), F.min("ts").alias("started"), F.max("ts").alias("ended"),
        *[F.sum(count).alias(count) for count in [*COUNTS.values(), "failed_logins"]],
        at(F.min, "level").alias("first_level"), at(F.max, "level").alias("last_level"))


def peak_listeners(listens: DataFrame) -> DataFrame:
    """The largest number of users who listened at one instant of each hour, and the first such instant.

    A play lasts from ``ts`` for its whole seconds, its end not included.  Plays are cut at
    full hours.  A user's overlapping pieces are merged within the hour, then each hour's
    starts and ends are added up in order.  After repeated instants are merged, an hour
    has at most one row per user and instant, and then one per instant.
    """
    plays = listens.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("duration").between(1, LONGEST_PLAY)).select(
        "userId", F.unix_micros("ts").alias("start"), (F.unix_micros("ts") + F.floor("duration") * 1_000_000).alias("end"))
    hour_long = 3_600_000_000
    hours = F.explode(F.sequence(F.expr(f"start div {hour_long}"), F.expr(f"(end - 1) div {hour_long}"))).alias("hour")
    pieces = (plays.select("userId", "start", "end", hours)
              .select("userId", "hour", F.greatest("start", F.col("hour") * hour_long).alias("start"),
                      F.least("end", (F.col("hour") + 1) * hour_long).alias("end"))
              .groupBy("userId", "hour", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("userId", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The part of a piece that no earlier piece of the user covers.
    fresh = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    changes = fresh.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("instant"), F.lit(-1).alias("change")))).alias("c")).select("hour", "c.*")
    running = Window.partitionBy("hour").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    listening = (changes.groupBy("hour", "instant").agg(F.sum("change").alias("change"))
                 .withColumn("listeners", F.sum("change").over(running)))
    best = listening.groupBy("hour").agg(F.max(F.struct("listeners", (-F.col("instant")).alias("before"))).alias("b"))
    return best.select(F.timestamp_micros(F.col("hour") * hour_long).alias("hour"), F.col("b.listeners").alias("peak"),
                       F.timestamp_micros(-F.col("b.before")).alias("peak_at"))


def wide_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table, saved in the warehouse."""
    use_utc(spark)
    store = WarehouseStore(spark, new_run_folder(spark, "wide_sessions"))
    return store.save("analytics", "wide_sessions", wide_sessions({t: read_staging(spark, data_dir, t) for t in schemas.TOPICS}))


def peak_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak of simultaneous listeners in every hour."""
    use_utc(spark)
    return peak_listeners(read_staging(spark, data_dir, "listen_events"))
