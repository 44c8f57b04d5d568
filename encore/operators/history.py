"""Type-2 history: runs of a tracked value per identity.

The run computation is a gaps-and-islands scan: within an identity, ordered
by event time, a row opens a run when its tracked value differs from the
previous row's; the run number of a row counts the run starts at or before
its time.  A plain window over each identity would put every row of a hot
identity (one account can hold a large share of all plays) into one task, so
the scan is done in two levels:

1. rows are cut into fixed time chunks per identity; a window over
   ``(identity, chunk)`` finds run starts inside each chunk.  After the
   distinct step a chunk holds at most one row per (millisecond, value,
   extra key), so its size is bounded by the chunk length, not the data;
2. one summary row per chunk (first value, last value, starts inside) goes
   through a window over the identity, which supplies each chunk's previous
   value and the starts before it.  The summary is bounded by the time span.

The result is joined back per chunk, so no task ever holds an identity's
whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk key standing for "no event time": sorts before every real chunk.
_NO_TIME_CHUNK = -(2 ** 63)
OPEN_END = _dt.date(9999, 12, 31)


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def value_runs(df: DataFrame, identity: list[str], tracked: str, ts: str,
               extra_keys: list[str] = (), chunk_seconds: int = 60,
               first_value: str = "NA") -> DataFrame:
    """Runs of ``tracked`` per identity.

    Rows are ordered by (ts, tracked), NULLs first; NULL identities group
    together.  A row starts a run if its value differs from the previous row's
    (``first_value`` before the first row); a NULL on either side starts
    nothing.  A row's run number counts starts among rows with ts at or before
    its ts (NULL ts earliest).

    Returns one row per (identity, extra keys, tracked value, run number):
    ``_ident`` (struct of the identity columns), the extra keys, ``tracked``,
    ``run`` and ``first_ts`` (the earliest ts of the group).
    """
    ident = F.struct(*[F.col(c) for c in identity]).alias("_ident")
    chunk_micros = int(chunk_seconds) * 1_000_000
    chunk = F.coalesce(F.floor(F.unix_micros(ts) / F.lit(chunk_micros)).cast("long"),
                       F.lit(_NO_TIME_CHUNK).cast("long"))
    events = df.select(ident, F.col(tracked).alias("_v"), F.col(ts).alias("_ts"),
                       *[F.col(c) for c in extra_keys], chunk.alias("_chunk"))
    # One shuffle on (identity, chunk) serves both the distinct and the chunk window;
    # replays are a small share of rows, so a map-side distinct would save little.  Rows
    # without a time are all in one chunk, so they are made distinct before they meet there.
    rows = (events.where(F.col("_ts").isNotNull()).unionByName(events.where(F.col("_ts").isNull()).distinct())
            .repartition("_ident", "_chunk")
            .distinct())

    in_chunk = Window.partitionBy("_ident", "_chunk").orderBy(_asc("_ts"), _asc("_v"))
    upto_time = (Window.partitionBy("_ident", "_chunk").orderBy(_asc("_ts"))
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_rn", F.row_number().over(in_chunk))
    rows = rows.withColumn(
        "_start", F.when((F.col("_rn") > 1) & (F.lag("_v").over(in_chunk) != F.col("_v")), 1).otherwise(0))
    rows = rows.withColumn("_starts_upto", F.sum("_start").over(upto_time))

    chunks = rows.groupBy("_ident", "_chunk").agg(
        F.min_by("_v", "_rn").alias("_first_v"),
        F.max_by("_v", "_rn").alias("_last_v"),
        F.sum("_start").alias("_inner_starts"),
    )
    by_identity = Window.partitionBy("_ident").orderBy("_chunk")
    chunks = chunks.withColumn(
        "_first_start",
        F.when(F.lag("_last_v", 1, first_value).over(by_identity) != F.col("_first_v"), 1).otherwise(0))
    chunks = chunks.withColumn("_chunk_starts", F.col("_first_start") + F.col("_inner_starts"))
    chunks = chunks.withColumn(
        "_base", F.coalesce(F.sum("_chunk_starts").over(
            by_identity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_first_start"))

    numbered = rows.join(chunks.select("_ident", "_chunk", "_base"), ["_ident", "_chunk"])
    numbered = numbered.withColumn("run", (F.col("_base") + F.col("_starts_upto")).cast("long"))
    return (numbered.groupBy("_ident", *extra_keys, F.col("_v").alias(tracked), "run")
            .agg(F.min("_ts").alias("first_ts")))
