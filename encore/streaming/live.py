"""Wide plays as they arrive, without waiting for the next warehouse refresh.

Each play of the listen topic is parsed and repaired as landing does it, and joined to
the warehouse's dimensions by the same code that builds the fact and the wide table.
The joins hold no state, so a play may be late by any time.  Spark's file sink lists the
files of each finished batch once, so a stop neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.warehouse import Dimensions, fact_streams, star_dimensions, wide_streams
from encore.session import new_run_folder, table_path, use_utc
from encore.sources.topics import read_messages, topic_stream
from encore.streaming.ingest import transform_topic


def live_wide_plays(messages: DataFrame, dims: Dimensions) -> DataFrame:
    """Wide rows of the listen messages in ``messages``, a table or a stream.

    A play without a match in one of the dimensions gives no row.
    """
    plays = transform_topic(messages.where(F.col("topic") == "listen_events"), "listen_events")
    return wide_streams(fact_streams(plays, dims), dims)


def start_live_wide_plays(spark: SparkSession, source: dict, dims: Dimensions, target: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append the wide rows of arriving plays to the Parquet table ``target``.

    ``source`` is that of :func:`topic_stream`.  The dimensions are those of the start: to
    take over those of a new refresh, stop the query and start it again with them on the
    same checkpoint.
    """
    return (live_wide_plays(topic_stream(spark, source), dims).writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def live_wide_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the listen backlog as a stream, with the dimensions of the landed plays."""
    use_utc(spark)
    folder = new_run_folder(spark, "live_wide_plays")
    dims = star_dimensions(spark, data_dir)
    query = start_live_wide_plays(spark, {"path": table_path(data_dir, "topic_messages")}, dims, f"{folder}/wide",
                                  f"{folder}/_checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(live_wide_plays(read_messages(spark, data_dir), dims).schema).parquet(f"{folder}/wide")
