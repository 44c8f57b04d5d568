"""Land topic messages into per-topic staging tables with Structured Streaming.

One streaming query reads every topic from the earliest offset and has one
checkpoint (one offset log).  Each micro-batch is routed by topic inside
``foreachBatch``: parsed, repaired and enriched by the same code as batch
parsing, then written to the topic's staging table partitioned by year,
month and day.

Restart safety: the writes of one micro-batch to three tables cannot be
atomic together, so each write is idempotent instead.  Every batch writes
under its own partition ``ingest_batch=<scope>-<batch id>`` with dynamic
partition overwrite; re-running a batch after a failure replaces exactly the
rows it wrote before.  Batch ids restart with a new checkpoint, so the scope
is derived from the checkpoint location.  Readers select the staging columns
and never see the batch partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.session import spread
from encore.sources.staging import BATCH_PARTITION, BROUGHT, add_columns, read_landed
from encore.sources.topics import enrich, parse_messages, topic_stream, unknown_names


def query_scope(spark: SparkSession, checkpoint: str) -> str:
    """Identity of the running query, which its checkpoint keeps across restarts.

    A new checkpoint at an old path is a new query, so its batches, numbered
    from 0 again, do not replace rows landed earlier.
    """
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(stored)["id"].replace("-", "")


def transform_topic(batch: DataFrame, topic: str, processed_time=None, unknown: str | None = None) -> DataFrame:
    """Parse, repair and enrich one topic's messages of a micro-batch into the staging shape.

    The landing time is ``processed_time``, else the batch's column of that name.
    ``unknown`` names a further column for the fields that the staging table does not declare.
    """
    if processed_time is None and "processed_time" in batch.columns:
        processed_time = F.col("processed_time")
    parsed = parse_messages(batch, topic, keep=[c for c in ("processed_time",) if c in batch.columns],
                            unknown=unknown)
    return enrich(parsed.drop("part_no", "msg_offset"), topic, processed_time, keep=[unknown] if unknown else [])


class TopicLanding:
    """``foreachBatch`` handler writing each topic of a micro-batch to its staging table.

    ``on_written(topic, batch_id)`` is called after each table write; it lets a
    caller observe progress (or stop the job at a chosen point).  With ``new_columns``,
    each field that a topic's table lacks becomes a text column of it; fields that differ
    only in case share one.  Names are gathered on the driver, as a table's columns are.
    """

    def __init__(self, staging_root: str, checkpoint: str, topics=schemas.TOPICS,
                 on_written: Callable[[str, int], None] | None = None, processed_time=None,
                 new_columns: bool = False):
        self.staging_root = staging_root.rstrip("/")
        self.checkpoint = checkpoint
        self.topics = list(topics)
        self.on_written = on_written
        self.processed_time = processed_time
        self.new_columns = new_columns

    def with_new_columns(self, batch: DataFrame, topic: str) -> DataFrame:
        """The topic's rows of a batch, with a column for every field that messages ever brought."""
        rows = transform_topic(batch, topic, self.processed_time, unknown="unknown")
        names = unknown_names(batch, topic)
        brought = add_columns(batch.sparkSession, self.staging_root, topic, names)

        def value(name: str):
            same = F.filter("unknown", lambda f: (f["name"] == name) & f["value"].isNotNull())
            return F.try_element_at(same, F.lit(1))["value"]

        return rows.select("*", *(value(name).alias(BROUGHT + name) for name in brought)).drop("unknown")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            tag = f"{query_scope(batch.sparkSession, self.checkpoint)}-{batch_id:012d}"
            for topic in self.topics:
                out = (self.with_new_columns(batch, topic) if self.new_columns
                       else transform_topic(batch, topic, self.processed_time))
                (out.withColumn(BATCH_PARTITION, F.lit(tag)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*schemas.PARTITION_COLUMNS, BATCH_PARTITION)
                 .parquet(f"{self.staging_root}/{topic}"))
                if self.on_written is not None:
                    self.on_written(topic, batch_id)
        finally:
            batch.unpersist()


def start_ingest(spark: SparkSession, source: dict, staging_root: str, checkpoint: str,
                 topics=schemas.TOPICS, trigger: dict | None = None,
                 on_written: Callable[[str, int], None] | None = None,
                 query_name: str | None = None, new_columns: bool = False) -> StreamingQuery:
    """Start the multi-topic landing query and return its handle.

    ``source`` is passed to :func:`topic_stream` (Kafka options or a backlog
    folder).  ``trigger`` defaults to a 10-second processing-time trigger;
    ``{"availableNow": True}`` drains what is available and stops.  ``new_columns``
    lets fields that the staging tables do not declare become columns of them.
    """
    # The stream's clock stands still within a batch, also when the batch is repeated after a stop.
    stream = (topic_stream(spark, source).where(F.col("topic").isin(list(topics)))
              .withColumn("processed_time", F.date_trunc("millisecond", F.current_timestamp())))
    handler = TopicLanding(staging_root, checkpoint, topics, on_written, new_columns=new_columns)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def landing_summary(spark: SparkSession, messages: DataFrame, staging_root: str,
                    topics=schemas.TOPICS) -> DataFrame:
    """Per topic present in the input: messages, rows landed, and messages skipped."""
    per_topic = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    landed = None
    for topic in topics:
        try:
            n = read_landed(spark, staging_root, topic).agg(F.count(F.lit(1)).alias("landed_rows"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            n = spark.range(1).select(F.lit(0).cast("long").alias("landed_rows"))
        part = n.select(F.lit(topic).alias("topic"), "landed_rows")
        landed = part if landed is None else landed.unionByName(part)
    out = per_topic.join(landed, "topic", "left").fillna(0, ["landed_rows"])
    return out.select("topic", "messages", "landed_rows",
                      (F.col("messages") - F.col("landed_rows")).alias("skipped_messages"))


def discard_soak(spark: SparkSession, source: dict, checkpoint: str,
                 topics=schemas.TOPICS, trigger: dict | None = None) -> tuple[StreamingQuery, dict]:
    """Run the full per-topic transform on a stream into the no-op sink, counting rows.

    Returns the query handle and a dict topic -> rows transformed, which fills
    in as micro-batches complete (counts come from observed metrics).
    """
    counts = {t: 0 for t in topics}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            for topic in topics:
                obs = Observation(f"{topic}_{batch_id}")
                out = transform_topic(batch, topic).observe(obs, F.count(F.lit(1)).alias("rows"))
                out.write.format("noop").mode("overwrite").save()
                counts[topic] += int(obs.get["rows"])
        finally:
            batch.unpersist()

    stream = topic_stream(spark, source).where(F.col("topic").isin(list(topics)))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    return query, counts


def _backlog_source(data_dir: str, **options) -> dict:
    from encore.session import table_path
    return {"path": table_path(data_dir, "topic_messages"), **options}


def _run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from encore.session import new_run_folder
    root = new_run_folder(spark, name)
    return f"{root}/staging", f"{root}/_checkpoints/{name}"


def _ingest_topic_job(topic: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        from encore.session import use_utc
        use_utc(spark)
        staging, checkpoint = _run_folders(spark, f"ingest_{topic}")
        query = start_ingest(spark, _backlog_source(data_dir), staging, checkpoint, topics=[topic],
                             trigger={"availableNow": True})
        query.awaitTermination()
        return read_landed(spark, staging, topic)
    job.__name__ = f"ingest_{topic}_job"
    job.__doc__ = f"Stream the {topic} backlog from the earliest offset into its staging table."
    return job


ingest_listen_stream_job = _ingest_topic_job("listen_events")
ingest_page_view_stream_job = _ingest_topic_job("page_view_events")
ingest_auth_stream_job = _ingest_topic_job("auth_events")


def multi_topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three topics with one query and one checkpoint; report per-topic counts."""
    from encore.session import use_utc
    from encore.sources.topics import read_messages
    use_utc(spark)
    staging, checkpoint = _run_folders(spark, "multi_topic_ingest")
    query = start_ingest(spark, _backlog_source(data_dir), staging, checkpoint,
                         trigger={"availableNow": True})
    query.awaitTermination()
    return landing_summary(spark, read_messages(spark, data_dir), staging)


def discard_sink_soak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every topic of the backlog into the no-op sink; rows per topic."""
    from encore.session import use_utc
    from encore.sources.topics import read_messages
    use_utc(spark)
    _, checkpoint = _run_folders(spark, "discard_sink_soak")
    query, counts = discard_soak(spark, _backlog_source(data_dir), checkpoint,
                                 trigger={"availableNow": True})
    query.awaitTermination()
    observed = spark.createDataFrame(sorted(counts.items()), "topic string, transformed_rows bigint")
    present = read_messages(spark, data_dir).select("topic").distinct()
    return present.join(observed, "topic", "left").fillna(0, ["transformed_rows"])
