"""Streaming jobs land exactly what batch parsing gives, and aggregates equal batch counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore import schemas
from encore.sources.topics import enrich, parse_messages, read_messages
from encore.streaming import ingest


def _batch_landing(spark, folder, topic):
    parsed = parse_messages(read_messages(spark, folder), topic).drop("part_no", "msg_offset")
    return enrich(parsed, topic).drop("processed_time")


def test_listen_stream_equals_batch_parse(spark, sf0001):
    landed = ingest.ingest_listen_stream_job(spark, sf0001)
    assert landed.columns == schemas.staging_schema("listen_events").fieldNames()
    streamed = landed.drop("processed_time")
    batch = _batch_landing(spark, sf0001, "listen_events")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert landed.where(F.col("processed_time").isNull()).count() == 0


def test_multi_topic_counts(spark, sf0001):
    out = {r.topic: r for r in ingest.multi_topic_ingest_job(spark, sf0001).collect()}
    messages = read_messages(spark, sf0001)
    for topic in schemas.TOPICS:
        parsed = parse_messages(messages, topic).count()
        assert out[topic].landed_rows == parsed
        assert out[topic].messages == messages.where(F.col("topic") == topic).count()
        assert out[topic].skipped_messages == out[topic].messages - parsed


def test_discard_soak_counts_transformed_rows(spark, sf0001):
    out = {r.topic: r.transformed_rows for r in ingest.discard_sink_soak_job(spark, sf0001).collect()}
    messages = read_messages(spark, sf0001)
    assert out == {t: parse_messages(messages, t).count() for t in schemas.TOPICS}
