"""No message stops a stream or lands by mistake, and no play is lost.  All messages are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from encore.functions.columns import double_text
from encore.functions.text_repair import repair_text_column
from encore.sources.topics import parse_messages
from encore.streaming.ingest import read_landed, start_ingest

BAD = ['{"ts":1}{"ts":2}', '{"ts":1} junk}', "{'ts':1}", '{"duration":NaN}', '{"ts":1},{"ts":2}', "[]", "null", "", None, '"x"', "{"]
GOOD = ['{"ts":1743000000000000000,"song":"far"}', '{"ts":1741000000000,"song":"CafÃ© "}', ' {"ts":"1.7e12","duration":"1.5d"} ',
        '{"zip":12.0,"duration":"2.5"}', "{}"]


def messages(spark, texts, start=0):
    rows = [("listen_events", 0, start + i, dt.datetime(2025, 3, 1), None if t is None else bytearray(t.encode()))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, broker_ts timestamp, value binary")


def test_exactly_one_object_is_parsed(spark):
    got = {r.msg_offset: r for r in parse_messages(messages(spark, BAD + GOOD), "listen_events").collect()}
    assert sorted(got) == list(range(len(BAD), len(BAD + GOOD)))
    rows = [got[i] for i in sorted(got)]
    assert rows[2].ts == 1_700_000_000_000 and rows[2].duration is None
    assert rows[3].zip == 12 and rows[3].duration == 2.5


def test_stream_survives_bad_messages_and_a_new_checkpoint(spark, tmp_path):
    source, staging, checkpoint = (str(tmp_path / n) for n in ("in", "staging", "ck"))
    messages(spark, BAD + GOOD).write.parquet(source)
    start_ingest(spark, {"path": source}, staging, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert read_landed(spark, staging, "listen_events").count() == len(GOOD)
    assert read_landed(spark, staging, "auth_events").count() == 0
    os.rename(checkpoint, checkpoint + "-old")
    other = str(tmp_path / "in2")
    messages(spark, GOOD[:1], 50).write.parquet(other)
    start_ingest(spark, {"path": other}, staging, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert read_landed(spark, staging, "listen_events").count() == len(GOOD) + 1


def test_repeated_batch_keeps_its_landing_time(spark, tmp_path):
    source, staging, checkpoint = (str(tmp_path / n) for n in ("in", "staging", "ck"))
    messages(spark, GOOD).write.parquet(source)
    seen = []

    def stop_once(topic, batch_id):
        seen.append(read_landed(spark, staging, "listen_events").select("processed_time").distinct().collect())
        if len(seen) == 1:
            raise RuntimeError("stopped for the test")

    query = start_ingest(spark, {"path": source}, staging, checkpoint, trigger={"availableNow": True}, on_written=stop_once)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    start_ingest(spark, {"path": source}, staging, checkpoint, trigger={"availableNow": True}, on_written=stop_once).awaitTermination()
    assert len(seen) == 4 and len(seen[0]) == 1 and all(times == seen[0] for times in seen)


def test_double_text_keeps_every_digit(spark):
    texts = {1.2345678901234567e-4: "0.00012345678901234567", -2.5e-7: "-0.00000025", 1e21: "1000000000000000000000.0",
             1.25e7: "12500000.0", 123456789.125: "123456789.125", -86.0012: "-86.0012", 30.0: "30.0", 0.0: "0.0", 1e-3: "0.001"}
    rows = spark.createDataFrame([(x,) for x in texts], "x double").select("x", double_text("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == texts


def test_repair_keeps_text_with_a_line_separator(spark):
    text = "naïve "
    assert spark.createDataFrame([(text,)], "t string").select(repair_text_column(F.col("t"))).first()[0] == text
