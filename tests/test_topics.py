"""Topic parsing and text repair over every retained message, checked by brute force."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.text_repair import repair_string
from encore.session import spread
from encore.sources import topics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def _python_parse(value):
    """Plain-Python reading of one message: the JSON object, or None."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def test_repair_matches_python_on_every_message(spark, folder):
    messages = topics.read_messages(spark, folder)
    raw = {}
    for r in messages.where(messages.topic.isin(list(schemas.REPAIRED_TOPICS))).collect():
        obj = _python_parse(r.value)
        if obj is not None:
            raw[(r.topic, r.part_no, r.msg_offset)] = obj
    got = {(r.topic, r.part_no, r.msg_offset): (r.artist, r.song)
           for r in topics.repaired_text(messages).collect()}
    assert set(got) == set(raw)
    for key, (artist, song) in got.items():
        obj = raw[key]
        for name, value in (("artist", artist), ("song", song)):
            source = obj.get(name)
            source = None if source is None else (source if isinstance(source, str) else json.dumps(source))
            assert value == repair_string(source), (key, name, source, value)


def test_quarantine_and_parse_split_every_message(spark, folder):
    messages = topics.read_messages(spark, folder)
    total = messages.count()
    bad = topics.quarantine_messages(messages).count()
    good = sum(topics.parse_messages(messages, t).count() for t in schemas.TOPICS)
    other = messages.where(~messages.topic.isin(list(schemas.TOPICS))).count()
    other_bad = topics.quarantine_messages(messages.where(~messages.topic.isin(list(schemas.TOPICS)))).count()
    assert good + bad - other_bad + other == total


def test_sink_shape_then_staging_shape(spark, sf0001):
    from pyspark.sql import functions as F
    parsed = topics.parse_messages(topics.read_messages(spark, sf0001), "auth_events").drop(
        "part_no", "msg_offset")
    fixed = F.lit("2025-04-01 00:00:00").cast("timestamp")
    sink = topics.enrich_events(parsed, "auth_events", processed_time=fixed)
    assert sink.columns == [n for n, _ in schemas.WIRE_FIELDS["auth_events"]] + [
        "ts_timestamp", "year_", "month_", "day_", "hour_", "processed_time"]
    staged = topics.conform_staging(sink, "auth_events")
    assert staged.schema == schemas.staging_schema("auth_events")
    row = staged.where(F.col("ts").isNotNull()).first()
    assert (row.year, row.month) == (row.ts.year, row.ts.month)


def test_each_message_is_parsed_once(spark):
    rows = [("auth_events", 0, 0, None, bytearray(b'{"ts":1,"userId":"7"}')), ("auth_events", 0, 1, None, bytearray(b"null"))]
    parsed = topics.parse_messages(spark.createDataFrame(rows, schemas.TOPIC_MESSAGES), "auth_events")
    assert [(r.ts, r.userId) for r in parsed.collect()] == [(1, 7)]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_names_of_unknown_fields_need_no_conversion(spark):
    rows = [("auth_events", 0, n, None, bytearray(v)) for n, v in enumerate([b'{"TS":1,"Plan":null,"a b":2}', b'{"plan":3}', b"[]"])]
    assert topics.unknown_names(spark.createDataFrame(rows, schemas.TOPIC_MESSAGES), "auth_events") == {"plan"}


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    """Spark cuts a file into a piece per core, of which one gets all rows of a row group."""
    path, cost = str(tmp_path / "backlog"), "spark.sql.files.openCostInBytes"
    spark.range(100_000).coalesce(1).write.parquet(path)
    usual = spark.conf.get(cost)
    spark.conf.set(cost, "1")
    try:
        df = spread(spark.read.parquet(path))
        used = df.select(F.spark_partition_id().alias("part")).distinct().count()
    finally:
        spark.conf.set(cost, usual)
    assert used == spark.sparkContext.defaultParallelism
