"""Topic messages: parsing, quarantine, text repair and backlog summaries.

A message lands when its value is UTF-8 text of one JSON object.  It is
parsed into a string map (so quoted numbers and booleans convert, and the two
spellings of the session key can both be looked up), then each declared field
is looked up by its exact key and converted with ``try_cast``: anything that
does not convert becomes NULL and never fails the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from encore import schemas
from encore.functions.columns import epoch_millis_to_timestamp
from encore.functions.text_repair import repair_text_column
from encore.session import read_table, spread, use_utc


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def typed(text: Column, dtype: str | DataType) -> Column:
    """Text as ``dtype``, NULL where it does not convert.

    ``12.0`` and ``1.7e12`` are whole numbers; only ``true`` and ``false`` in any case are booleans.
    """
    dtype = dtype if isinstance(dtype, str) else dtype.simpleString()
    if dtype not in ("boolean", "int", "bigint", "double"):
        return text.try_cast(dtype)
    # As a lambda the conversion looks its text up once.
    return F.transform(F.array(text), lambda t: _converted(t, dtype))[0]


def _converted(text: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return F.when(F.lower(F.trim(text)).isin("true", "false"), text.try_cast(dtype))
    number = F.when(text.rlike(NUMBER), F.trim(text))
    if dtype == "double":
        return number.try_cast("double")
    exact = number.try_cast("decimal(38,10)")
    return F.coalesce(number.try_cast(dtype), F.when(exact == F.floor(exact), exact.try_cast(dtype)))


def message_text(value: Column) -> Column:
    """The message value as text, NULL unless it is valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def message_objects(value: Column) -> Column:
    """The message as an array of one string map, empty unless it is exactly one JSON object.

    The parser stops after the first value, so the text is put into an array
    before a marker object: only one complete object leaves the marker second.
    """
    array = F.concat(F.lit("["), message_text(value), F.lit(',{"~":"1"}]'))
    parsed = F.from_json(array, "array<map<string,string>>", STRICT_JSON)

    def is_one(p: Column) -> Column:
        return ((F.size(p) == 2) & F.try_element_at(p, F.lit(2))["~"].eqNullSafe("1")
                & F.try_element_at(p, F.lit(1)).isNotNull())

    # The parsed value is named once, so each message is parsed once.
    return F.transform(F.filter(F.array(parsed), is_one), lambda p: p[0])


def message_map(value: Column) -> Column:
    """The message as a string map, NULL unless it is exactly one JSON object."""
    return F.try_element_at(message_objects(value), F.lit(1))


def is_malformed(value: Column) -> Column:
    """True for a message that is not a JSON object (NULL value included)."""
    return message_map(value).isNull()


def field_columns(topic: str, m: Column) -> list[Column]:
    """Typed wire fields of ``topic`` looked up in the parsed map ``m``."""
    cols = []
    for name, dtype in schemas.WIRE_FIELDS[topic]:
        raw = m[name]
        if name == "sessionId":
            raw = F.coalesce(m["sessionId"], m["sessionid"])
        cols.append(typed(raw, dtype).alias(name))
    return cols


def unknown_fields(topic: str, m: Column) -> Column:
    """Fields of the parsed map ``m`` that the topic's staging table does not declare.

    An array of (name, value), names in lower case.  Keys with other characters than
    ASCII letters, digits and underscores are no column names and are left out.  Values are
    JSON text, with fractions as doubles are written; a JSON null is NULL.
    """
    declared = [f.name.lower() for f in schemas.staging_schema(topic).fields]
    named = F.filter(F.map_entries(m), lambda e: e["key"].rlike(r"\A[A-Za-z0-9_]+\z") & ~F.lower(e["key"]).isin(declared))
    return F.transform(named, lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))


def unknown_names(messages: DataFrame, topic: str) -> set[str]:
    """Names of all fields that one topic's messages bring beside the declared ones.  Nothing else of them is converted."""
    brought = F.transform(message_objects(F.col("value")), lambda m: unknown_fields(topic, m)["name"])
    names = messages.where(F.col("topic") == topic).select(F.explode(F.flatten(brought)).alias("name"))
    return {r["name"] for r in names.distinct().collect()}


def parse_messages(messages: DataFrame, topic: str, keep=(), unknown: str | None = None) -> DataFrame:
    """Parse one topic's messages into (part_no, msg_offset, declared fields, columns to ``keep``).

    ``unknown`` names a further column for the fields that are not declared.
    """
    def fields(m: Column) -> Column:
        others = [unknown_fields(topic, m).alias(unknown)] if unknown else []
        return F.struct(*field_columns(topic, m), *others)

    # Each message is parsed once; a filter on the parsed map would parse it again.
    parsed = (messages.where(F.col("topic") == topic)
              .select("part_no", "msg_offset", *keep, F.inline(F.transform(message_objects(F.col("value")), fields))))
    names = [name for name, _ in schemas.WIRE_FIELDS[topic]]
    return parsed.select("part_no", "msg_offset", *names, *keep, *([unknown] if unknown else []))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that ingestion skips: NULL, not UTF-8, broken JSON or not an object."""
    return (messages.where(is_malformed(F.col("value")))
            .select("topic", "part_no", "msg_offset", "value"))


def repaired_text(messages: DataFrame) -> DataFrame:
    """Artist and song after repair for parsed listen and page-view messages."""
    parts = []
    for topic in schemas.REPAIRED_TOPICS:
        p = parse_messages(messages, topic)
        parts.append(p.select(F.lit(topic).alias("topic"), "part_no", "msg_offset",
                              repair_text_column("artist").alias("artist"),
                              repair_text_column("song").alias("song")))
    return parts[0].unionByName(parts[1])


def backlog_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset and broker-time ranges, malformed count."""
    return (messages.groupBy("topic", "part_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.count_if(is_malformed(F.col("value"))).cast("long").alias("malformed"),
    ))


def enrich_events(parsed: DataFrame, topic: str, processed_time: Column | None = None,
                  literal_event_time: bool = False, keep=()) -> DataFrame:
    """Parsed fields in the topic's sink shape: every field kept, text repaired for the
    listen and page-view topics, then ``ts_timestamp, year_, month_, day_, hour_,
    processed_time`` and the columns to ``keep`` appended (``ts`` stays epoch milliseconds).

    ``processed_time`` defaults to the current time at millisecond precision
    (one value per query or micro-batch); tests may inject a fixed value.
    ``literal_event_time`` reproduces the divided-by-1000 event-time bug (see
    :func:`epoch_millis_to_timestamp`).
    """
    if processed_time is None:
        processed_time = F.date_trunc("millisecond", F.current_timestamp())
    df = parsed
    if topic in schemas.REPAIRED_TOPICS:
        df = df.withColumns({"artist": repair_text_column("artist"),
                             "song": repair_text_column("song")})
    event_time = epoch_millis_to_timestamp("ts", literal_event_time)
    fields = [F.col(name) for name, _ in schemas.WIRE_FIELDS[topic]]
    return df.select(*fields, event_time.alias("ts_timestamp"), processed_time.alias("processed_time"), *keep).select(
        *fields, "ts_timestamp",
        F.year("ts_timestamp").alias("year_"), F.month("ts_timestamp").alias("month_"),
        F.dayofmonth("ts_timestamp").alias("day_"), F.hour("ts_timestamp").alias("hour_"), "processed_time", *keep)


def conform_staging(enriched: DataFrame, topic: str, keep=()) -> DataFrame:
    """Sink shape to the staging table shape: ``ts`` as the event time, parts without the
    underscore, the listen session column spelled ``sessionid``, declared types."""
    renamed = {"ts": "ts_timestamp", "year": "year_", "month": "month_", "day": "day_",
               "hour": "hour_", "sessionid": "sessionId"}
    target = schemas.staging_schema(topic)
    return enriched.select(*[F.col(renamed.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                             for f in target.fields], *keep)


def enrich(parsed: DataFrame, topic: str, processed_time: Column | None = None,
           literal_event_time: bool = False, keep=()) -> DataFrame:
    """Parsed fields straight to the staging shape (:func:`enrich_events`, then
    :func:`conform_staging`)."""
    return conform_staging(enrich_events(parsed, topic, processed_time, literal_event_time, keep), topic, keep)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained topic messages of a data folder, spread over the cluster's cores."""
    return spread(read_table(spark, data_dir, "topic_messages", schemas.TOPIC_MESSAGES))


def file_stream_path(path: str) -> str:
    """Path for Spark's file stream source: folders as they are; one file as a one-file glob.

    The file source lists folders, so a single backlog file is addressed by a
    glob whose only match is that file.
    """
    if path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def topic_stream(spark: SparkSession, source: dict) -> DataFrame:
    """Stream of (topic, part_no, msg_offset, broker_ts, value) from the earliest offset.

    ``source`` is either ``{"kafka.bootstrap.servers": ..., "subscribe": ...}``
    (plus any other Kafka options) or ``{"path": folder_or_file}`` for a
    folder of Parquet backlog files with the topic_messages shape.
    ``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger`` bound each micro-batch.
    """
    opts = dict(source)
    if "path" in opts:
        path = opts.pop("path")
        reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.parquet(file_stream_path(path))
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    for k, v in opts.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("part_no"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("broker_ts"), "value")


def parse_job(topic: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        use_utc(spark)
        return parse_messages(read_messages(spark, data_dir), topic)
    job.__name__ = f"parse_{topic}_job"
    job.__doc__ = f"Batch-parse every retained {topic} message, keeping partition and offset."
    return job


parse_listen_events_job = parse_job("listen_events")
parse_page_view_events_job = parse_job("page_view_events")
parse_auth_events_job = parse_job("auth_events")


def quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages ingestion skips to their own table and return them."""
    from encore.session import new_run_folder
    use_utc(spark)
    path = new_run_folder(spark, "quarantine") + "/quarantined_messages"
    quarantine_messages(read_messages(spark, data_dir)).write.parquet(path)
    return spark.read.schema("topic string, part_no int, msg_offset bigint, value binary").parquet(path)


def repair_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired artist and song text of parsed listen and page-view messages."""
    use_utc(spark)
    return repaired_text(read_messages(spark, data_dir))


def backlog_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per topic partition with its malformed-message count."""
    use_utc(spark)
    return backlog_summary(read_messages(spark, data_dir))
