"""Declared schemas: wire fields per topic, staging tables, lookups and metrics.

Every column is nullable; there are no keys or constraints.  Field order is
the order each topic declares, which is also the order of the landed tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.DoubleType(), T.BooleanType(), T.TimestampType())

TOPICS = ("listen_events", "page_view_events", "auth_events")

# Wire fields of each topic, in declared order: (name, type).  ``ts`` and
# ``registration`` are epoch milliseconds on the wire.
_PERSON_AND_PLACE = [
    ("level", S), ("itemInSession", I), ("city", S), ("zip", I), ("state", S),
    ("userAgent", S), ("lon", D), ("lat", D), ("userId", L), ("lastName", S),
    ("firstName", S), ("gender", S), ("registration", L),
]

WIRE_FIELDS = {
    "listen_events": [
        ("artist", S), ("song", S), ("duration", D), ("ts", L), ("sessionId", I),
        ("auth", S), *_PERSON_AND_PLACE,
    ],
    "page_view_events": [
        ("ts", L), ("sessionId", I), ("page", S), ("auth", S), ("method", S),
        ("status", I), *_PERSON_AND_PLACE, ("artist", S), ("song", S), ("duration", D),
    ],
    "auth_events": [
        ("ts", L), ("sessionId", I), *_PERSON_AND_PLACE, ("success", B),
    ],
}

# Topics whose artist and song text is repaired on the way in.
REPAIRED_TOPICS = ("listen_events", "page_view_events")

# Name of the session column in each staging table, and the type of userId.
SESSION_COLUMN = {"listen_events": "sessionid", "page_view_events": "sessionId",
                  "auth_events": "sessionId"}
STAGING_USER_ID_TYPE = {"listen_events": L, "page_view_events": I, "auth_events": I}

TIME_PARTS = ("year", "month", "day", "hour")
PARTITION_COLUMNS = ("year", "month", "day")


def staging_schema(topic: str) -> T.StructType:
    """Landed table shape: wire fields with ``ts`` as a timestamp, then time parts and processed_time."""
    fields = []
    for name, dtype in WIRE_FIELDS[topic]:
        if name == "ts":
            dtype = TS
        elif name == "sessionId":
            name = SESSION_COLUMN[topic]
        elif name == "userId":
            dtype = STAGING_USER_ID_TYPE[topic]
        fields.append(T.StructField(name, dtype, True))
    fields += [T.StructField(p, I, True) for p in TIME_PARTS]
    fields.append(T.StructField("processed_time", TS, True))
    return T.StructType(fields)


def parsed_schema(topic: str) -> T.StructType:
    """Batch-parsed message shape: partition, offset, then wire fields as declared."""
    return T.StructType(
        [T.StructField("part_no", I, True), T.StructField("msg_offset", L, True)]
        + [T.StructField(n, t, True) for n, t in WIRE_FIELDS[topic]])


TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("part_no", I, True),
    T.StructField("msg_offset", L, True),
    T.StructField("broker_ts", TS, True),
    T.StructField("value", T.BinaryType(), True),
])

SONGS = T.StructType([
    T.StructField("song_id", S, True), T.StructField("title", S, True),
    T.StructField("artist_name", S, True), T.StructField("duration", D, True),
    T.StructField("key", I, True), T.StructField("key_confidence", D, True),
    T.StructField("loudness", D, True), T.StructField("song_hotttnesss", D, True),
    T.StructField("tempo", D, True), T.StructField("year", I, True),
    T.StructField("artist_latitude", D, True), T.StructField("artist_longitude", D, True),
    T.StructField("artist_location", S, True),
])

STATE_CODES = T.StructType([
    T.StructField("stateCode", S, True), T.StructField("stateName", S, True),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("ts", TS, True), T.StructField("metric", S, True),
    T.StructField("labels", T.MapType(S, S, True), True), T.StructField("value", D, True),
])

LISTEN_EVENTS = staging_schema("listen_events")
PAGE_VIEW_EVENTS = staging_schema("page_view_events")
AUTH_EVENTS = staging_schema("auth_events")

TABLE_SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES,
    "listen_events": LISTEN_EVENTS,
    "page_view_events": PAGE_VIEW_EVENTS,
    "auth_events": AUTH_EVENTS,
    "songs": SONGS,
    "state_codes": STATE_CODES,
    "metric_samples": METRIC_SAMPLES,
}
