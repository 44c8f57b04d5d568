"""encore: a PySpark analytics engine for music-listening event data.

Raw topic messages are parsed, repaired and landed into staging tables by
Structured Streaming jobs; a star schema (play fact, user history, song,
artist, location and calendar dimensions) and a wide reporting table are
built from staging with DataFrame plans; dashboard, pipeline-health and
streaming-metric queries run on top.

Subpackages:
    functions  column expressions (name cleaning, surrogate keys, time parts, text repair)
    sources    table readers, topic parsing, lookup seeding, JDBC landing
    operators  reusable operators (type-2 history, dedup, quantiles, metric series)
    plans      warehouse models, incremental refresh, reports and metric panels
    streaming  topic ingestion and streaming aggregates
"""

__version__ = "0.1.0"
