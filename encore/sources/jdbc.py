"""Land topic micro-batches into relational database tables over JDBC, exactly once per batch.

Spark has no streaming JDBC sink, so the landing query's ``foreachBatch``
writes each topic's rows with the batch JDBC writer.  Every row carries its
batch tag (``ingest_batch``); before appending, a batch deletes the rows of
its own tag, so a batch retried after a failure (even one that appended part
of its rows) replaces them instead of adding to them.  Connection settings
and credentials come from the caller; nothing is read from code or the
environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.session import spread
from encore.streaming.ingest import BATCH_PARTITION, query_scope, transform_topic
from encore.sources.topics import topic_stream


class JdbcLanding:
    """``foreachBatch`` handler appending each topic to ``<prefix><topic>`` once per batch."""

    def __init__(self, url: str, properties: dict, checkpoint: str, topics=schemas.TOPICS,
                 table_prefix: str = "", batch_size: int = 1000):
        self.url = url
        self.properties = dict(properties)
        self.checkpoint = checkpoint
        self.topics = list(topics)
        self.table_prefix = table_prefix
        self.batch_size = batch_size

    def table(self, topic: str) -> str:
        return f"{self.table_prefix}{topic}"

    def _delete_batch(self, spark: SparkSession, table: str, tag: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, str(v))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            found = False
            for name in (table, table.upper(), table.lower()):
                rs = meta.getTables(None, None, name, None)
                found = found or rs.next()
                rs.close()
            if not found:
                return
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {BATCH_PARTITION} = ?")
            stmt.setString(1, tag)
            stmt.executeUpdate()
            stmt.close()
        finally:
            conn.close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"{query_scope(spark, self.checkpoint)}-{batch_id:012d}"
        batch = spread(batch).persist()
        try:
            for topic in self.topics:
                rows = transform_topic(batch, topic).withColumn(BATCH_PARTITION, F.lit(tag))
                self._delete_batch(spark, self.table(topic), tag)
                rows.write.jdbc(self.url, self.table(topic), mode="append",
                                properties={**self.properties, "batchsize": str(self.batch_size)})
        finally:
            batch.unpersist()


def start_jdbc_landing(spark: SparkSession, source: dict, url: str, properties: dict,
                       checkpoint: str, topics=schemas.TOPICS, table_prefix: str = "",
                       trigger: dict | None = None) -> StreamingQuery:
    """Start landing the topics into database tables; returns the query handle."""
    stream = topic_stream(spark, source).where(F.col("topic").isin(list(topics)))
    handler = JdbcLanding(url, properties, checkpoint, topics, table_prefix)
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def database_row_counts(spark: SparkSession, url: str, properties: dict, topics=schemas.TOPICS,
                        table_prefix: str = "") -> DataFrame:
    """(topic, database_rows) read back from the database tables."""
    frames = [spark.read.jdbc(url, f"{table_prefix}{t}", properties=properties)
              .agg(F.count(F.lit(1)).alias("database_rows"))
              .select(F.lit(t).alias("topic"), "database_rows") for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
