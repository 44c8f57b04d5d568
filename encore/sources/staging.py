"""The landed staging tables: reading them, by name too, and merging their small files.

Landing writes a folder per day and micro-batch, ``year/month/day/ingest_batch``.  A merge
copies the rows of each day that has new batches into few files beside them, in a batch
folder of its own, and then appends one line to the topic's merge log.  That line is the
switch: readers take a merged folder for the days that the newest merge naming them lists,
and skip the batches it replaced.  A merge stopped before its line is written has no
effect, and readers that began earlier still find every file.  Replaced folders are never
read again; the storage's own retention rules may remove them.

Messages may bring fields that no table declares.  A landing query that takes them stores
each as a text column of its own and names it in the topic's column list.  Files landed
before stay as they are, and their rows hold NULL there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.session import read_if_present

BATCH_PARTITION = "ingest_batch"
MERGED = "merged-"
#: Stored names of columns that messages brought, so that they never meet a partition column.
BROUGHT = "field_"
LOG = "sequence long, batch string, days array<string>, replaced map<string,string>"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Text of a row's day from its partition columns; empty for rows without a time.
DAY = "coalesce(concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), '')"
#: A landing query's batches share this beginning of their names; other names stand for themselves.
QUERY = f"regexp_replace({BATCH_PARTITION}, '[0-9]{{12}}$', '')"


@dataclass
class Merges:
    """What a topic's merge log says: days by the merge that holds them, and the last replaced batch per query."""

    days: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, str] = field(default_factory=dict)
    count: int = 0

    def visible(self) -> str:
        """SQL condition on the partition columns that keeps each landed row once."""
        def quoted(values) -> str:
            return ", ".join(f"'{v}'" for v in values)

        live = [f"{BATCH_PARTITION} not like '{MERGED}%'"]
        live += [f"not ({BATCH_PARTITION} between '{first}' and '{last}')" for first, last in self.replaced.items()]
        merged = [f"({BATCH_PARTITION} = '{batch}' and {DAY} in ({quoted(days)}))" for batch, days in self.days.items() if days]
        return " or ".join([f"({' and '.join(live)})", *merged])


def merges(spark: SparkSession, staging_root: str, topic: str) -> Merges:
    """The state after all merges of a topic.  Its log has a line per merge."""
    log = read_if_present(spark, f"{staging_root.rstrip('/')}/_merges/{topic}", LOG)
    found, seen = Merges(), set()
    if log is None:
        return found
    for line in sorted(log.collect(), key=lambda r: -r.sequence):
        found.days[line.batch] = [d for d in line.days if d not in seen]
        seen.update(line.days)
        for query, last in line.replaced.items():
            found.replaced[query] = max(last, found.replaced.get(query, last))
        found.count = max(found.count, line.sequence)
    return found


def added_columns(spark: SparkSession, staging_root: str, topic: str) -> list[str]:
    """Names of the columns that messages brought to the topic's table, in order."""
    named = read_if_present(spark, f"{staging_root.rstrip('/')}/_columns/{topic}", "name string")
    return [] if named is None else sorted(r["name"] for r in named.distinct().collect())


def add_columns(spark: SparkSession, staging_root: str, topic: str, names: set[str]) -> list[str]:
    """Add the columns that the topic's table lacks; returns all that messages brought."""
    known = added_columns(spark, staging_root, topic)
    new = sorted(names - set(known))
    if new:
        (spark.createDataFrame([(n,) for n in new], "name string").coalesce(1)
         .write.mode("append").parquet(f"{staging_root.rstrip('/')}/_columns/{topic}"))
    return sorted(known + new)


def _batches(spark: SparkSession, staging_root: str, topic: str) -> DataFrame:
    """All rows in the topic's folders, replaced ones too, with the batch partition."""
    path = f"{staging_root.rstrip('/')}/{topic}"
    schema = schemas.staging_schema(topic)
    for name in added_columns(spark, staging_root, topic):
        schema = schema.add(BROUGHT + name, "string")
    schema = schema.add(BATCH_PARTITION, "string")
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(schema.fieldNames())


def read_landed(spark: SparkSession, staging_root: str, topic: str) -> DataFrame:
    """The landed staging table of a topic, in the staging shape, then the columns that messages brought."""
    rows = _batches(spark, staging_root, topic).where(merges(spark, staging_root, topic).visible()).drop(BATCH_PARTITION)
    return rows.withColumnsRenamed({BROUGHT + name: name for name in added_columns(spark, staging_root, topic)})


def merge_days(spark: SparkSession, staging_root: str, topic: str, finished: bool = False) -> bool:
    """Merge the files of every day that has newly landed batches; whether there were any.

    No row changes.  The newest batch of each landing query waits for the next merge, since
    the query may still repeat it after a stop; ``finished`` says that all queries came to
    their end, and merges these batches too.  Landing may go on meanwhile, but only one
    merge of a topic may run at a time.  File sizes follow
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    state = merges(spark, staging_root, topic)
    rows = _batches(spark, staging_root, topic).where(state.visible())
    numbered = F.col(BATCH_PARTITION).rlike("-[0-9]{12}$")
    live = (rows.where(f"{BATCH_PARTITION} not like '{MERGED}%'")
            .select(BATCH_PARTITION, F.expr(QUERY).alias("query"), F.expr(DAY).alias("day_text"), numbered.alias("numbered")).distinct())
    newest = (live.where(F.col("numbered") & F.lit(not finished))
              .groupBy("query").agg(F.max(BATCH_PARTITION).alias("newest")))
    settled = live.join(newest, "query", "left").where(f"newest is null or {BATCH_PARTITION} < newest")
    replaced = {r["query"]: r["last"] for r in settled.groupBy("query").agg(F.max(BATCH_PARTITION).alias("last")).collect()}
    if not replaced:
        return False
    days = sorted(r.day_text for r in settled.select("day_text").distinct().collect())
    batch = f"{MERGED}{uuid.uuid4().hex}"
    taken = " or ".join([f"{BATCH_PARTITION} like '{MERGED}%'",
                         *(f"{BATCH_PARTITION} between '{first}' and '{last}'" for first, last in replaced.items())])
    (rows.where(F.expr(DAY).isin(days)).where(taken).withColumn(BATCH_PARTITION, F.lit(batch))
     .hint("rebalance", *schemas.PARTITION_COLUMNS)
     .write.mode("append").partitionBy(*schemas.PARTITION_COLUMNS, BATCH_PARTITION).parquet(f"{staging_root.rstrip('/')}/{topic}"))
    (spark.createDataFrame([(state.count + 1, batch, days, replaced)], LOG).coalesce(1)
     .write.mode("append").parquet(f"{staging_root.rstrip('/')}/_merges/{topic}"))
    return True


def create_staging_tables(spark: SparkSession, staging_root: str, database: str = "staging") -> list[str]:
    """Make the three event tables readable by name, as ``<database>.<topic>``; returns the names.

    Each is a view of the topic's folder with the declared columns and types, then the
    columns that messages brought.  It shows every landed row, new batches at once, and
    needs no partition to be registered.  Running this again changes no row; it lets the
    view read merged files after a merge, and show columns that came since.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for topic in schemas.TOPICS:
        path = f"{staging_root.rstrip('/')}/{topic}"
        schema = schemas.staging_schema(topic)
        stored = [f.name for f in schema.fields if f.name not in schemas.PARTITION_COLUMNS]
        # An empty file makes the folder readable before anything has landed.
        no_day = "/".join(f"{c}={NO_VALUE}" for c in schemas.PARTITION_COLUMNS)
        brought = added_columns(spark, staging_root, topic)
        empty = spark.createDataFrame([], schema).select(*stored, *(F.lit("").alias(BROUGHT + name) for name in brought))
        empty.write.mode("ignore").parquet(f"{path}/{no_day}/{BATCH_PARTITION}=created{len(brought) or ''}")
        columns = ", ".join([*(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields),
                             *(f"`{BROUGHT}{name}` AS `{name}`" for name in brought)])
        # Files differ in their columns once messages brought some.
        options = "WITH ('mergeSchema' = 'true') " if brought else ""
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{topic}` AS SELECT {columns} FROM parquet.`{path}` {options}"
                  f"WHERE {merges(spark, staging_root, topic).visible()}")
        names.append(f"{database}.{topic}")
    return names


def filled_columns(spark: SparkSession, staging_root: str, tables: dict[str, str]) -> DataFrame:
    """Every column of the staging ``tables`` (topic: name), whether messages brought it, and its rows with a value."""
    out = None
    for topic, name in tables.items():
        brought, rows = set(added_columns(spark, staging_root, topic)), spark.table(name)
        columns = F.array(*(F.struct(F.lit(c.lower()).alias("column_name"), F.lit(c in brought).alias("added"),
                                     F.count(f"`{c}`").alias("filled")) for c in rows.columns))
        part = rows.agg(columns.alias("columns")).select(F.lit(topic).alias("table_name"), F.inline("columns"))
        out = part if out is None else out.unionByName(part)
    return out


def day_sizes(spark: SparkSession, staging_root: str, topics=schemas.TOPICS) -> DataFrame:
    """Rows and data files of every day (null: rows without a time) of the staging tables."""
    parts = [read_landed(spark, staging_root, topic)
             .select(F.lit(topic).alias("table_name"), F.to_date("ts").alias("day"), F.input_file_name().alias("file"))
             .groupBy("table_name", "day").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
             for topic in topics]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

