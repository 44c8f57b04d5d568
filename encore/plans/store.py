"""Versioned table store for the warehouse.

Each save writes a complete new version folder and only then records it in
an append-only manifest (``_manifest``), so readers of the previous version
are never disturbed and a table is never overwritten while it is being read.
Saves inside :meth:`WarehouseStore.batch` are published together by one
manifest append, so a refresh switches all its tables at once.
High-water marks of incremental builds live in the manifest too, apart from
the table data.  Saved tables are also registered in the session catalog as
``<schema>.<name>`` pointing at their current version, for SQL users.

A table may be kept by day: then each day has a version of its own, so a change
rewrites only its days, and readers of a range of days open only their files.
In the catalog such a table has a partition column ``event_day``, such as '2025-03-12';
rows without a time are in day 'none'.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("mark", T.TimestampType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("columns", T.StringType()),  # schema as JSON, for tables kept by day
    T.StructField("days", T.ArrayType(T.StringType())),  # days on which this version has rows
    T.StructField("replaces", T.ArrayType(T.StringType())),  # days that it replaces; NULL: all
])

DAY_PARTITION = "event_day"
NO_DAY = "none"
#: Rows of a day that share the first of these columns lie side by side in its files.  Much of
#: what they hold is the same, so the files, and shuffles of the rows read from them, stay small.
NEIGHBOURS = ("userKey", "userId")
#: Keys that are hashes in hexadecimal text.  They are shuffled as bytes, half as long.
HASHED = ("userKey", "artistKey", "locationKey")
#: A day may come to have this many files before its rows are brought together again.
FILES_PER_DAY = 8
_OTHER_TEXT = bytes(17)  # stands before text that is no hash, so that its bytes are never 16


def day_text(time: str) -> Column:
    """The UTC date of a time as text; 'none' where it is NULL."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit(NO_DAY))


def days_in(df: DataFrame, time: str) -> list[str]:
    """The days on which ``df`` has rows; at most one entry for each day of the calendar."""
    return sorted(r.day for r in df.select(day_text(time).alias("day")).distinct().collect())


def on_days(df: DataFrame, time: str, days: Iterable[str]) -> DataFrame:
    """Rows of the given days.  The range of times reaches the file scan."""
    days = sorted(days)
    dated = [d for d in days if d != NO_DAY]
    wanted = F.col(time).isNull() if NO_DAY in days else F.lit(False)
    if dated:
        first, last = (F.lit(d).cast("date") for d in (dated[0], dated[-1]))
        wanted = wanted | ((F.col(time) >= first.cast("timestamp")) & (F.col(time) < F.date_add(last, 1).cast("timestamp"))
                           & day_text(time).isin(dated))
    return df.where(wanted)


def _as_bytes(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(F.lit(_OTHER_TEXT), text.cast("binary")))


def _as_text(stored: Column) -> Column:
    return (F.when(F.octet_length(stored) == 16, F.lower(F.hex(stored)))
            .otherwise(F.substring(stored, len(_OTHER_TEXT) + 1, 2 ** 31 - 1).cast("string")))


def by_days(df: DataFrame, time: str, kept: DataFrame | None = None) -> DataFrame:
    """``df`` with its day, the rows of one day in few tasks, so that a day has few files; a large day is split again.

    ``kept`` are further rows, as a table kept by day holds them.  They are added where they
    are read, without a shuffle, unless their days have too many files by now.
    """
    if kept is not None and len(kept.inputFiles()) > FILES_PER_DAY * kept.select(day_text(time)).distinct().count():
        df, kept = df.unionByName(kept), None
    hashed = [c for c in HASHED if dict(df.dtypes).get(c) == "string"]
    moved = df.withColumns({DAY_PARTITION: day_text(time)} | {c: _as_bytes(F.col(c)) for c in hashed}).hint("rebalance", DAY_PARTITION)
    near = [c for c in NEIGHBOURS if c in df.columns][:1]
    rows = moved.withColumns({c: _as_text(F.col(c)) for c in hashed})
    if kept is not None:
        rows = rows.unionByName(kept.withColumn(DAY_PARTITION, day_text(time)))
    return rows.sortWithinPartitions(DAY_PARTITION, *near, time)


def _after(folders: dict[str, str], entry: dict) -> dict[str, str]:
    """Current day folders once ``entry`` is published on top of ``folders``."""
    if entry["columns"] is None:
        return {}
    written = {day: f"{entry['location']}/{DAY_PARTITION}={day}" for day in entry["days"]}
    kept = {} if entry["replaces"] is None else {d: f for d, f in folders.items() if d not in entry["replaces"]}
    return kept | written


class WarehouseStore:
    """Tables under ``root/<schema>/<name>/<version>`` with a manifest of current versions."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self._manifest = f"{self.root}/_manifest"
        self._pending: list[tuple] | None = None
        self._current: dict | None = None
        self._days: dict[tuple[str, str], dict[str, str]] = {}

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _latest(self, schema: str, name: str):
        """Current manifest entry of a table; the manifest is read once per store object."""
        if self._current is None:
            self._current = {}
            entries = self._entries()
            if entries is not None:
                # One row per table: the small manifest reduced to its newest entries.
                newest = entries.groupBy("schema_name", "table_name").agg(
                    F.max_by(F.struct(*entries.columns), "committed_at").alias("e"))
                for row in newest.select("e.*").collect():
                    self._current[(row["schema_name"], row["table_name"])] = row.asDict()
        return self._current.get((schema, name))

    def exists(self, schema: str, name: str) -> bool:
        return self._latest(schema, name) is not None

    def location(self, schema: str, name: str) -> str | None:
        row = self._latest(schema, name)
        return row["location"] if row else None

    def mark(self, schema: str, name: str):
        """The high-water mark stored with the current version, or None."""
        row = self._latest(schema, name)
        return row["mark"] if row else None

    def read(self, schema: str, name: str, first_day: str = "", last_day: str = "~") -> DataFrame:
        """The current table; of a table kept by day, only the days from ``first_day`` to ``last_day``."""
        row = self._latest(schema, name)
        if row is None:
            raise KeyError(f"{schema}.{name} has no saved version under {self.root}")
        if row["columns"] is None:
            return self.spark.read.parquet(row["location"])
        return self.read_days(schema, name, [d for d in self.day_folders(schema, name) if first_day <= d <= last_day])

    def read_days(self, schema: str, name: str, days: Iterable[str]) -> DataFrame:
        """The given days of a table kept by day."""
        folders = self.day_folders(schema, name)
        columns = T.StructType.fromJson(json.loads(self._latest(schema, name)["columns"]))
        paths = [folders[d] for d in sorted(days) if d in folders]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def day_folders(self, schema: str, name: str) -> dict[str, str]:
        """Current folder of each day of a table kept by day."""
        self._latest(schema, name)
        if (schema, name) not in self._days:
            folders: dict[str, str] = {}
            entries = self._entries()
            history = [] if entries is None else entries.where(
                (F.col("schema_name") == schema) & (F.col("table_name") == name)).collect()
            for entry in sorted(history, key=lambda e: e.committed_at):
                folders = _after(folders, entry.asDict())
            self._days[(schema, name)] = folders
        return self._days[(schema, name)]

    def save(self, schema: str, name: str, df: DataFrame, mark=None, by_day: str | None = None) -> DataFrame:
        """Write ``df`` as a new version, then switch to it; returns the saved table.

        ``by_day`` names the time column by whose date the table is kept.  Inside
        :meth:`batch` the switch waits for the end of the batch.
        """
        if by_day is not None:
            return self._save_days(schema, name, df, by_day, mark, None)
        stamp = time.time_ns()
        location = f"{self.root}/{schema}/{name}/v{stamp}-{uuid.uuid4().hex[:6]}"
        df.write.parquet(location)
        self._add((schema, name, location, mark, stamp, None, None, None))
        return self.spark.read.schema(df.schema).parquet(location)

    def replace_days(self, schema: str, name: str, df: DataFrame, by_day: str, days: Iterable[str], mark=None,
                     kept: DataFrame | None = None) -> DataFrame:
        """Give the listed days of a table kept by day the rows of ``df``, which has no others; returns these rows.

        A listed day without rows ends up empty.  Files of other days stay as they are.  Rows that
        the table already holds on these days and that stay are best given apart, as ``kept``.
        """
        return self._save_days(schema, name, df, by_day, mark, sorted(days), kept)

    def _save_days(self, schema: str, name: str, df: DataFrame, by_day: str, mark, replaced: list[str] | None,
                   kept: DataFrame | None = None) -> DataFrame:
        stamp = time.time_ns()
        location = f"{self.root}/{schema}/{name}/v{stamp}-{uuid.uuid4().hex[:6]}"
        by_days(df, by_day, kept).write.partitionBy(DAY_PARTITION).parquet(location)
        columns = T.StructType([*df.schema.fields, T.StructField(DAY_PARTITION, T.StringType())])
        stored = self.spark.read.schema(columns).parquet(location)
        filled = sorted(r[0] for r in stored.select(DAY_PARTITION).distinct().collect())
        self._add((schema, name, location, mark, stamp, df.schema.json(), filled, replaced))
        return stored.drop(DAY_PARTITION)

    def _add(self, entry: tuple) -> None:
        if self._pending is not None:
            self._pending.append(entry)
        else:
            self._publish([entry])

    def clear_old_versions(self, tables: Iterable[tuple[str, str]]) -> int:
        """Empty every superseded version of the given tables, for rows that must not be kept; returns their number.

        Each is overwritten without rows.  Readers that still use such a version fail.
        """
        tables, old = list(tables), []
        for entry in self._entries().collect():
            key = (entry.schema_name, entry.table_name)
            if key in tables and entry.columns is None and entry.location != self.location(*key):
                old.append(entry.location)
            elif key in tables and entry.columns is not None:
                current = set(self.day_folders(*key).values())
                old += [f for f in (f"{entry.location}/{DAY_PARTITION}={d}" for d in entry.days) if f not in current]
        nothing = self.spark.createDataFrame([], "cleared boolean").coalesce(1)
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda folder: nothing.write.mode("overwrite").parquet(folder), old))
        return len(old)

    @contextmanager
    def batch(self):
        """Publish every save made inside the block with one manifest append."""
        self._pending = []
        try:
            yield self
            entries = self._pending
        finally:
            self._pending = None
        self._publish(entries)

    def _publish(self, entries: list[tuple]) -> None:
        if not entries:
            return
        rows = self.spark.createDataFrame(entries, _MANIFEST_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self._manifest)
        for values in entries:
            entry = dict(zip(_MANIFEST_SCHEMA.fieldNames(), values))
            key = (entry["schema_name"], entry["table_name"])
            if key in self._days:
                self._days[key] = _after(self._days[key], entry)
            if self._current is not None:
                self._current[key] = entry
            if self.register:
                self._register(*key, entry)

    def _register(self, schema: str, name: str, entry: dict) -> None:
        spark, location = self.spark, entry["location"]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        qualified = f"`{schema}`.`{name}`"
        exists = spark.catalog.tableExists(f"{schema}.{name}")
        by_day = exists and any(c.isPartition for c in spark.catalog.listColumns(f"{schema}.{name}"))
        if entry["columns"] is not None or by_day:  # a partitioned table can't become another in place
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            exists = False
        if entry["columns"] is not None:
            columns = T.StructType.fromJson(json.loads(entry["columns"])).add(DAY_PARTITION, "string")
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
            spark.sql(f"CREATE TABLE {qualified} ({fields}) USING parquet PARTITIONED BY ({DAY_PARTITION}) LOCATION '{location}'")
            days = " ".join(f"PARTITION ({DAY_PARTITION}='{day}') LOCATION '{folder}'"
                            for day, folder in self.day_folders(schema, name).items())
            if days:
                spark.sql(f"ALTER TABLE {qualified} ADD {days}")
        elif exists:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
