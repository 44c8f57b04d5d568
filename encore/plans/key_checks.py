"""Checks that the keys of the warehouse are unique, filled and known to their dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.warehouse import Dimensions, star_from_dir
from encore.session import new_run_folder


def _row(counts: DataFrame, table: str, column: str, **failures) -> DataFrame:
    """One row per check over the rows per key in ``counts``."""
    pairs = [F.struct(F.lit(name).alias("check_name"), F.coalesce(total, F.lit(0)).cast("long").alias("failures"))
             for name, total in failures.items()]
    return counts.agg(F.array(*pairs).alias("checks")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.inline("checks"))


def check_keys(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Failures of each check: repeated keys, rows without a key, and plays whose key no dimension has."""
    keys = [("dim_users", dims.users, "userKey", "userKey"), ("dim_songs", dims.songs, "songId", "songKey"),
            ("dim_artists", dims.artists, "artistKey", "artistKey"),
            ("dim_locations", dims.locations, "locationKey", "locationKey"),
            ("dim_datetime", dims.calendar, "dateKey", "dateKey")]
    checks = []
    for table, dim, column, fact_column in keys:
        counts = dim.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        checks.append(_row(counts, table, column, unique=F.count_if(F.expr("key is not null and n > 1")),
                           not_null=F.sum(F.when(F.col("key").isNull(), F.col("n")))))
        used = fact.groupBy(F.col(fact_column).alias("key")).agg(F.count("*").alias("n")).where("key is not null")
        unknown = used.join(dim.select(F.col(column).alias("key")), "key", "left_anti")
        checks.append(_row(unknown, "fact_streams", fact_column, relationship=F.sum("n")))
    return reduce(DataFrame.unionByName, checks)


def check_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks over the warehouse built from a data folder."""
    dims, fact = star_from_dir(spark, data_dir)
    path = new_run_folder(spark, "checked-fact")
    fact.write.parquet(path)
    return check_keys(spark.read.parquet(path), dims)
