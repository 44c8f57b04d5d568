"""Readers for the staging and lookup tables, and the lookup seeding job.

Tables are read with their declared schemas, so no job pays for inference
and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.session import new_run_folder, read_table, use_utc


def read_staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staging or lookup table by name with its declared schema."""
    return read_table(spark, data_dir, name, schemas.TABLE_SCHEMAS.get(name))


def seed_lookups(spark: SparkSession, state_codes: DataFrame, songs: DataFrame,
                 target: str) -> DataFrame:
    """Replace the state lookup and the song catalog in staging, unchanged.

    Every row and column is kept as given (repeated catalog lines stay), with
    the declared column types.  Each table is written to a fresh version folder
    so a reader of the previous version is never disturbed.
    Returns (table_name, rows) for the written tables.
    """
    from encore.plans.store import WarehouseStore

    store = WarehouseStore(spark, target)
    counts = []
    for name, df, schema in (("state_codes", state_codes, schemas.STATE_CODES),
                             ("songs", songs, schemas.SONGS)):
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        written = store.save("staging", name, typed)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return counts[0].unionByName(counts[1])


def seed_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed staging.state_codes and staging.songs from a data folder."""
    use_utc(spark)
    return seed_lookups(spark, read_staging(spark, data_dir, "state_codes"),
                        read_staging(spark, data_dir, "songs"),
                        new_run_folder(spark, "seed_lookups"))


def read_seed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a lookup CSV that has a header line, with declared column types.

    The header line (with any UTF-8 byte-order mark in front of it) is
    skipped; columns take the declared names and types, not inferred ones.
    """
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)
