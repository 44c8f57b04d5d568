"""Played songs that the catalog lacks, and the catalog songs that were probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import clean_name
from encore.operators.similar_text import join_similar
from encore.plans.warehouse import dim_songs
from encore.session import new_run_folder, read_table


def catalog_gaps(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per played (artist, song) that ``catalog`` lacks, with its ``plays``.

    ``suggestion`` is the song id nearest to it in spelling: artist and title may each differ in a
    fifth of their characters, and ``edits`` counts both.  The smaller id wins a tie; without a
    similar song both are null.  Plays without an artist or song name are left out.
    """
    spark = listens.sparkSession
    played = (listens.select(clean_name("artist").alias("artist"), clean_name("song").alias("song"))
              .where("artist is not null and song is not null").groupBy("artist", "song").agg(F.count("*").alias("plays")))
    path = new_run_folder(spark, "catalog-gaps")
    played.join(catalog, (F.col("artist") == F.col("artistName")) & (F.col("song") == F.col("title")), "left_anti").write.parquet(path)
    gaps = spark.read.schema("artist string, song string, plays long").parquet(path)

    # Artists are matched first, each once: their songs then meet only songs of similar artists.
    songs = catalog.where("songId is not null").select("artistName", "title", "songId")
    artists = join_similar(gaps.select("artist").distinct(), songs.select("artistName").distinct(),
                           "artist", "artistName", "artist_edits")
    near = join_similar(gaps.select("artist", "song").join(artists, "artist"), songs, "song", "title", "song_edits", ["artistName"])
    best = near.groupBy("artist", "song").agg(
        F.min(F.struct((F.col("artist_edits") + F.col("song_edits")).alias("edits"), "songId")).alias("best"))
    return gaps.join(best, ["artist", "song"], "left").select(
        "artist", "song", "plays", F.col("best.songId").alias("suggestion"), F.col("best.edits").alias("edits"))


def catalog_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of the song catalog in a data folder."""
    return catalog_gaps(read_table(spark, data_dir, "listen_events"), dim_songs(read_table(spark, data_dir, "songs")))
