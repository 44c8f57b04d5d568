"""The corpus pipeline: from raw documents to token files for training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents that go on to the next one; the last returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import decontaminate
from encore.llm.mixing import mixed_documents
from encore.llm.quality import KEEP_FROM, fit_quality, quality_score
from encore.llm.simhash import near_duplicates
from encore.llm.storage import saved
from encore.llm.token_files import tokenize
from encore.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier scores as good stay.  It learns from the folder's labels."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model) >= KEEP_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays: that with the smallest id.

    Rows that share an id are one document and stay or go together.  Rows
    without an id stay.
    """
    repeats = near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark stay."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that each source's target weight takes from its documents."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files for training, and a row for every document in them."""
    return tokenize(docs)


STAGES = [
    ("keep good quality", keep_good_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix),
    ("write tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each starts from what the one before wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
