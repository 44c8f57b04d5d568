"""Quality scores for documents, learned from labelled ones.

Random Fourier features of document statistics approximate a Gaussian kernel.
Each partition sums its share of the normal equations, so that only matrices of
a fixed size travel, and a ridge fit of the labels solves them.  An isotonic
curve turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.storage import saved
from encore.session import read_table

FEATURES = 160
KERNEL_WIDTH = 6.0
RIDGE = 1e-3
CURVE_STEPS = 1000
KEEP_FROM = 0.3

BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?!-()", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t", b"\n\r",
                bytes(range(128, 256))]


def statistics(text: bytes | None) -> list[float]:
    """Statistics of a whole UTF-8 text: lengths, kinds of characters, repeated words and lines."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = Counter(text.split()), Counter(text.split(b"\n"))
    n, n_words, n_lines = len(text) or 1, words.total() or 1, lines.total()
    marked = sum(c for w, c in words.items() if not w[-1:].isalnum() and w[-1] < 128)
    return [np.log1p(len(text)), np.log1p(words.total()), len(text) / n_words,
            *(counts[list(kind)].sum() / n for kind in BYTE_CLASSES),
            len(words) / n_words, max(words.values(), default=0) / n_words, np.log1p(len(words)),
            np.log1p(max(map(len, words), default=0)), marked / n_words, len(lines) / n_lines, n_lines / n_words]


def statistics_column(text: str) -> Column:
    """The statistics of a text column as an array."""
    @arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of(F.col(text).cast("binary"))


@dataclass
class QualityModel:
    """Fitted scores; ``curve`` maps fitted values to probabilities between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        standard = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(standard @ self.waves + self.phases), np.ones((len(stats), 1))])

    def fitted(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(stats), *self.curve)


def isotonic(values: list[float], ones: list[int], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve through the shares of ones of ascending ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, one, size in zip(values, ones, sizes):
        pools.append([one, size, value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            one, size, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + one, pools[-1][1] + size, pools[-1][2], last]
    return (np.array([x for p in pools for x in p[2:]]), np.array([p[0] / p[1] for p in pools for _ in range(2)]))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("stats").to_pylist(), float).reshape(batch.num_rows, -1)


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``, joined on ``doc_id``.

    Labels that are null or have no document are ignored.  Without any label all
    scores are 0.5; if all labels are equal, all scores equal them.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = saved(docs.select("doc_id", statistics_column("text").alias("stats")).join(known, "doc_id")
                 .select("stats", "label"), "labelled-statistics")
    moments = (rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i")
               .agg(F.avg("x"), F.stddev_pop("x")).orderBy("i").collect())
    n = len(statistics(b""))
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([m[1] for m in moments] or [0.0] * n), np.array([m[2] or 1.0 for m in moments] or [1.0] * n),
                         rng.normal(size=(n, FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    if not moments:
        return model

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch))
            total += features.T @ np.column_stack([features, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "sums": total.tolist()})

    parts = rows.mapInArrow(partial_sums, "i int, sums array<double>")
    sums = parts.groupBy("i").agg(*[F.sum(F.col("sums")[j]) for j in range(FEATURES + 2)]).orderBy("i").collect()
    equations = np.array([r[1:] for r in sums], float)
    count = equations[-1, -2]
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * count * np.eye(FEATURES + 1), equations[:, -1])

    @arrow_udf("double")
    def fitted(stats: pa.Array) -> pa.Array:
        return pa.array(model.fitted(np.array(stats.to_pylist(), float).reshape(len(stats), -1)))

    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), fitted("stats"))) * CURVE_STEPS)
    steps = rows.groupBy(step.alias("step")).agg(F.sum("label"), F.count("*")).orderBy("step").collect()
    model.curve = isotonic([r[0] / CURVE_STEPS for r in steps], [r[1] for r in steps], [r[2] for r in steps])
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Score between 0 and 1 of a text column; null counts as empty."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        stats = np.array([statistics(t.as_py()) for t in texts], float)
        return pa.array(model.score(stats) if len(stats) else [], pa.float64())

    return score(F.col(text).cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept out of training to measure the scores."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
