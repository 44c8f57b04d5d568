"""Live wide plays equal the batch build, over any split into batches and a stop."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from encore.plans.warehouse import star_dimensions
from encore.sources.topics import read_messages
from encore.streaming.live import live_wide_plays, start_live_wide_plays


def test_live_plays_equal_the_batch_build(spark, odd, tmp_path):
    dims = star_dimensions(spark, odd)
    messages = read_messages(spark, odd)
    want = live_wide_plays(messages, dims)
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "wide", "ck"))
    messages.repartition(3).write.parquet(source)

    def run(trigger_dims):
        start_live_wide_plays(spark, {"path": source, "maxFilesPerTrigger": 1}, trigger_dims, target, checkpoint,
                              trigger={"availableNow": True}).awaitTermination()

    broken = type(dims)(**{**dims.__dict__, "users": dims.users.withColumn(
        "userKey", F.raise_error(F.lit("stopped for the test")).cast("string"))})
    with pytest.raises(StreamingQueryException):
        run(broken)
    run(dims)
    messages.limit(40).write.mode("append").parquet(source)  # replayed payloads give their rows again
    run(dims)
    got = spark.read.parquet(target)
    want = want.unionByName(live_wide_plays(spark.read.parquet(source).exceptAll(messages), dims))
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
