"""Exact and approximate percentiles per group, without gathering a group in one task.

``exact_percentiles`` gives the value at position p*(n-1) of each group's
ascending order, interpolating linearly between neighbours.  A built-in
exact percentile keeps every value of a group in one aggregation buffer, so
a group holding most of the rows would sit in one task.  Instead:

1. values are counted per (group, value) and per (group, bucket) with
   partial aggregation, buckets being fixed-width value ranges;
2. a running count over the buckets of a group (bounded by the value range,
   not the row count) finds the bucket holding each wanted position;
3. only the distinct values of those buckets are ranked, which pins the
   exact value at each position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pname(p: float) -> str:
    return f"p{round(p * 100):d}"


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                      bucket_width: float = 1000.0, names: list[str] | None = None) -> DataFrame:
    """One row per group: the exact interpolated percentile for each p in ``probs``."""
    names = names or [_pname(p) for p in probs]
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    per_value = (vals.withColumn("_b", F.floor(F.col("_v") / F.lit(float(bucket_width))))
                 .groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_c")))
    per_bucket = per_value.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    ordered = Window.partitionBy(*groups).orderBy("_b")
    per_bucket = (per_bucket
                  .withColumn("_before", F.coalesce(F.sum("_bc").over(
                      ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*groups))))

    # Wanted positions per group: floor and ceiling of p*(n-1) for every p.
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"))
                                 for i, p in enumerate(probs)])).alias("_w")
    totals = per_bucket.select(*groups, "_n").distinct().select(*groups, "_n", wanted)
    totals = totals.select(*groups, F.col("_w._i").alias("_i"),
                           (F.col("_w._p") * (F.col("_n") - 1)).alias("_pos"))
    positions = totals.select(*groups, "_i", "_pos",
                              F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_k"))
    positions = positions.select(*groups, "_i", "_pos", F.col("_k").cast("long").alias("_k"))

    hit = positions.alias("t").join(
        per_bucket.alias("b"),
        [F.col(f"t.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
        + [F.col("b._before") <= F.col("t._k"), F.col("t._k") < F.col("b._before") + F.col("b._bc")])
    hit = hit.select(*[F.col(f"t.{g}").alias(g) for g in groups], "t._i", "t._pos", "t._k",
                     "b._b", "b._before")

    buckets = hit.select(*groups, "_b").distinct().alias("k")
    in_buckets = per_value.alias("v").join(
        buckets, [F.col(f"v.{g}").eqNullSafe(F.col(f"k.{g}")) for g in groups]
        + [F.col("v._b") == F.col("k._b")], "left_semi")
    ranked = in_buckets.withColumn(
        "_upto", F.sum("_c").over(Window.partitionBy(*groups, "_b").orderBy("_v")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    located = hit.alias("h").join(
        ranked.alias("r"),
        [F.col(f"h.{g}").eqNullSafe(F.col(f"r.{g}")) for g in groups]
        + [F.col("h._b") == F.col("r._b"),
           F.col("h._before") + F.col("r._upto") - F.col("r._c") <= F.col("h._k"),
           F.col("h._k") < F.col("h._before") + F.col("r._upto")])
    located = located.select(*[F.col(f"h.{g}").alias(g) for g in groups], "h._i", "h._pos", "h._k",
                             F.col("r._v").alias("_v"))
    per_p = located.groupBy(*groups, "_i", "_pos").agg(
        F.min_by("_v", "_k").alias("_lo"), F.max_by("_v", "_k").alias("_hi"))
    frac = F.col("_pos") - F.floor("_pos")
    per_p = per_p.withColumn("_val", F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    return per_p.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_val"))).alias(n) for i, n in enumerate(names)])


def approx_percentiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                       accuracy: int = 10000, names: list[str] | None = None) -> DataFrame:
    """Greenwald-Khanna percentiles per group: input values with rank error about n/accuracy."""
    names = names or [_pname(p) for p in probs]
    agg = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return agg.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
