"""Exact nearest-rank quantiles without sorting a whole group in one task.

The nearest-rank q-quantile of n values is the smallest value v such that at
least ceil(q * n) values are <= v.  A per-group window over every value would
put a whole (possibly huge) group into one task, so the exact answer is found
in three distributed passes instead:

1. count rows per (group, value) and per (group, bucket), where a bucket is a
   contiguous value range on a log scale (a monotone function of the value);
2. from the small bucket table, find for each group and q the bucket in which
   the running count crosses ceil(q * n), and the count below that bucket;
3. run the exact running count only inside those target buckets.

Every step shuffles pre-aggregated rows; no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstat.session import cut_lineage

# buckets per factor of two of |value|: 64 gives ranges about 1% wide
BUCKETS_PER_OCTAVE = 64


def value_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bucket id that never decreases as ``v`` increases (0 for zero)."""
    scaled = F.log2(F.abs(v)) * F.lit(float(per_octave))
    # clip so that infinities still map to the outermost bucket
    scaled = F.least(F.greatest(scaled, F.lit(-1e9)), F.lit(1e9))
    mag = F.floor(scaled).cast("long") + F.lit(1 << 31)
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """One row per group: ``n`` and one nearest-rank quantile column per ``q``."""
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v"))
    counts = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "b", value_bucket(F.col("v"))
    )
    # read twice below (bucket totals, then the target buckets): written once
    counts = cut_lineage(counts)
    buckets = counts.groupBy("g", "b").agg(F.sum("c").alias("bc"))
    # one row per (group, bucket): bounded by the bucket count of the value range
    wb = Window.partitionBy("g").orderBy("b")
    buckets = buckets.select(
        "g",
        "b",
        (F.sum("bc").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias("below"),
        F.sum("bc").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("bc").over(wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    ).fillna(0, subset=["below"])
    targets = buckets.select(
        "g",
        "b",
        "below",
        "upto",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(qs)])
        ).alias("t"),
    ).select(
        "g",
        "b",
        "below",
        "upto",
        "n",
        "t.qi",
        # exact decimal product, so that 0.9 * 10 needs 9 values, not 10
        F.ceil(F.col("t.q").cast("decimal(12,9)") * F.col("n")).cast("long").alias("need"),
    )
    targets = targets.where(
        (F.col("below") < F.col("need")) & (F.col("need") <= F.col("upto"))
    )
    # exact running count inside each target bucket only
    inside = counts.join(targets.select("g", "b", "qi", "below", "need", "n"), ["g", "b"])
    wv = Window.partitionBy("g", "qi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("run", F.col("below") + F.sum("c").over(wv))
    picked = inside.where(F.col("run") >= F.col("need")).groupBy("g", "qi").agg(
        F.min("v").alias("qv"), F.first("n").alias("n")
    )
    wide = picked.groupBy("g").agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(name) for i, name in enumerate(names)],
    )
    return wide.withColumnRenamed("g", group)
