"""Ranks and top-k that stay distributed.

* ``top_k_per_group`` filters a ``row_number`` window; Spark plans it with a
  partial group limit before the shuffle, so each task ships at most k rows
  per group, however large or skewed the group.
* ``global_rank`` ranks a whole table without a single-partition window: the
  rows are range-partitioned by the ordering (equal keys land in the same
  partition), checkpointed so that every later pass sees the same partitions,
  ranked inside each partition, and shifted by the row counts of the earlier
  partitions (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstat.session import cut_lineage


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, out: str = "rank"
) -> DataFrame:
    """Rows 1..k of each group by ``order`` (ties broken by ``order`` itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def global_rank(
    df: DataFrame, order: Sequence[Column], out: str = "rank", dense_ties: bool = True
) -> DataFrame:
    """Add ``out``: 1 + the number of rows ordered strictly before (ties share a rank).

    With ``dense_ties=False`` the position 1..n is returned instead
    (ties broken by the order of ``order``'s columns).
    """
    part = "__part"
    sorted_df = cut_lineage(df.orderBy(*order).withColumn(part, F.spark_partition_id()))
    sizes = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: a bounded table, ordered in a single small window
    offsets = sizes.select(
        part,
        (F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    local = Window.partitionBy(part).orderBy(*order)
    fn = F.rank() if dense_ties else F.row_number()
    ranked = sorted_df.join(F.broadcast(offsets), part).withColumn(
        out, F.col("__offset") + fn.over(local)
    )
    return ranked.drop(part, "__offset")
