"""Aggregations and pivots of the profile.

The single-pass profile is one hash aggregate of five conditional sums and a
count, grouped by contract: Spark combines it map-side, so a contract that
holds a large share of all rows costs one partial row per task, not a hot
partition.  The step-by-step operators (long summary, pivot, device count,
join) are kept for callers that want the intermediate tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstat.functions.labels import with_labels
from viewstat.functions.taxonomy import CATEGORIES

PROFILE_COLUMNS = ("Contract", *CATEGORIES, "TotalDevices", "Most_Watched", "Customer_Taste")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def category_sums(
    categories: Sequence[str] = CATEGORIES, cat_col: str = "category", dur_col: str = "duration"
) -> list[Column]:
    """One conditional sum per category: null when no value, NaN when any NaN."""
    return [F.sum(F.when(F.col(cat_col) == c, F.col(dur_col))).alias(c) for c in categories]


def fill_zero(df: DataFrame, columns: Iterable[str] = CATEGORIES) -> DataFrame:
    """Replace null and NaN in the given numeric columns by 0."""
    return df.withColumns(
        {c: F.coalesce(F.nanvl(_q(c), F.lit(0.0)), F.lit(0.0)) for c in columns}
    )


def device_count(events: DataFrame, distinct: bool = False) -> DataFrame:
    """Per contract (null kept as one group), the events naming a device.

    ``TotalDevices`` counts rows whose ``Mac`` is not null, repeats included;
    it is not a distinct count unless ``distinct=True``.
    """
    measure = F.count_distinct("Mac") if distinct else F.count("Mac")
    return events.groupBy("Contract").agg(measure.alias("TotalDevices"))


def event_count(events: DataFrame) -> DataFrame:
    """Per contract (null kept as one group), all events, null devices included."""
    return events.groupBy("Contract").agg(F.count(F.lit(1)).alias("TotalDevices"))


def duration_by_type(classified: DataFrame) -> DataFrame:
    """Long summary: total duration per (Contract, Type).

    Null contracts and the ``Error`` type are kept as groups.  The sum skips
    nulls, is null when every value is null and NaN when any value is NaN.
    """
    return classified.groupBy("Contract", F.col("category").alias("Type")).agg(
        F.sum("duration").alias("TotalDuration")
    )


def pivot_fixed(long_summary: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per contract with exactly the given category columns, zero-filled.

    Other types (``Error``) get no column, so their durations drop out while
    their contracts stay.
    """
    wide = long_summary.groupBy("Contract").agg(
        *category_sums(categories, cat_col="Type", dur_col="TotalDuration")
    )
    return fill_zero(wide, categories)


def present_categories(classified: DataFrame, cat_col: str = "category") -> list[str]:
    """Sorted distinct categories present (bounded by the catalog size plus ``Error``)."""
    return sorted(r[0] for r in classified.select(cat_col).distinct().collect())


def pivot_dynamic(
    long_summary: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """One zero-filled column per category found in the data, ``Error`` included.

    Columns are in sorted order, as Spark's ``pivot`` without values gives.
    """
    if categories is None:
        categories = present_categories(long_summary, "Type")
    if not categories:
        return long_summary.select("Contract").distinct()
    wide = long_summary.groupBy("Contract").agg(
        *category_sums(categories, cat_col="Type", dur_col="TotalDuration")
    )
    return fill_zero(wide, categories)


def join_devices(pivoted: DataFrame, devices: DataFrame) -> DataFrame:
    """Inner equi-join of the pivot and the device counts on ``Contract``.

    Null contracts, present on both sides as groups, do not match and vanish.
    """
    return pivoted.join(devices, "Contract", "inner")


def union_profiles(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of partial profiles by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def merge_profiles(partials: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Sum partial profiles per contract and recompute both labels.

    Sums and counts add up across parts, so merging daily partial profiles
    gives the single-pass profile (except where a NaN duration zeroes a
    whole total in one and only one day in the other).
    """
    merged = partials.groupBy("Contract").agg(
        *[F.sum(_q(c)).alias(c) for c in categories],
        F.sum("TotalDevices").alias("TotalDevices"),
    )
    return with_labels(merged)


def run_counts(raw: DataFrame, profile: DataFrame) -> DataFrame:
    """The two control totals in one row: raw records read and profile rows."""
    return raw.agg(F.count(F.lit(1)).alias("raw_records")).withColumn(
        "profile_contracts", profile.select(F.count(F.lit(1))).scalar()
    )
