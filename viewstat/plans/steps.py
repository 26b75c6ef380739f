"""The profile built step by step, each intermediate table as a job of its own.

These are the stages the single-pass profile folds into one aggregate:
project, classify, cast, long summary, pivot (fixed or dynamic), device
counts, the join of the two, labels, and the per-day union and merge.  They
exist for inspection and for callers that need an intermediate table; the
composition equals ``contract_profile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.labels import customer_taste, most_watched, with_labels
from viewstat.functions.taxonomy import CATEGORIES
from viewstat.operators.aggregates import (
    PROFILE_COLUMNS,
    category_sums,
    device_count,
    duration_by_type,
    fill_zero,
    join_devices,
    merge_profiles,
    pivot_dynamic,
    pivot_fixed,
)
from viewstat.operators.events import classify_events
from viewstat.plans.profiles import daily_partial_profiles, profile_events
from viewstat.sources.tables import payload_rows, read_table


def project_columns(classified: DataFrame) -> DataFrame:
    """The narrowed (Contract, Type, TotalDuration) projection the long summary starts from."""
    return classified.select("Contract", F.col("category").alias("Type"), F.col("duration").alias("TotalDuration"))


def stepwise_profile(classified: DataFrame) -> DataFrame:
    """Long summary -> fixed pivot -> join device counts -> labels."""
    pivot = pivot_fixed(duration_by_type(classified))
    joined = join_devices(pivot, device_count(classified))
    return with_labels(joined).select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])


def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_columns(profile_events(spark, data_dir))


def run_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outputs under their profile names: TotalDevices and TotalDuration."""
    return profile_events(spark, data_dir).groupBy("Contract").agg(
        F.count("Mac").alias("TotalDevices"), F.sum("duration").alias("TotalDuration")
    )


def run_pivot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_fixed(duration_by_type(profile_events(spark, data_dir)))


def run_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-contract sums before and after zero filling: nulls and NaN become 0."""
    long = duration_by_type(profile_events(spark, data_dir))
    raw = long.groupBy("Contract").agg(*category_sums(CATEGORIES, cat_col="Type", dur_col="TotalDuration"))
    return fill_zero(raw)


def run_pivot_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_dynamic(duration_by_type(profile_events(spark, data_dir)))


def run_join_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = profile_events(spark, data_dir)
    return join_devices(pivot_fixed(duration_by_type(ev)), device_count(ev))


def run_most_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    pivot = run_pivot_fixed(spark, data_dir)
    return pivot.select("Contract", most_watched().alias("Most_Watched"))


def run_customer_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    pivot = run_pivot_fixed(spark, data_dir)
    return pivot.select("Contract", customer_taste().alias("Customer_Taste"))


def run_stepwise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stepwise_profile(profile_events(spark, data_dir))


def run_union_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partial profiles of every delivery source (envelope ``_index``) and day, duplicates kept.

    One grouped pass over the log gives the rows that a union of one profile
    per source and day would have.
    """
    rows = payload_rows(read_table(spark, data_dir, "view_log"), "_index")
    parts = daily_partial_profiles(classify_events(rows, read_table(spark, data_dir, "app_catalog")), "_index", "log_file")
    return parts.drop("_index", "log_file", "Most_Watched", "Customer_Taste")


def run_merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge of the per-source, per-day partials: equals the per-day profile."""
    return merge_profiles(run_union_profiles(spark, data_dir)).select(
        *[F.col(f"`{c}`") for c in PROFILE_COLUMNS]
    )
