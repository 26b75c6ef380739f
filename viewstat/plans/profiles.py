"""Contract profiles: one row per contract with viewing time per category.

Three jobs build it:

* ``contract_profile`` reads every selected log at once and runs a single
  aggregate (five conditional sums and a device-event count per contract),
  then adds the labels.  One scan, one shuffle, no join with the big table.
* ``contract_profile_by_day`` builds a partial profile per daily file and
  merges the partials.  It gives the same answer because sums and counts add
  up, except that a NaN duration zeroes only that day's total.
* ``contract_profile_explore`` is the exploratory variant: every event counts
  as a device event and the category columns are the ones found in the data,
  ``Error`` included.

Profile columns: ``Contract``, the five category totals (double, zero when
nothing was watched), ``TotalDevices`` (events naming a device, not a
distinct count), ``Most_Watched`` (largest category, ties to the earlier
column) and ``Customer_Taste`` (first positive category in taste order,
else ``Error``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.labels import with_labels
from viewstat.functions.taxonomy import CATEGORIES
from viewstat.operators.aggregates import (
    PROFILE_COLUMNS,
    category_sums,
    fill_zero,
    merge_profiles,
    present_categories,
)
from viewstat.operators.events import log_events
from viewstat.plans.sql_fragments import (
    EVENTS_SQL,
    FILLED_SUMS_SQL,
    MOST_WATCHED_SQL,
    TASTE_SQL,
)
from viewstat.session import fresh_dir
from viewstat.sinks.files import read_csv, write_csv
from viewstat.sources.tables import read_table


def contract_profile(classified: DataFrame, distinct_devices: bool = False) -> DataFrame:
    """Single-pass profile from classified events (``category``, ``duration``).

    Null contracts are left out.  ``distinct_devices=True`` counts distinct
    devices instead of device events.
    """
    devices = F.count_distinct("Mac") if distinct_devices else F.count("Mac")
    wide = (
        classified.where(F.col("Contract").isNotNull())
        .groupBy("Contract")
        .agg(*category_sums(), devices.alias("TotalDevices"))
    )
    return with_labels(fill_zero(wide)).select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])


def daily_partial_profiles(classified: DataFrame, *part_cols: str) -> DataFrame:
    """One profile per part and contract: zero-filled sums, device events and labels.

    A part is a daily file unless other columns are named.
    """
    wide = (
        classified.where(F.col("Contract").isNotNull())
        .groupBy(*(part_cols or ("log_file",)), "Contract")
        .agg(*category_sums(), F.count("Mac").alias("TotalDevices"))
    )
    return with_labels(fill_zero(wide))


def contract_profile_by_day(classified: DataFrame, part_col: str = "log_file") -> DataFrame:
    """Profile merged from per-file partial profiles."""
    partials = daily_partial_profiles(classified, part_col)
    return merge_profiles(partials.drop("Most_Watched", "Customer_Taste")).select(
        *[F.col(f"`{c}`") for c in PROFILE_COLUMNS]
    )


def contract_profile_explore(classified: DataFrame, log_file: str | None = None) -> DataFrame:
    """Exploratory profile: all events count as devices, one column per category found.

    Restrict to one daily file with ``log_file``.  Category columns come in
    sorted order and include ``Error``; labels treat absent categories as 0
    and ignore ``Error``.
    """
    if log_file is not None:
        classified = classified.where(F.col("log_file") == log_file)
    found = present_categories(classified)
    wide = (
        classified.groupBy("Contract")
        .agg(*category_sums(found), F.count(F.lit(1)).alias("TotalDevices"))
        .where(F.col("Contract").isNotNull())
    )
    wide = fill_zero(wide, found)
    values = {c: (F.col(f"`{c}`") if c in found else F.lit(0.0)) for c in CATEGORIES}
    return with_labels(wide, values).select(
        "Contract", *[F.col(f"`{c}`") for c in found], "TotalDevices", "Most_Watched", "Customer_Taste"
    )


def preview(profile: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` profiles by contract code (a distributed top-n)."""
    return profile.orderBy("Contract").limit(n)


# --- jobs over the tables -------------------------------------------------


def profile_events(spark: SparkSession, data_dir: str, *extra: str, with_date: bool = False) -> DataFrame:
    """Classified payload rows of ``view_log`` using ``app_catalog``."""
    return log_events(
        read_table(spark, data_dir, "view_log"),
        read_table(spark, data_dir, "app_catalog"),
        *extra,
        with_date=with_date,
    )


def run_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_profile(profile_events(spark, data_dir))


def run_contract_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_profile_by_day(profile_events(spark, data_dir))


def run_daily_partial_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    partial = daily_partial_profiles(profile_events(spark, data_dir, with_date=True), "log_date")
    return partial


def run_contract_profile_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_profile_explore(profile_events(spark, data_dir))


def run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(run_contract_profile(spark, data_dir))


# The single-pass profile, one row per non-null contract.
CONTRACT_PROFILE_SQL = f"""WITH ev AS ({EVENTS_SQL}),
p AS (
  SELECT Contract,
         {FILLED_SUMS_SQL},
         count(Mac) AS TotalDevices
  FROM ev WHERE Contract IS NOT NULL GROUP BY Contract)
SELECT *, {MOST_WATCHED_SQL} AS Most_Watched, {TASTE_SQL} AS Customer_Taste FROM p"""

# Partial profile per log day, merged by summing.
CONTRACT_PROFILE_BY_DAY_SQL = f"""WITH ev AS ({EVENTS_SQL}),
d AS (
  SELECT log_file, Contract,
         {FILLED_SUMS_SQL},
         count(Mac) AS TotalDevices
  FROM ev WHERE Contract IS NOT NULL GROUP BY log_file, Contract),
p AS (
  SELECT Contract, sum("Truyền Hình") AS "Truyền Hình", sum("Phim Truyện") AS "Phim Truyện",
         sum("Giải Trí") AS "Giải Trí", sum("Thiếu Nhi") AS "Thiếu Nhi",
         sum("Thể Thao") AS "Thể Thao", sum(TotalDevices)::BIGINT AS TotalDevices
  FROM d GROUP BY Contract)
SELECT *, {MOST_WATCHED_SQL} AS Most_Watched, {TASTE_SQL} AS Customer_Taste FROM p"""


def run_sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile as CSV under the shared work folder and read it back typed."""
    profile = run_contract_profile(spark, data_dir)
    path = fresh_dir(spark, "profile-csv")
    if not write_csv(profile, path).written:
        return profile
    return read_csv(spark, path, profile.schema)
