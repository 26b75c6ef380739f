"""Reports that join the log to the contract and device registries.

The log is always reduced to the grain of the join first (per contract and
file, per device and contract, ...), so a contract or device that holds a
large share of all rows reaches the join as a handful of pre-aggregated rows.
The registries grow with the data, so no broadcast is forced: Spark's size
estimate and AQE pick a broadcast when a side is small, a shuffle otherwise.
Keys are compared exactly: a padded, lower-case or full-width spelling does
not match the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration, usable_duration
from viewstat.functions.taxonomy import CATEGORIES
from viewstat.plans.profiles import CONTRACT_PROFILE_SQL, profile_events, run_contract_profile
from viewstat.plans.sql_fragments import EVENTS_SQL, USABLE
from viewstat.sources.tables import payload_rows, read_table


def _profile_total() -> F.Column:
    cols = [F.col(f"`{c}`") for c in CATEGORIES]
    return sum(cols[1:], cols[0])


def _usable_sum(c: str = "duration") -> F.Column:
    return F.sum(usable_duration(F.col(c)))


def province_taste_mix(profile: DataFrame, contracts: DataFrame) -> DataFrame:
    """Profiles per (province, Customer_Taste); unmatched profiles have province null."""
    reg = contracts.select(F.col("contract_id").alias("Contract"), "province")
    return (
        profile.join(reg, "Contract", "left")
        .groupBy("province", "Customer_Taste")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum(_profile_total()).alias("total_duration"),
        )
    )


def province_package_rollup(profile: DataFrame, contracts: DataFrame) -> DataFrame:
    """Profiles, viewing time and device events by province and package, with subtotals.

    ``level`` tells a detail row (whose null package is the data's own) from a
    province subtotal and the grand total.
    """
    reg = contracts.select(F.col("contract_id").alias("Contract"), "province", "package")
    joined = profile.join(reg, "Contract", "inner").withColumn("__total", _profile_total())
    rolled = joined.rollup("province", "package").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("__total").alias("total_duration"),
        F.sum("TotalDevices").alias("devices"),
    )
    level = (
        F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "province").otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "province", "package", "contracts", "total_duration", "devices"
    )


def orphan_contract_viewing(payload: DataFrame, contracts: DataFrame) -> DataFrame:
    """Viewing by contract codes absent from the registry (exact match)."""
    grain = (
        payload.where(F.col("Contract").isNotNull())
        .withColumn("duration", parse_duration("TotalDuration"))
        .groupBy("Contract", "log_file")
        .agg(F.count(F.lit(1)).alias("n"), _usable_sum().alias("d"))
    )
    reg = contracts.select(F.col("contract_id").alias("Contract"))
    orphans = grain.join(reg, "Contract", "left_anti")
    return orphans.groupBy("Contract").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("total_duration"),
        F.count(F.lit(1)).alias("days"),
    )


def unregistered_devices(payload: DataFrame, devices: DataFrame) -> DataFrame:
    """Device addresses in the log that the device registry does not list."""
    grain = (
        payload.where(F.col("Mac").isNotNull())
        .groupBy("Mac", "Contract")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("log_file").alias("first_file"),
            F.max("log_file").alias("last_file"),
        )
    )
    reg = devices.select(F.col("mac").alias("Mac"))
    return (
        grain.join(reg, "Mac", "left_anti")
        .groupBy("Mac")
        .agg(
            F.sum("n").alias("events"),
            F.count("Contract").alias("contracts"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
    )


def device_owner_mismatch(payload: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered devices seen under a contract other than their registered owner."""
    grain = (
        payload.where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull())
        .groupBy("Mac", "Contract")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    reg = devices.select(F.col("mac").alias("Mac"), F.col("contract_id").alias("owner"))
    joined = grain.join(reg, "Mac", "inner")
    return joined.where(
        F.col("owner").isNull() | (F.col("owner") != F.col("Contract"))
    ).select("Mac", "Contract", "owner", "events")


def viewing_after_closure(payload: DataFrame, contracts: DataFrame) -> DataFrame:
    """Closed contracts that still watch on days after their closing date."""
    grain = (
        payload.where(F.col("Contract").isNotNull())
        .withColumn("duration", parse_duration("TotalDuration"))
        .groupBy("Contract", log_date("log_file").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("n"), _usable_sum().alias("d"))
    )
    closed = contracts.where(F.col("closed_on").isNotNull()).select("contract_id", "closed_on")
    after = grain.join(
        closed,
        (grain["Contract"] == closed["contract_id"]) & (grain["log_date"] > closed["closed_on"]),
        "inner",
    )
    return after.groupBy("contract_id", "closed_on").agg(
        F.count(F.lit(1)).alias("days_after"),
        F.sum("n").alias("events"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("total_duration"),
    )


def device_model_category_mix(classified: DataFrame, devices: DataFrame) -> DataFrame:
    """Viewing per device model (null for unregistered devices) and category."""
    grain = (
        classified.where(F.col("Mac").isNotNull())
        .groupBy("Mac", "category")
        .agg(F.count(F.lit(1)).alias("n"), _usable_sum().alias("d"))
    )
    reg = devices.select(F.col("mac").alias("Mac"), "model")
    return (
        grain.join(reg, "Mac", "left")
        .groupBy("model", "category")
        .agg(
            F.sum("n").alias("events"),
            F.coalesce(F.sum("d"), F.lit(0.0)).alias("total_duration"),
            F.count(F.lit(1)).alias("devices"),
        )
    )


def shared_devices(payload: DataFrame) -> DataFrame:
    """Devices seen under two or more contracts, with the contract using them most."""
    grain = (
        payload.where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull())
        .groupBy("Mac", "Contract")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # the smallest (-rows, Contract) is the busiest contract, ties to the smallest code
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("Contract").alias("c")))
    return (
        grain.groupBy("Mac")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("n").alias("events"),
            top.alias("__top"),
        )
        .where(F.col("contracts") >= 2)
        .select("Mac", "contracts", "events", F.col("__top.c").alias("top_contract"))
    )


# --- jobs over the tables -------------------------------------------------


def _payload(spark, d):
    return payload_rows(read_table(spark, d, "view_log"))


def run_province_taste_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_taste_mix(run_contract_profile(spark, data_dir), read_table(spark, data_dir, "contracts"))


def run_province_package_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_package_rollup(
        run_contract_profile(spark, data_dir), read_table(spark, data_dir, "contracts")
    )


def run_orphan_contract_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_contract_viewing(_payload(spark, data_dir), read_table(spark, data_dir, "contracts"))


def run_unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return unregistered_devices(_payload(spark, data_dir), read_table(spark, data_dir, "devices"))


def run_device_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_owner_mismatch(_payload(spark, data_dir), read_table(spark, data_dir, "devices"))


def run_viewing_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_after_closure(_payload(spark, data_dir), read_table(spark, data_dir, "contracts"))


def run_device_model_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_model_category_mix(
        profile_events(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def run_shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_devices(_payload(spark, data_dir))


# --- result SQL (DuckDB) ----------------------------------------------------

_TOTAL = '("Truyền Hình" + "Phim Truyện" + "Giải Trí" + "Thiếu Nhi" + "Thể Thao")'

PROVINCE_TASTE_MIX_SQL = f"""WITH p AS ({CONTRACT_PROFILE_SQL})
SELECT c.province, p.Customer_Taste, count(*) AS contracts, sum({_TOTAL}) AS total_duration
FROM p LEFT JOIN contracts c ON c.contract_id = p.Contract
GROUP BY c.province, p.Customer_Taste"""

PROVINCE_PACKAGE_ROLLUP_SQL = f"""WITH p AS ({CONTRACT_PROFILE_SQL}),
j AS (SELECT c.province, c.package, p.*, {_TOTAL} AS total FROM p JOIN contracts c ON c.contract_id = p.Contract)
SELECT 'detail' AS level, province, package, count(*) AS contracts, sum(total) AS total_duration,
       sum(TotalDevices)::BIGINT AS devices FROM j GROUP BY province, package
UNION ALL
SELECT 'province', province, NULL, count(*), sum(total), sum(TotalDevices)::BIGINT FROM j GROUP BY province
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(total), sum(TotalDevices)::BIGINT FROM j"""

ORPHAN_CONTRACT_VIEWING_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT Contract, count(*) AS events, COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration,
       count(DISTINCT log_file) AS days
FROM ev WHERE Contract IS NOT NULL
  AND Contract NOT IN (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL)
GROUP BY Contract"""

UNREGISTERED_DEVICES_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT Mac, count(*) AS events, count(DISTINCT Contract) AS contracts,
       min(log_file) AS first_file, max(log_file) AS last_file
FROM ev WHERE Mac IS NOT NULL AND Mac NOT IN (SELECT mac FROM devices WHERE mac IS NOT NULL)
GROUP BY Mac"""

DEVICE_OWNER_MISMATCH_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT ev.Mac, ev.Contract, d.contract_id AS owner, count(*) AS events
FROM ev JOIN devices d ON d.mac = ev.Mac
WHERE ev.Contract IS NOT NULL AND (d.contract_id IS NULL OR d.contract_id <> ev.Contract)
GROUP BY ev.Mac, ev.Contract, d.contract_id"""

VIEWING_AFTER_CLOSURE_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT c.contract_id, c.closed_on, count(DISTINCT ev.log_date) AS days_after, count(*) AS events,
       COALESCE(sum(CASE WHEN NOT isnan(ev.duration) THEN ev.duration END), 0)::DOUBLE AS total_duration
FROM contracts c JOIN ev ON ev.Contract = c.contract_id AND ev.log_date > c.closed_on
WHERE c.closed_on IS NOT NULL
GROUP BY c.contract_id, c.closed_on"""

DEVICE_MODEL_CATEGORY_MIX_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT d.model, ev.category, count(*) AS events,
       COALESCE(sum(CASE WHEN NOT isnan(ev.duration) THEN ev.duration END), 0)::DOUBLE AS total_duration,
       count(DISTINCT ev.Mac) AS devices
FROM ev LEFT JOIN devices d ON d.mac = ev.Mac
WHERE ev.Mac IS NOT NULL GROUP BY d.model, ev.category"""

SHARED_DEVICES_SQL = f"""WITH ev AS ({EVENTS_SQL}),
g AS (SELECT Mac, Contract, count(*) AS n FROM ev
      WHERE Mac IS NOT NULL AND Contract IS NOT NULL GROUP BY Mac, Contract)
SELECT Mac, count(*) AS contracts, sum(n)::BIGINT AS events,
       arg_min(Contract, (-n, Contract)) AS top_contract
FROM g GROUP BY Mac HAVING count(*) >= 2"""
