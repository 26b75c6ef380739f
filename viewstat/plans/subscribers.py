"""Registered subscribers beside what they watch.

* ``subscriber_overview``: one row for each contract of the registry.
* ``revenue_by_category``: monthly fees shared among the categories watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.labels import with_labels
from viewstat.functions.taxonomy import CATEGORIES
from viewstat.operators.aggregates import category_sums, fill_zero
from viewstat.plans.profiles import CONTRACT_PROFILE_SQL, profile_events, run_contract_profile
from viewstat.sources.tables import read_table


def subscriber_overview(events: DataFrame, contracts: DataFrame, devices: DataFrame) -> DataFrame:
    """Every registered contract with its plan, profile labels, last active day and devices.

    The log is read once and reduced to one row for each contract and device;
    those rows tell both what was watched and which registered devices were used.
    """
    owned = devices.where(F.col("contract_id").isNotNull()).select(F.col("contract_id").alias("Contract"), F.col("mac").alias("Mac"))
    grain = events.where(F.col("Contract").isNotNull()).groupBy("Contract", "Mac")
    used = grain.agg(*category_sums(), F.count(F.lit(1)).alias("events"), F.max("log_date").alias("last_day"))
    used = used.join(owned.withColumn("registered", F.lit(1)), ["Contract", "Mac"], "left")
    watched = used.groupBy("Contract").agg(
        *[F.sum(f"`{c}`").alias(c) for c in CATEGORIES],
        F.sum("events").alias("events"),
        F.max("last_day").alias("last_day"),
        F.count("registered").alias("used_devices"),
    )
    watched = with_labels(fill_zero(watched))
    counted = owned.groupBy("Contract").agg(F.count(F.lit(1)).alias("registered_devices"))
    total = sum([F.col(f"`{c}`") for c in CATEGORIES[1:]], F.col(f"`{CATEGORIES[0]}`"))
    known = contracts.withColumn("Contract", F.col("contract_id")).join(watched, "Contract", "left").join(counted, "Contract", "left")

    def number(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    return known.select(
        *["contract_id", "province", "package", "status", "monthly_fee"],
        number("events"),
        "last_day",
        F.coalesce(total, F.lit(0.0)).alias("total_duration"),
        *["Most_Watched", "Customer_Taste"],
        number("registered_devices"),
        number("used_devices"),
    )


def revenue_by_category(profile: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly fees of open contracts, divided in proportion to viewing time.

    A contract that watched none of the categories pays for none: its fee is in
    the row without a category.
    """
    fee = F.col("monthly_fee")
    is_open = F.col("closed_on").isNull() & ~F.col("status").eqNullSafe("closed")
    paying = contracts.where(is_open & fee.isNotNull() & ~F.isnan(fee)).select(F.col("contract_id").alias("Contract"), "monthly_fee")
    times = [F.struct(F.lit(c).alias("category"), F.greatest(F.coalesce(F.col(f"`{c}`"), F.lit(0.0)), F.lit(0.0)).alias("time")) for c in CATEGORIES]
    both = paying.join(profile, "Contract", "left").select("monthly_fee", F.filter(F.array(*times), lambda t: t["time"] > 0).alias("watched"))
    total = F.aggregate("watched", F.lit(0.0), lambda s, t: s + t["time"])
    shares = both.select("monthly_fee", total.alias("total"), F.explode_outer("watched").alias("w"))
    share = F.coalesce(F.col("monthly_fee") * F.col("w.time") / F.col("total"), F.col("monthly_fee"))
    return shares.groupBy("w.category").agg(F.count(F.lit(1)).alias("contracts"), F.sum(share).alias("fee"))


# --- jobs over the tables -------------------------------------------------


def run_subscriber_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    events = profile_events(spark, data_dir, with_date=True)
    return subscriber_overview(events, read_table(spark, data_dir, "contracts"), read_table(spark, data_dir, "devices"))


def run_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_category(run_contract_profile(spark, data_dir), read_table(spark, data_dir, "contracts"))


# --- result SQL (DuckDB) ----------------------------------------------------

SUBSCRIBER_OVERVIEW_SQL = f"""WITH p AS ({CONTRACT_PROFILE_SQL}),
r AS (SELECT _source.Contract AS c, _source.Mac AS mac, strptime(substr(log_file, 1, 8), '%Y%m%d')::DATE AS day
      FROM view_log WHERE _source IS NOT NULL),
e AS (SELECT c, count(*) AS events, max(day) AS last_day FROM r GROUP BY c),
d AS (SELECT contract_id AS c, count(*) AS registered_devices,
             count(*) FILTER (WHERE (contract_id, mac) IN (SELECT (c, mac) FROM r WHERE c IS NOT NULL AND mac IS NOT NULL)) AS used_devices
      FROM devices GROUP BY contract_id)
SELECT k.contract_id, k.province, k.package, k.status, k.monthly_fee, COALESCE(events, 0) AS events, last_day,
       COALESCE("Truyền Hình" + "Phim Truyện" + "Giải Trí" + "Thiếu Nhi" + "Thể Thao", 0)::DOUBLE AS total_duration,
       Most_Watched, Customer_Taste, COALESCE(registered_devices, 0) AS registered_devices, COALESCE(used_devices, 0) AS used_devices
FROM contracts k LEFT JOIN p ON p.Contract = k.contract_id LEFT JOIN e ON e.c = k.contract_id LEFT JOIN d ON d.c = k.contract_id"""

REVENUE_BY_CATEGORY_SQL = f"""WITH k AS (
  SELECT contract_id, monthly_fee AS fee, [greatest(COALESCE(v, 0), 0) FOR v IN ["Truyền Hình", "Phim Truyện", "Giải Trí", "Thiếu Nhi", "Thể Thao"]] AS v
  FROM contracts LEFT JOIN ({CONTRACT_PROFILE_SQL}) p ON p.Contract = contract_id
  WHERE monthly_fee IS NOT NULL AND NOT isnan(monthly_fee) AND closed_on IS NULL AND status IS DISTINCT FROM 'closed'),
s AS (SELECT fee, list_sum(v) AS total, unnest(v) AS t,
             unnest(['Truyền Hình', 'Phim Truyện', 'Giải Trí', 'Thiếu Nhi', 'Thể Thao']) AS category FROM k)
SELECT category, count(*) AS contracts, sum(fee * t / total) AS fee FROM s WHERE t > 0 GROUP BY category
UNION ALL SELECT NULL, count(*), sum(fee) FROM k WHERE list_sum(v) = 0 HAVING count(*) > 0"""
