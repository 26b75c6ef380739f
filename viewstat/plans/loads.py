"""Profiles that are kept from load to load.

* ``append_profile_load`` adds a log's profile to the stored profiles under the
  name of its period.  A load that is already there is not added again, so a
  job can be repeated after a failure without duplicating contracts.
* ``lifetime_profile`` merges the stored loads into one profile per contract.
* ``audience_change_since_loads`` compares those with the profiles of this log.
* ``update_daily_profiles`` keeps a profile for each daily file and works out
  only the days whose files are new or changed; ``stored_profile`` merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstat.functions.dates import day_file_name
from viewstat.functions.taxonomy import CATEGORIES, PLAIN_NAMES
from viewstat.operators.aggregates import PROFILE_COLUMNS, merge_profiles
from viewstat.operators.events import classify_events
from viewstat.plans.profiles import CONTRACT_PROFILE_SQL, contract_profile, daily_partial_profiles, profile_events, run_contract_profile
from viewstat.plans.sql_fragments import MOST_WATCHED_SQL, TASTE_SQL
from viewstat.session import fresh_dir
from viewstat.sinks.files import plain_column_names
from viewstat.sinks.parts import find_parts, read_parts, write_parts
from viewstat.sources import json_logs
from viewstat.sources.tables import read_table

LOAD_SCHEMA = T.StructType(
    [T.StructField("contract", T.StringType())]
    + [T.StructField(PLAIN_NAMES[c], T.DoubleType()) for c in CATEGORIES]
    + [T.StructField("total_devices", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("most_watched", "customer_taste", "load")]
)


def load_name(view_log: DataFrame) -> str | None:
    """The period of a log, ``yyyyMMdd-yyyyMMdd``; None for a log without rows."""
    first, last = view_log.agg(F.min("log_file"), F.max("log_file")).first()
    return first and f"{first[:8]}-{last[:8]}"


def append_load(profile: DataFrame, table: str, load: str) -> bool:
    """Add ``profile`` to the stored table as ``load``; False if that load is already there.

    The load appears as a whole when its write is finished.  Two jobs that add
    the same load at the same time leave it there once.
    """
    if load in find_parts(profile.sparkSession, table):
        return False
    rows = plain_column_names(profile).withColumn("load", F.lit(load))
    write_parts(rows.select(*LOAD_SCHEMA.names), table, F.lit(load))
    return True


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """Every stored profile with the name of its load (null for those from before loads had names)."""
    return read_parts(spark, list(find_parts(spark, table).values()), LOAD_SCHEMA)


def lifetime_profile(stored: DataFrame) -> DataFrame:
    """One profile per contract from all stored loads, labels worked out anew.

    Rows that are equal in every column come from a load that was run twice and
    count once.
    """
    names = {PLAIN_NAMES[c]: c for c in CATEGORIES} | {"contract": "Contract", "total_devices": "TotalDevices"}
    once = stored.distinct().select(*names).withColumnsRenamed(names)
    return merge_profiles(once).select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])


def audience_change(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Each contract of two profile tables: new, gone, moved (another taste) or same."""
    labels = ("Customer_Taste", "Most_Watched")
    old = earlier.select("Contract", F.struct(*labels).alias("old"))
    now = current.select("Contract", F.struct(*labels).alias("now"))
    state = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("now").isNull(), "gone")
        .when(F.col("old.Customer_Taste") != F.col("now.Customer_Taste"), "moved")
        .otherwise("same")
    )
    return old.join(now, "Contract", "full_outer").select(
        "Contract",
        state.alias("state"),
        F.col("old.Customer_Taste").alias("earlier_taste"),
        F.col("now.Customer_Taste").alias("taste"),
        F.col("old.Most_Watched").alias("earlier_most_watched"),
        F.col("now.Most_Watched").alias("most_watched"),
    )


# --- a profile for each daily file ---------------------------------------------

PARTIAL_SCHEMA = T.StructType(
    [T.StructField("log_file", T.StringType()), T.StructField("Contract", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in CATEGORIES]
    + [T.StructField("TotalDevices", T.LongType())]
)


def daily_versions(spark: SparkSession, log_dir: str) -> dict[str, str]:
    """For each daily file (or folder of part files) a text that changes with its content.

    It stands for the names, sizes and times of the files; their content isn't read.
    """
    days = f"{log_dir.rstrip('/')}/*.json"
    if not json_logs.matches(spark, days):
        return {}
    files = spark.read.format("binaryFile").load(days).select(day_file_name(F.col("path")).alias("day"), "path", "length", "modificationTime")
    mark = F.xxhash64(F.substring_index("path", "/", -1), "length", "modificationTime")
    versions = files.groupBy("day").agg(F.concat_ws("-", F.hex(F.bit_xor(mark)), F.count("path"), F.sum("length")))
    return {day: f"{day} {version}" for day, version in versions.collect()}


def update_daily_profiles(spark: SparkSession, log_dir: str, table: str, catalog: DataFrame | None = None) -> list[str]:
    """Work out the profiles of the days that are new or changed since the last update, and name them.

    All such days are read in one job.  A day's part is named by the version of
    its files, so a changed day gets a new part and the old one is no longer read.
    """
    known = find_parts(spark, table)
    due = {day: version for day, version in daily_versions(spark, log_dir).items() if version not in known}
    if due:
        logs = json_logs.scan_json(spark, [f"{log_dir.rstrip('/')}/{day}" for day in sorted(due)])
        profiles = daily_partial_profiles(classify_events(json_logs.unnest_source(logs), catalog))
        version = F.create_map(*[F.lit(x) for pair in due.items() for x in pair])[F.col("log_file")]
        write_parts(profiles.select(*PARTIAL_SCHEMA.names), table, version)
    return sorted(due)


def stored_profile(spark: SparkSession, log_dir: str, table: str) -> DataFrame:
    """The profile over all days that ``log_dir`` holds now, merged from the stored ones."""
    known = find_parts(spark, table)
    current = [known[version] for version in daily_versions(spark, log_dir).values() if version in known]
    return merge_profiles(read_parts(spark, current, PARTIAL_SCHEMA)).select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])


# --- jobs over the tables -------------------------------------------------


def run_append_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profiles after this log's load was run, and run again."""
    table = fresh_dir(spark, "profile-loads")
    earlier = read_table(spark, data_dir, "content_stats").withColumn("load", F.lit(None).cast("string"))
    write_parts(earlier.select(*LOAD_SCHEMA.names), table, F.lit("earlier"))
    load = load_name(read_table(spark, data_dir, "view_log"))
    for _ in range(2):
        if load:
            append_load(contract_profile(profile_events(spark, data_dir)), table, load)
    return read_loads(spark, table)


def run_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_profile(read_table(spark, data_dir, "content_stats"))


def run_audience_change_since_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_change(run_lifetime_profile(spark, data_dir), run_contract_profile(spark, data_dir))


# --- result SQL (DuckDB) ----------------------------------------------------

APPEND_PROFILE_LOAD_SQL = f"""SELECT *, NULL::VARCHAR AS load FROM content_stats
UNION ALL
SELECT p.*, (SELECT substr(min(log_file), 1, 8) || '-' || substr(max(log_file), 1, 8) FROM view_log)
FROM ({CONTRACT_PROFILE_SQL}) p"""

LIFETIME_PROFILE_SQL = f"""WITH p AS (
  SELECT contract AS "Contract", sum(truyen_hinh) AS "Truyền Hình", sum(phim_truyen) AS "Phim Truyện",
         sum(giai_tri) AS "Giải Trí", sum(thieu_nhi) AS "Thiếu Nhi", sum(the_thao) AS "Thể Thao",
         sum(total_devices)::BIGINT AS "TotalDevices"
  FROM (SELECT DISTINCT * FROM content_stats) GROUP BY contract)
SELECT *, {MOST_WATCHED_SQL} AS "Most_Watched", {TASTE_SQL} AS "Customer_Taste" FROM p"""

AUDIENCE_CHANGE_SINCE_LOADS_SQL = f"""SELECT COALESCE(o.Contract, n.Contract) AS Contract,
  CASE WHEN o.Contract IS NULL THEN 'new' WHEN n.Contract IS NULL THEN 'gone'
       WHEN o.Customer_Taste <> n.Customer_Taste THEN 'moved' ELSE 'same' END AS state,
  o.Customer_Taste AS earlier_taste, n.Customer_Taste AS taste,
  o.Most_Watched AS earlier_most_watched, n.Most_Watched AS most_watched
FROM ({LIFETIME_PROFILE_SQL}) o FULL JOIN ({CONTRACT_PROFILE_SQL}) n ON o.Contract = n.Contract"""
