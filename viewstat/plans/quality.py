"""Data-quality checks of the raw log and of stored profiles.

These jobs look at the raw rows as delivered: malformed lines, envelopes
without payload, repeats, re-sent records, unparsable or impossible
durations, variant spellings of contract codes and stale stored labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration
from viewstat.functions.labels import customer_taste, most_watched
from viewstat.functions.taxonomy import CATEGORIES, ERROR_LABEL, PLAIN_NAMES
from viewstat.functions.text import canonical_code
from viewstat.operators.aggregates import PROFILE_COLUMNS
from viewstat.operators.events import log_events
from viewstat.plans.profiles import (
    contract_profile,
    contract_profile_by_day,
    profile_events,
)
from viewstat.plans.sql_fragments import (
    DURATION_SQL,
    EVENTS_SQL,
    FILLED_SUMS_SQL,
    MOST_WATCHED_SQL,
    TASTE_SQL,
)
from viewstat.session import fresh_dir
from viewstat.sources.catalog import with_category
from viewstat.sources.tables import payload_rows, read_table

DAY_SECONDS = 86400.0


def duration_outliers(payload: DataFrame) -> DataFrame:
    """Rows whose parsed duration is negative, longer than a day, or NaN."""
    d = parse_duration("TotalDuration")
    kind = (
        F.when(F.isnan(F.col("duration")), "nan")
        .when(F.col("duration") < 0, "negative")
        .when(F.col("duration") > DAY_SECONDS, "over_day")
    )
    return (
        payload.select("log_file", "_id", "Contract", "AppName", d.alias("duration"))
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
    )


def duplicate_record_report(view_log: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with their number of copies.

    Grouping treats nulls as equal.  Nearly all rows differ, so combining them
    before the shuffle would keep a whole file's rows in memory and save
    nothing; they are dealt by content first and counted in small parts.
    """
    grouped = view_log.repartition(*view_log.columns).groupBy(*view_log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(
        "log_file",
        "_id",
        F.col("_source.Contract").alias("Contract"),
        F.col("_source.Mac").alias("Mac"),
        F.col("_source.AppName").alias("AppName"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
        "copies",
    )


def resent_record_conflicts(view_log: DataFrame) -> DataFrame:
    """Envelope ids delivered more than once with different payloads.

    A null payload counts as one version of its own.  Rows are first reduced
    to one per (id, payload version), so the distinct counts per id run over
    versions, not over every delivered copy.
    """
    versions = (
        view_log.where(F.col("_id").isNotNull())
        .groupBy("_id", "_source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingest_ts").alias("lo"),
            F.max("ingest_ts").alias("hi"),
        )
    )
    per_id = versions.groupBy("_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_source.TotalDuration").alias("durations"),
        F.min("lo").alias("first_ingest"),
        F.max("hi").alias("last_ingest"),
    )
    return per_id.where(F.col("versions") > 1)


def _bad_duration(parsed: Column) -> Column:
    return F.col("TotalDuration").isNotNull() & (parsed.isNull() | F.isnan(parsed))


def log_file_quality_report(view_log: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Per daily file, counts of each kind of dirty record.

    Rows are first grouped by their full content (the only exact way to count
    repeats); every other count is then a conditional sum of copies.
    """
    copies = view_log.groupBy(*view_log.columns).agg(F.count(F.lit(1)).alias("__c"))
    rows = copies.select(
        "log_file",
        "_source",
        "_corrupt_record",
        "ingest_ts",
        "__c",
        F.col("_source.Contract").alias("Contract"),
        F.col("_source.Mac").alias("Mac"),
        F.col("_source.AppName").alias("AppName"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
    )
    rows = with_category(rows, catalog).withColumn("__d", parse_duration("TotalDuration"))
    has_payload = F.col("_source").isNotNull()
    c = F.col("__c")
    d = F.col("__d")

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")

    return rows.groupBy("log_file").agg(
        F.sum(c).cast("long").alias("rows"),
        n(F.col("_corrupt_record").isNotNull()).alias("malformed"),
        n(~has_payload & F.col("_corrupt_record").isNull()).alias("no_payload"),
        n(has_payload & F.col("Contract").isNull()).alias("no_contract"),
        n(has_payload & F.col("Mac").isNull()).alias("no_mac"),
        n(has_payload & F.col("AppName").isNull()).alias("no_app"),
        n(has_payload & F.col("TotalDuration").isNotNull() & d.isNull()).alias("bad_duration"),
        n(has_payload & F.isnan(d)).alias("nan_duration"),
        n(has_payload & (d < 0)).alias("negative_duration"),
        n(has_payload & (F.col("category") == ERROR_LABEL)).alias("unmapped_app"),
        F.sum(c - 1).cast("long").alias("repeats"),
        n(F.to_date("ingest_ts") < log_date("log_file")).alias("late_rows"),
    )


def quarantine_reason(view_log: DataFrame) -> Column:
    """Why a raw row cannot feed the profile (first matching reason), else null."""
    parsed = parse_duration(F.col("_source.TotalDuration"))
    return (
        F.when(F.col("_corrupt_record").isNotNull(), "malformed")
        .when(F.col("_source").isNull(), "no_payload")
        .when(F.col("_source.Contract").isNull(), "no_contract")
        .when(
            F.col("_source.TotalDuration").isNotNull() & (parsed.isNull() | F.isnan(parsed)),
            "bad_duration",
        )
    )


def split_quarantine(view_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason`` and ``raw``)."""
    tagged = view_log.withColumn("reason", quarantine_reason(view_log))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "log_file",
        "_id",
        "reason",
        F.when(F.col("reason") == "malformed", F.col("_corrupt_record")).alias("raw"),
    )
    return clean, bad


def quarantine_and_profile(
    view_log: DataFrame, catalog: DataFrame | None, quarantine_path: str
) -> DataFrame:
    """Write quarantined rows to their own new table and profile the clean rows."""
    clean, bad = split_quarantine(view_log)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return contract_profile(log_events(clean, catalog))


def contract_code_variants(payload: DataFrame) -> DataFrame:
    """Raw contract codes whose canonical form is shared with another raw code.

    Canonicalisation (NFKC, trim, upper case) runs once per distinct raw code,
    after the log has been reduced to one row per code.
    """
    codes = (
        payload.where(F.col("Contract").isNotNull())
        .groupBy("Contract")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("canonical", canonical_code(F.col("Contract")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return codes.withColumn("__n", spellings).where(F.col("__n") >= 2).select(
        "Contract", "canonical", "events"
    )


def stale_label_audit(content_stats: DataFrame) -> DataFrame:
    """Stored profile rows whose labels disagree with their own durations."""
    values = {c: F.col(PLAIN_NAMES[c]) for c in CATEGORIES}
    audited = content_stats.select(
        F.col("contract").alias("Contract"),
        F.col("most_watched").alias("Most_Watched"),
        F.col("customer_taste").alias("Customer_Taste"),
        most_watched(values).alias("expected_most_watched"),
        customer_taste(values).alias("expected_taste"),
    )
    return audited.where(
        ~F.col("Most_Watched").eqNullSafe(F.col("expected_most_watched"))
        | ~F.col("Customer_Taste").eqNullSafe(F.col("expected_taste"))
    )


def profile_method_agreement(single_pass: DataFrame, by_day: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Contracts where the two profile methods differ, with the differing columns."""
    a = single_pass.select(
        "Contract", *[F.col(f"`{c}`").alias(f"a{i}") for i, c in enumerate(PROFILE_COLUMNS[1:])]
    )
    b = by_day.select(
        "Contract", *[F.col(f"`{c}`").alias(f"b{i}") for i, c in enumerate(PROFILE_COLUMNS[1:])]
    )
    j = a.join(b, "Contract", "full_outer")
    flags = []
    for i, name in enumerate(PROFILE_COLUMNS[1:]):
        x, y = F.col(f"a{i}"), F.col(f"b{i}")
        if name in CATEGORIES:
            same = x.eqNullSafe(y) | (F.abs(x - y) <= F.lit(rel) * F.greatest(F.abs(x), F.abs(y)))
        else:
            same = x.eqNullSafe(y)
        flags.append(F.when(~F.coalesce(same, F.lit(False)), F.lit(name)))
    differs = F.concat_ws(",", *flags)
    return j.select("Contract", differs.alias("differs")).where(F.col("differs") != "")


# --- jobs over the tables -------------------------------------------------


def _view_log(spark, d):
    return read_table(spark, d, "view_log")


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_outliers(payload_rows(_view_log(spark, data_dir), "_id"))


def run_duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_record_report(_view_log(spark, data_dir))


def run_resent_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_record_conflicts(_view_log(spark, data_dir))


def run_log_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_file_quality_report(_view_log(spark, data_dir), read_table(spark, data_dir, "app_catalog"))


def run_quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table; it and the profile of the clean rows are written under the shared work folder."""
    path = fresh_dir(spark, "quarantine")
    profile = quarantine_and_profile(_view_log(spark, data_dir), read_table(spark, data_dir, "app_catalog"), f"{path}/rejected")
    profile.write.parquet(f"{path}/profile")
    return spark.read.parquet(f"{path}/rejected")


def run_clean_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable lines to their own table, then profile the clean rows."""
    path = fresh_dir(spark, "quarantine")
    return quarantine_and_profile(
        _view_log(spark, data_dir), read_table(spark, data_dir, "app_catalog"), path
    )


def run_contract_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_code_variants(payload_rows(_view_log(spark, data_dir)))


def run_stale_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_label_audit(read_table(spark, data_dir, "content_stats"))


def run_profile_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    events = profile_events(spark, data_dir)
    return profile_method_agreement(contract_profile(events), contract_profile_by_day(events))


# --- result SQL (DuckDB) ----------------------------------------------------


DURATION_OUTLIERS_SQL = f"""WITH ev AS ({EVENTS_SQL}),
k AS (SELECT log_file, _id, Contract, AppName, duration,
             CASE WHEN isnan(duration) THEN 'nan' WHEN duration < 0 THEN 'negative'
                  WHEN duration > 86400 THEN 'over_day' END AS kind FROM ev)
SELECT * FROM k WHERE kind IS NOT NULL"""

DUPLICATE_RECORD_REPORT_SQL = """SELECT log_file, _id, _source.Contract AS Contract, _source.Mac AS Mac,
       _source.AppName AS AppName, _source.TotalDuration AS TotalDuration, count(*) AS copies
FROM view_log GROUP BY log_file, _index, _type, _id, _source, _corrupt_record, ingest_ts
HAVING count(*) > 1"""

RESENT_RECORD_CONFLICTS_SQL = """SELECT _id, count(*) AS rows, count(DISTINCT struct_pack(s := _source)) AS versions,
       count(DISTINCT _source.TotalDuration) AS durations,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM view_log WHERE _id IS NOT NULL GROUP BY _id
HAVING count(DISTINCT struct_pack(s := _source)) > 1"""

LOG_FILE_QUALITY_REPORT_SQL = (
    """WITH r AS (
  SELECT v.*, COALESCE(c.category, 'Error') AS category, """
    + DURATION_SQL.format(t="v._source.TotalDuration")
    + """ AS d
  FROM view_log v LEFT JOIN app_catalog c ON c.app_code = v._source.AppName),
dist AS (SELECT log_file, count(*) AS n FROM (
  SELECT DISTINCT log_file, _index, _type, _id, _source, _corrupt_record, ingest_ts FROM view_log) GROUP BY log_file)
SELECT r.log_file, count(*) AS rows,
  count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS malformed,
  count(*) FILTER (WHERE _source IS NULL AND _corrupt_record IS NULL) AS no_payload,
  count(*) FILTER (WHERE _source IS NOT NULL AND _source.Contract IS NULL) AS no_contract,
  count(*) FILTER (WHERE _source IS NOT NULL AND _source.Mac IS NULL) AS no_mac,
  count(*) FILTER (WHERE _source IS NOT NULL AND _source.AppName IS NULL) AS no_app,
  count(*) FILTER (WHERE _source IS NOT NULL AND _source.TotalDuration IS NOT NULL AND d IS NULL) AS bad_duration,
  count(*) FILTER (WHERE _source IS NOT NULL AND isnan(d)) AS nan_duration,
  count(*) FILTER (WHERE _source IS NOT NULL AND d < 0 AND NOT isnan(d)) AS negative_duration,
  count(*) FILTER (WHERE _source IS NOT NULL AND category = 'Error') AS unmapped_app,
  count(*) - any_value(dist.n) AS repeats,
  count(*) FILTER (WHERE ingest_ts::DATE < strptime(substr(r.log_file, 1, 8), '%Y%m%d')::DATE) AS late_rows
FROM r JOIN dist USING (log_file) GROUP BY r.log_file"""
)

QUARANTINE_BAD_RECORDS_SQL = (
    """WITH r AS (SELECT log_file, _id, _corrupt_record, _source, """
    + DURATION_SQL.format(t="_source.TotalDuration")
    + """ AS d FROM view_log),
t AS (SELECT log_file, _id,
        CASE WHEN _corrupt_record IS NOT NULL THEN 'malformed'
             WHEN _source IS NULL THEN 'no_payload'
             WHEN _source.Contract IS NULL THEN 'no_contract'
             WHEN _source.TotalDuration IS NOT NULL AND (d IS NULL OR isnan(d)) THEN 'bad_duration' END AS reason,
        _corrupt_record FROM r)
SELECT log_file, _id, reason, CASE WHEN reason = 'malformed' THEN _corrupt_record END AS raw
FROM t WHERE reason IS NOT NULL"""
)

STALE_LABEL_AUDIT_SQL = """WITH s AS (
  SELECT contract AS Contract, most_watched AS Most_Watched, customer_taste AS Customer_Taste,
    CASE greatest(truyen_hinh, phim_truyen, giai_tri, thieu_nhi, the_thao)
      WHEN truyen_hinh THEN 'Truyền Hình' WHEN phim_truyen THEN 'Phim Truyện' WHEN giai_tri THEN 'Giải Trí'
      WHEN thieu_nhi THEN 'Thiếu Nhi' WHEN the_thao THEN 'Thể Thao' ELSE 'Error' END AS expected_most_watched,
    CASE WHEN giai_tri > 0 THEN 'Giải Trí' WHEN thieu_nhi > 0 THEN 'Thiếu Nhi' WHEN the_thao > 0 THEN 'Thể Thao'
      WHEN truyen_hinh > 0 THEN 'Truyền Hình' WHEN phim_truyen > 0 THEN 'Phim Truyện' ELSE 'Error' END AS expected_taste
  FROM content_stats)
SELECT * FROM s WHERE Most_Watched IS DISTINCT FROM expected_most_watched
                   OR Customer_Taste IS DISTINCT FROM expected_taste"""

# The profile of the rows that pass quarantine: a payload, a contract, and a
# duration that is null or a number (not NaN, not junk text).
CLEAN_CONTRACT_PROFILE_SQL = f"""WITH ev0 AS ({EVENTS_SQL}),
ev AS (SELECT * FROM ev0 WHERE Contract IS NOT NULL
       AND NOT (TotalDuration IS NOT NULL AND (duration IS NULL OR isnan(duration)))),
p AS (SELECT Contract, {FILLED_SUMS_SQL}, count(Mac) AS TotalDevices FROM ev GROUP BY Contract)
SELECT *, {MOST_WATCHED_SQL} AS Most_Watched, {TASTE_SQL} AS Customer_Taste FROM p"""
