"""Contract activity over the log span: summaries, streaks, cohorts, label changes.

Everything works on active (contract, day) pairs, the log reduced to one row
per contract and daily file.  Windows are partitioned by contract, and a
contract has at most one row per day of the span, so no window partition
grows with the number of log rows.  Dates are the dates in the file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.plans.profiles import daily_partial_profiles, profile_events
from viewstat.plans.sql_fragments import EVENTS_SQL, FILLED_SUMS_SQL, TASTE_SQL
from viewstat.sources.json_logs import daily_files
from viewstat.sources.tables import payload_rows, read_table


def active_days(payload: DataFrame) -> DataFrame:
    """Distinct (Contract, log_date) pairs of rows with a non-null contract."""
    return (
        payload.where(F.col("Contract").isNotNull())
        .select("Contract", log_date("log_file").alias("log_date"))
        .distinct()
    )


def contract_activity_summary(payload: DataFrame, view_log: DataFrame) -> DataFrame:
    """Per contract: first and last day, active days, events, devices, days since last."""
    grain = (
        payload.where(F.col("Contract").isNotNull())
        .groupBy("Contract", log_date("log_file").alias("log_date"), "Mac")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last_log_day = view_log.select(F.max(log_date("log_file"))).scalar()
    summary = grain.groupBy("Contract").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count_distinct("log_date").alias("active_days"),
        F.sum("n").alias("events"),
        F.count_distinct("Mac").alias("devices"),
    )
    return summary.withColumn(
        "days_since_last", F.date_diff(last_log_day, F.col("last_day")).cast("int")
    )


def viewing_streaks(payload: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per contract, and where it starts.

    Consecutive days share ``log_date - row_number``; each such island is a
    streak.  The earliest of the longest streaks is reported.
    """
    days = active_days(payload)
    w = Window.partitionBy("Contract").orderBy("log_date")
    islands = days.withColumn("__island", F.date_sub("log_date", F.row_number().over(w)))
    streaks = islands.groupBy("Contract", "__island").agg(
        F.count(F.lit(1)).alias("len"), F.min("log_date").alias("start")
    )
    best = F.min(F.struct((-F.col("len")).alias("neg"), F.col("start").alias("start")))
    return streaks.groupBy("Contract").agg(best.alias("__b")).select(
        "Contract",
        (-F.col("__b.neg")).cast("int").alias("longest_streak"),
        F.col("__b.start").alias("streak_start"),
    )


def first_days(payload: DataFrame) -> DataFrame:
    return active_days(payload).groupBy("Contract").agg(F.min("log_date").alias("first_day"))


def new_contracts_by_day(payload: DataFrame) -> DataFrame:
    """Contracts first seen on each day, and the running total."""
    per_day = first_days(payload).groupBy(F.col("first_day").alias("log_date")).agg(
        F.count(F.lit(1)).alias("new_contracts")
    )
    # one row per day of the span: a bounded table, so a whole-table window is fine
    w = Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative", F.sum("new_contracts").over(w))


def retention_cohorts(payload: DataFrame) -> DataFrame:
    """For each first-seen day, how many of its contracts are active k days later."""
    days = active_days(payload)
    cohort = days.withColumn(
        "cohort_day", F.min("log_date").over(Window.partitionBy("Contract"))
    ).withColumn("day_offset", F.date_diff("log_date", "cohort_day").cast("int"))
    counts = cohort.groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("active"))
    # every contract is active on its own first day, so offset 0 is the cohort size;
    # the table has at most (days in span)^2 rows
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_day")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "rate", F.col("active") / F.col("cohort_size")
    )


def taste_change_day_over_day(partials: DataFrame) -> DataFrame:
    """Contracts whose daily taste differs from their previous active day's taste."""
    w = Window.partitionBy("Contract").orderBy("log_date")
    lagged = partials.select(
        "Contract",
        "log_date",
        F.lag("log_date").over(w).alias("prev_date"),
        F.lag("Customer_Taste").over(w).alias("prev_taste"),
        F.col("Customer_Taste").alias("taste"),
    )
    return lagged.where(F.col("prev_date").isNotNull() & (F.col("prev_taste") != F.col("taste")))


def missing_log_days(
    spark: SparkSession, view_log: DataFrame, start_yyyymmdd: str, end_yyyymmdd: str
) -> DataFrame:
    """Days from start to end (inclusive) with no daily file in the log.

    Raises ``ValueError`` for an invalid date or a start after the end.
    """
    n_days = len(daily_files(start_yyyymmdd, end_yyyymmdd))
    start = F.to_date(F.lit(start_yyyymmdd), "yyyyMMdd")
    calendar = spark.range(n_days).select(
        F.date_add(start, F.col("id").cast("int")).alias("log_date")
    ).withColumn("log_file", F.concat(F.date_format("log_date", "yyyyMMdd"), F.lit(".json")))
    files = view_log.select("log_file").distinct()
    return calendar.join(files, "log_file", "left_anti").select("log_date")


# --- jobs over the tables -------------------------------------------------


def _view_log(spark, d):
    return read_table(spark, d, "view_log")


def run_contract_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    vl = _view_log(spark, data_dir)
    return contract_activity_summary(payload_rows(vl), vl)


def run_viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_streaks(payload_rows(_view_log(spark, data_dir)))


def run_new_contracts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_contracts_by_day(payload_rows(_view_log(spark, data_dir)))


def run_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(payload_rows(_view_log(spark, data_dir)))


def run_taste_change_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    partials = daily_partial_profiles(profile_events(spark, data_dir, with_date=True), "log_date")
    return taste_change_day_over_day(partials)


def run_missing_log_days(
    spark: SparkSession, data_dir: str, start: str = "20240301", end: str = "20240331"
) -> DataFrame:
    return missing_log_days(spark, _view_log(spark, data_dir), start, end)


# --- result SQL (DuckDB) ----------------------------------------------------

_ACTIVE = """SELECT DISTINCT _source.Contract AS Contract,
       strptime(substr(log_file, 1, 8), '%Y%m%d')::DATE AS log_date
  FROM view_log WHERE _source IS NOT NULL AND _source.Contract IS NOT NULL"""

CONTRACT_ACTIVITY_SUMMARY_SQL = """WITH ev AS (
  SELECT _source.Contract AS Contract, _source.Mac AS Mac,
         strptime(substr(log_file, 1, 8), '%Y%m%d')::DATE AS log_date
  FROM view_log WHERE _source IS NOT NULL AND _source.Contract IS NOT NULL),
mx AS (SELECT max(strptime(substr(log_file, 1, 8), '%Y%m%d')::DATE) AS d FROM view_log)
SELECT Contract, min(log_date) AS first_day, max(log_date) AS last_day,
       count(DISTINCT log_date) AS active_days, count(*) AS events, count(DISTINCT Mac) AS devices,
       datediff('day', max(log_date), any_value(mx.d))::INT AS days_since_last
FROM ev CROSS JOIN mx GROUP BY Contract"""

VIEWING_STREAKS_SQL = f"""WITH a AS ({_ACTIVE}),
i AS (SELECT Contract, log_date,
             log_date - (row_number() OVER (PARTITION BY Contract ORDER BY log_date))::INT AS island FROM a),
s AS (SELECT Contract, count(*) AS len, min(log_date) AS start FROM i GROUP BY Contract, island)
SELECT Contract, max(len)::INT AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM s GROUP BY Contract"""

NEW_CONTRACTS_BY_DAY_SQL = f"""WITH a AS ({_ACTIVE}),
f AS (SELECT Contract, min(log_date) AS d FROM a GROUP BY Contract),
n AS (SELECT d AS log_date, count(*) AS new_contracts FROM f GROUP BY d)
SELECT log_date, new_contracts, (sum(new_contracts) OVER (ORDER BY log_date))::BIGINT AS cumulative FROM n"""

RETENTION_COHORTS_SQL = f"""WITH a AS ({_ACTIVE}),
f AS (SELECT Contract, min(log_date) AS cohort_day FROM a GROUP BY Contract),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day),
r AS (SELECT f.cohort_day, datediff('day', f.cohort_day, a.log_date)::INT AS day_offset, count(*) AS active
      FROM a JOIN f USING (Contract) GROUP BY 1, 2)
SELECT r.cohort_day, r.day_offset, r.active, s.cohort_size, r.active / s.cohort_size AS rate
FROM r JOIN s USING (cohort_day)"""

MISSING_LOG_DAYS_SQL = """SELECT d::DATE AS log_date
FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
WHERE strftime(d, '%Y%m%d') || '.json' NOT IN (SELECT log_file FROM view_log)"""

TASTE_CHANGE_DAY_OVER_DAY_SQL = f"""WITH ev AS ({EVENTS_SQL}),
d AS (SELECT log_date, Contract, {FILLED_SUMS_SQL}
      FROM ev WHERE Contract IS NOT NULL GROUP BY log_date, Contract),
t AS (SELECT Contract, log_date, {TASTE_SQL} AS taste FROM d),
l AS (SELECT Contract, log_date, lag(log_date) OVER (PARTITION BY Contract ORDER BY log_date) AS prev_date,
             lag(taste) OVER (PARTITION BY Contract ORDER BY log_date) AS prev_taste, taste FROM t)
SELECT * FROM l WHERE prev_date IS NOT NULL AND prev_taste <> taste"""
