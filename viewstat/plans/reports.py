"""Viewing reports over the classified log and the profile.

All reports read payload rows of ``view_log`` (rows whose ``_source`` is
null are not events).  Categories come from ``app_catalog`` with ``Error``
for anything unmapped; durations are summed only where they parse to a
number that is not NaN, and a group with none sums to 0.  Contracts and
devices are compared exactly as written in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstat.functions.durations import parse_duration, usable_duration
from viewstat.functions.dates import log_date
from viewstat.functions.taxonomy import CATEGORIES, PLAIN_NAMES
from viewstat.operators.aggregates import device_count, duration_by_type, event_count, run_counts
from viewstat.operators.ranking import global_rank, top_k_per_group
from viewstat.plans.profiles import CONTRACT_PROFILE_SQL, profile_events, run_contract_profile
from viewstat.plans.sql_fragments import EVENTS_SQL, USABLE
from viewstat.sources.catalog import with_category
from viewstat.sources.json_logs import VIEW_LOG_SCHEMA
from viewstat.sources.tables import PAYLOAD_FIELDS, payload_rows, read_table


def _total_duration() -> F.Column:
    return F.coalesce(F.sum(usable_duration(F.col("duration"))), F.lit(0.0))


def daily_category_totals(events: DataFrame) -> DataFrame:
    """Per (log_date, category): events, usable viewing time, distinct contracts."""
    return events.groupBy("log_date", "category").agg(
        F.count(F.lit(1)).alias("events"),
        _total_duration().alias("total_duration"),
        F.count_distinct("Contract").alias("contracts"),
    )


def daily_active_contracts(events: DataFrame) -> DataFrame:
    """Per log_date: events, distinct contracts, distinct devices.

    Repeats are collapsed to (day, contract, device) counts first, so the two
    distinct counts run over a much smaller set.
    """
    grain = events.groupBy("log_date", "Contract", "Mac").agg(F.count(F.lit(1)).alias("n"))
    return grain.groupBy("log_date").agg(
        F.sum("n").alias("events"),
        F.count_distinct("Contract").alias("contracts"),
        F.count_distinct("Mac").alias("devices"),
    )


def app_usage_ranking(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per app code (null as one value): category, events, viewing time, audience, rank."""
    apps = events.groupBy("AppName").agg(
        F.count(F.lit(1)).alias("events"),
        _total_duration().alias("total_duration"),
        F.count_distinct("Contract").alias("contracts"),
    )
    apps = with_category(apps, catalog)
    ranked = global_rank(apps, [F.col("total_duration").desc()])
    return ranked.select("AppName", "category", "events", "total_duration", "contracts", F.col("rank").cast("int").alias("rank"))


def unpivot_profile(profile: DataFrame) -> DataFrame:
    """(category, Contract, value) rows: one per profile and category."""
    return profile.select(
        "Contract",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("category"), F.col(f"`{c}`").alias("value"))
                    for c in CATEGORIES
                ]
            )
        ).alias("cv"),
    ).select("cv.category", "Contract", "cv.value")


def top_contracts_per_category(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k largest positive values of each category; ties broken by contract code."""
    long = unpivot_profile(profile).where(F.col("value") > 0)
    top = top_k_per_group(long, ["category"], [F.col("value").desc(), F.col("Contract")], k)
    return top.select("category", F.col("rank").cast("int"), "Contract", "value")


def taste_distribution(profile: DataFrame) -> DataFrame:
    """Profiles per (Most_Watched, Customer_Taste) and their share of all profiles."""
    pairs = profile.groupBy("Most_Watched", "Customer_Taste").agg(
        F.count(F.lit(1)).alias("contracts")
    )
    # at most 5 x 6 label pairs: a bounded table, so a whole-table window is fine
    total = F.sum("contracts").over(Window.partitionBy())
    return pairs.withColumn("share", F.col("contracts") / total)


def hourly_viewing_profile(events: DataFrame) -> DataFrame:
    """Per (hour of ingest_ts, category): events and usable viewing time."""
    return (
        events.where(F.col("ingest_ts").isNotNull())
        .groupBy(F.hour("ingest_ts").alias("hour"), "category")
        .agg(F.count(F.lit(1)).alias("events"), _total_duration().alias("total_duration"))
    )


def category_share_vectors(profile: DataFrame) -> DataFrame:
    """Category shares of each profile whose values are all >= 0 and sum above 0."""
    vals = [F.col(f"`{c}`") for c in CATEGORIES]
    total = sum(vals[1:], vals[0])
    ok = F.lit(True)
    for v in vals:
        ok = ok & (v >= 0)
    out = profile.where(ok & (total > 0)).select("Contract", total.alias("total"), *vals)
    return out.select(
        "Contract",
        "total",
        *[(F.col(f"`{c}`") / F.col("total")).alias(f"share_{PLAIN_NAMES[c]}") for c in CATEGORIES],
    )


def category_cooccurrence(profile: DataFrame) -> DataFrame:
    """Support, confidence and lift of watching category b given category a.

    One global aggregate over the profile computes every count; the 20
    ordered pairs are then unfolded from that single row.
    """
    flags = {c: F.when(F.col(f"`{c}`") > 0, 1).otherwise(0) for c in CATEGORIES}
    aggs = [F.count(F.lit(1)).alias("N")]
    aggs += [F.sum(flags[c]).alias(f"w{i}") for i, c in enumerate(CATEGORIES)]
    pairs = [(i, j) for i in range(len(CATEGORIES)) for j in range(len(CATEGORIES)) if i != j]
    aggs += [F.sum(flags[CATEGORIES[i]] * flags[CATEGORIES[j]]).alias(f"b{i}_{j}") for i, j in pairs]
    counts = profile.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(CATEGORIES[i]).alias("a"),
                    F.lit(CATEGORIES[j]).alias("b"),
                    F.coalesce(F.col(f"b{i}_{j}"), F.lit(0)).cast("long").alias("both"),
                    F.col(f"w{i}").alias("wa"),
                    F.col(f"w{j}").alias("wb"),
                )
                for i, j in pairs
            ]
        )
    )
    out = counts.select("N", rows.alias("p")).select("N", "p.*")
    n = F.col("N").cast("double")
    confidence = F.try_divide(F.col("both").cast("double"), F.nullif(F.col("wa"), F.lit(0)))
    b_rate = F.try_divide(F.col("wb").cast("double"), F.nullif(n, F.lit(0.0)))
    return out.select(
        "a",
        "b",
        "both",
        F.try_divide(F.col("both").cast("double"), F.nullif(n, F.lit(0.0))).alias("support"),
        confidence.alias("confidence"),
        F.try_divide(F.nullif(confidence, F.lit(0.0)), F.nullif(b_rate, F.lit(0.0))).alias("lift"),
    )


def classify_app(payload: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per app code (null as one value): its category (``Type``) and events."""
    apps = payload.groupBy("AppName").agg(F.count(F.lit(1)).alias("events"))
    return with_category(apps, catalog, out="Type").select("AppName", "Type", "events")


def cast_duration(payload: DataFrame) -> DataFrame:
    """Per distinct duration text (null as one value): its parsed double and row count."""
    texts = payload.groupBy("TotalDuration").agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("TotalDuration", parse_duration("TotalDuration").alias("duration"), "rows")


def scan_envelope(view_log: DataFrame) -> DataFrame:
    """Every log row with the payload fields promoted and the envelope dropped."""
    return view_log.select("log_file", *[F.col(f"_source.{f}").alias(f) for f in PAYLOAD_FIELDS])


# --- jobs over the tables -------------------------------------------------


def _view_log(spark, data_dir):
    return read_table(spark, data_dir, "view_log")


def run_daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_category_totals(profile_events(spark, data_dir, with_date=True))


def run_daily_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = payload_rows(_view_log(spark, data_dir)).withColumn("log_date", log_date("log_file"))
    return daily_active_contracts(events)


def run_app_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    events = payload_rows(_view_log(spark, data_dir)).withColumn(
        "duration", parse_duration("TotalDuration")
    )
    return app_usage_ranking(events, read_table(spark, data_dir, "app_catalog"))


def run_top_contracts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contracts_per_category(run_contract_profile(spark, data_dir))


def run_taste_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return taste_distribution(run_contract_profile(spark, data_dir))


def run_hourly_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_viewing_profile(profile_events(spark, data_dir, "ingest_ts"))


def run_category_share_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share_vectors(run_contract_profile(spark, data_dir))


def run_category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_cooccurrence(run_contract_profile(spark, data_dir))


def run_classify_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_app(payload_rows(_view_log(spark, data_dir)), read_table(spark, data_dir, "app_catalog"))


def run_cast_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_duration(payload_rows(_view_log(spark, data_dir)))


def run_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_by_type(profile_events(spark, data_dir))


def run_device_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_count(payload_rows(_view_log(spark, data_dir)))


def run_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_count(payload_rows(_view_log(spark, data_dir)))


def run_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_counts(_view_log(spark, data_dir), run_contract_profile(spark, data_dir))


def run_scan_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_envelope(read_table(spark, data_dir, "view_log", VIEW_LOG_SCHEMA))


# --- result SQL (DuckDB) ----------------------------------------------------

DAILY_CATEGORY_TOTALS_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT log_date, category, count(*) AS events,
       COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration,
       count(DISTINCT Contract) AS contracts
FROM ev GROUP BY log_date, category"""

DAILY_ACTIVE_CONTRACTS_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT log_date, count(*) AS events, count(DISTINCT Contract) AS contracts,
       count(DISTINCT Mac) AS devices
FROM ev GROUP BY log_date"""

APP_USAGE_RANKING_SQL = f"""WITH ev AS ({EVENTS_SQL}),
a AS (SELECT AppName, any_value(category) AS category, count(*) AS events,
             COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration,
             count(DISTINCT Contract) AS contracts
      FROM ev GROUP BY AppName)
SELECT *, (rank() OVER (ORDER BY total_duration DESC))::INT AS rank FROM a"""

TOP_CONTRACTS_PER_CATEGORY_SQL = """WITH p AS ({profile}),
l AS (SELECT category, Contract, value FROM p
      UNPIVOT (value FOR category IN ("Truyền Hình", "Phim Truyện", "Giải Trí", "Thiếu Nhi", "Thể Thao"))),
r AS (SELECT category, (row_number() OVER (PARTITION BY category ORDER BY value DESC, Contract))::INT AS rank,
             Contract, value FROM l WHERE value > 0)
SELECT * FROM r WHERE rank <= 10"""

TASTE_DISTRIBUTION_SQL = """WITH p AS ({profile})
SELECT Most_Watched, Customer_Taste, count(*) AS contracts,
       count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY Most_Watched, Customer_Taste"""

HOURLY_VIEWING_PROFILE_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT hour(ingest_ts)::INT AS hour, category, count(*) AS events,
       COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration
FROM ev WHERE ingest_ts IS NOT NULL GROUP BY 1, 2"""

CATEGORY_SHARE_VECTORS_SQL = """WITH p AS ({profile}),
t AS (SELECT *, "Truyền Hình" + "Phim Truyện" + "Giải Trí" + "Thiếu Nhi" + "Thể Thao" AS total FROM p
      WHERE "Truyền Hình" >= 0 AND "Phim Truyện" >= 0 AND "Giải Trí" >= 0 AND "Thiếu Nhi" >= 0 AND "Thể Thao" >= 0)
SELECT Contract, total, "Truyền Hình" / total AS share_truyen_hinh, "Phim Truyện" / total AS share_phim_truyen,
       "Giải Trí" / total AS share_giai_tri, "Thiếu Nhi" / total AS share_thieu_nhi,
       "Thể Thao" / total AS share_the_thao
FROM t WHERE total > 0"""

CATEGORY_COOCCURRENCE_SQL = """WITH p AS ({profile}),
l AS (SELECT Contract, category FROM p
      UNPIVOT (value FOR category IN ("Truyền Hình", "Phim Truyện", "Giải Trí", "Thiếu Nhi", "Thể Thao"))
      WHERE value > 0),
n AS (SELECT count(*)::DOUBLE AS n FROM p),
w AS (SELECT category, count(*) AS w FROM l GROUP BY category),
cats AS (SELECT unnest(['Truyền Hình', 'Phim Truyện', 'Giải Trí', 'Thiếu Nhi', 'Thể Thao']) AS c),
pairs AS (SELECT x.c AS a, y.c AS b FROM cats x, cats y WHERE x.c <> y.c),
bo AS (SELECT l1.category AS a, l2.category AS b, count(*) AS both
       FROM l l1 JOIN l l2 ON l1.Contract = l2.Contract AND l1.category <> l2.category GROUP BY 1, 2)
SELECT pairs.a, pairs.b, COALESCE(bo.both, 0) AS both,
       COALESCE(bo.both, 0) / NULLIF(n.n, 0) AS support,
       COALESCE(bo.both, 0) / NULLIF(wa.w, 0) AS confidence,
       (NULLIF(bo.both, 0) / NULLIF(wa.w, 0)) / NULLIF(wb.w / NULLIF(n.n, 0), 0) AS lift
FROM pairs CROSS JOIN n
LEFT JOIN bo ON bo.a = pairs.a AND bo.b = pairs.b
LEFT JOIN w wa ON wa.category = pairs.a
LEFT JOIN w wb ON wb.category = pairs.b"""

CLASSIFY_APP_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT AppName, any_value(category) AS Type, count(*) AS events FROM ev GROUP BY AppName"""

CAST_DURATION_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT TotalDuration, any_value(duration) AS duration, count(*) AS rows FROM ev GROUP BY TotalDuration"""

DURATION_BY_TYPE_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT Contract, category AS Type, sum(duration) AS TotalDuration FROM ev GROUP BY Contract, category"""

DEVICE_COUNT_SQL = """SELECT _source.Contract AS Contract, count(_source.Mac) AS TotalDevices
FROM view_log WHERE _source IS NOT NULL GROUP BY 1"""

EVENT_COUNT_SQL = """SELECT _source.Contract AS Contract, count(*) AS TotalDevices
FROM view_log WHERE _source IS NOT NULL GROUP BY 1"""

RUN_COUNTS_SQL = """SELECT (SELECT count(*) FROM view_log) AS raw_records,
       (SELECT count(DISTINCT _source.Contract) FROM view_log WHERE _source IS NOT NULL) AS profile_contracts"""

SCAN_ENVELOPE_SQL = """SELECT log_file, _source.Contract AS Contract, _source.Mac AS Mac,
       _source.AppName AS AppName, _source.TotalDuration AS TotalDuration FROM view_log"""

TOP_CONTRACTS_PER_CATEGORY_SQL = TOP_CONTRACTS_PER_CATEGORY_SQL.replace("{profile}", CONTRACT_PROFILE_SQL)
TASTE_DISTRIBUTION_SQL = TASTE_DISTRIBUTION_SQL.replace("{profile}", CONTRACT_PROFILE_SQL)
CATEGORY_SHARE_VECTORS_SQL = CATEGORY_SHARE_VECTORS_SQL.replace("{profile}", CONTRACT_PROFILE_SQL)
CATEGORY_COOCCURRENCE_SQL = CATEGORY_COOCCURRENCE_SQL.replace("{profile}", CONTRACT_PROFILE_SQL)
