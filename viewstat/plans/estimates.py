"""Estimates and distribution summaries of the log.

Approximate jobs use Spark's mergeable sketches: HyperLogLog sketches
(``hll_sketch_agg``) for distinct counts, whose per-day sketches are unioned
for the whole span without re-reading the log, and KLL sketches for
quantiles.  Each sketch is built map-side and merged in the shuffle, so hot
keys cost nothing extra.  Exact quantiles use the bucketed three-pass method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.functions.durations import usable_duration
from viewstat.operators.events import classify_events
from viewstat.operators.quantiles import exact_quantiles
from viewstat.plans.profiles import profile_events
from viewstat.plans.sql_fragments import EVENTS_SQL, USABLE
from viewstat.sources.tables import payload_rows, read_table

# HLL sketch size: 2^14 registers, about 0.8% relative standard error
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_NAMES = ("p50", "p90", "p99")


def _told_apart(name: str) -> Column:
    """The value with a mark before it: sketches leave out the empty string."""
    return F.concat(F.lit("="), F.col(name))


def approx_daily_distinct_devices(payload: DataFrame) -> DataFrame:
    """Estimated distinct devices and contracts per log day."""
    return payload.groupBy(log_date("log_file").alias("log_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_told_apart("Mac"), HLL_LG_K)).alias("devices"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_told_apart("Contract"), HLL_LG_K)).alias("contracts"),
    )


def category_audience_sketches(classified: DataFrame) -> DataFrame:
    """(log_date, category, sk): one HLL sketch of contracts per day and category.

    The sketches are plain binary values: store them, and merge any set of days
    or partitions later with :func:`merge_audience_sketches` without the log.
    """
    return (
        classified.where(F.col("Contract").isNotNull())
        .groupBy("log_date", "category")
        .agg(F.hll_sketch_agg(_told_apart("Contract"), HLL_LG_K).alias("sk"))
    )


def merge_audience_sketches(sketches: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Union stored sketches over everything but ``by`` and estimate distinct contracts."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("contracts")
    )


def approx_category_audience(classified: DataFrame) -> DataFrame:
    """Estimated distinct contracts per (day, category), plus the whole span per category.

    The span rows merge the daily sketches; the log is read once.
    """
    daily = category_audience_sketches(classified)
    span = daily.groupBy("category").agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit(None).cast("date").alias("log_date"), "category", "sk"
    )
    return daily.unionByName(span).select(
        "log_date", "category", F.hll_sketch_estimate("sk").alias("contracts")
    )


def approx_duration_quantiles(classified: DataFrame, relative_error_k: int = 800) -> DataFrame:
    """Per category: exact count and KLL-sketch estimates of p50, p90, p99.

    A KLL sketch with k = 800 keeps the normalised rank error well under 1%.
    """
    vals = classified.withColumn("v", usable_duration(F.col("duration"))).where(F.col("v").isNotNull())
    sk = vals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double("v", relative_error_k).alias("sk"),
    )
    return sk.select(
        "category",
        "n",
        *[
            F.kll_sketch_get_quantile_double("sk", F.lit(q)).alias(name)
            for q, name in zip(QUANTILES, QUANTILE_NAMES)
        ],
    )


def duration_quantiles_exact(classified: DataFrame) -> DataFrame:
    """Per category: count and exact nearest-rank p50, p90, p99 of usable durations."""
    vals = classified.withColumn("v", usable_duration(F.col("duration"))).where(F.col("v").isNotNull())
    return exact_quantiles(vals, "category", "v", QUANTILES, QUANTILE_NAMES).select(
        "category", "n", *QUANTILE_NAMES
    )


def heavy_hitter_contracts(payload: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Contracts with at least ``threshold`` of all events (non-null contracts).

    Counts are exact: a grouped count is combined map-side, so even a contract
    holding a third of all rows costs one partial row per task.  The total is
    a scalar subquery, not a join.
    """
    rows = payload.where(F.col("Contract").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("Contract").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events") >= F.lit(threshold) * total).select(
        "Contract", "events", (F.col("events") / total).alias("share")
    )


def sampled_category_totals(
    payload: DataFrame, catalog: DataFrame | None, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Category totals estimated from a Bernoulli sample of log lines.

    The sample is drawn first, so only its lines are classified and have their
    duration parsed.  Each sampled line stands for 1/fraction lines.
    ``total_duration_se`` is the standard error of the estimated total under
    Bernoulli sampling: sqrt((1 - p) / p^2 * sum of squared sampled values).
    """
    p = float(fraction)
    drawn = payload.select("AppName", "TotalDuration").sample(withReplacement=False, fraction=p, seed=seed)
    s = classify_events(drawn, catalog).withColumn("v", usable_duration(F.col("duration")))
    per_cat = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("sv"),
        F.coalesce(F.sum(F.col("v") * F.col("v")), F.lit(0.0)).alias("sv2"),
    )
    return per_cat.select(
        "category",
        "sampled_rows",
        F.lit(p).alias("fraction"),
        (F.col("sampled_rows") / F.lit(p)).alias("estimated_events"),
        (F.col("sv") / F.lit(p)).alias("estimated_total_duration"),
        F.sqrt(F.col("sv2") * F.lit((1.0 - p) / (p * p))).alias("total_duration_se"),
    )


# --- jobs over the tables -------------------------------------------------


def run_approx_daily_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_distinct_devices(payload_rows(read_table(spark, data_dir, "view_log")))


def run_approx_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_category_audience(profile_events(spark, data_dir, with_date=True))


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_quantiles(profile_events(spark, data_dir))


def run_duration_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles_exact(profile_events(spark, data_dir))


def run_heavy_hitter_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_contracts(payload_rows(read_table(spark, data_dir, "view_log")))


def run_sampled_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_category_totals(payload_rows(read_table(spark, data_dir, "view_log")), read_table(spark, data_dir, "app_catalog"))


# --- result SQL (DuckDB) ----------------------------------------------------

DURATION_QUANTILES_EXACT_SQL = f"""WITH ev AS ({EVENTS_SQL}),
v AS (SELECT category, duration AS v FROM ev WHERE duration IS NOT NULL AND NOT isnan(duration)),
r AS (SELECT category, v, count(*) OVER (PARTITION BY category) AS n,
             count(*) OVER (PARTITION BY category ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
      FROM v)
SELECT category, any_value(n) AS n,
       min(v) FILTER (WHERE le >= ceil(0.5 * n)) AS p50,
       min(v) FILTER (WHERE le >= ceil(0.9 * n)) AS p90,
       min(v) FILTER (WHERE le >= ceil(0.99 * n)) AS p99
FROM r GROUP BY category"""

HEAVY_HITTER_CONTRACTS_SQL = """WITH r AS (SELECT _source.Contract AS Contract FROM view_log
            WHERE _source IS NOT NULL AND _source.Contract IS NOT NULL),
t AS (SELECT count(*) AS n FROM r)
SELECT Contract, count(*) AS events, count(*) / any_value(t.n) AS share
FROM r CROSS JOIN t GROUP BY Contract HAVING count(*) >= 0.01 * any_value(t.n)"""

# Exact counts that the approximate jobs estimate.
EXACT_DAILY_DISTINCT_SQL = """SELECT strptime(substr(log_file, 1, 8), '%Y%m%d')::DATE AS log_date,
       count(DISTINCT _source.Mac) AS devices, count(DISTINCT _source.Contract) AS contracts
FROM view_log WHERE _source IS NOT NULL GROUP BY 1"""

EXACT_CATEGORY_AUDIENCE_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT log_date, category, count(DISTINCT Contract) AS contracts FROM ev
WHERE Contract IS NOT NULL GROUP BY GROUPING SETS ((log_date, category), (category))"""

EXACT_CATEGORY_VALUES_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT category, duration AS v FROM ev WHERE duration IS NOT NULL AND NOT isnan(duration)"""

CATEGORY_USABLE_TOTALS_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT category, count(*) AS events, COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration
FROM ev GROUP BY category"""


