"""What contracts usually watch, together and from week to week.

* ``unusual_viewing_days``: days far from a contract's own median.
* ``app_bundles``: sets of apps that many contracts use together.
* ``weekly_audience_flow``: contracts that each category wins, keeps and loses,
  estimated from stored daily sketches.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration, usable_duration
from viewstat.plans.profiles import profile_events
from viewstat.plans.sql_fragments import EVENTS_SQL
from viewstat.session import fresh_dir, reuse
from viewstat.sources.tables import payload_rows, read_table

SPREADS = 10
BUNDLE_SUPPORT = 0.2
# theta sketch size: 2^14 hashes, about 0.8% relative standard error
THETA_LG_K = 14


def median(values: Column) -> Column:
    """Median of an array; the mean of the middle two if their number is even."""
    ordered = F.sort_array(values)
    n = F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_viewing_days(payload: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """Days whose viewing time is more than ``spreads`` times the contract's usual distance from its median.

    The log is reduced to daily totals first.  One row then holds a contract's
    days, of which there are as many as daily files, not records.
    """
    usable = usable_duration(parse_duration("TotalDuration"))
    rows = payload.select("Contract", log_date("log_file").alias("log_date"), usable.alias("seconds"))
    totals = rows.where(F.col("Contract").isNotNull() & F.col("seconds").isNotNull()).groupBy("Contract", "log_date").agg(F.sum("seconds").alias("total"))
    contracts = totals.groupBy("Contract").agg(F.collect_list(F.struct("log_date", "total")).alias("days"))
    contracts = contracts.withColumn("usual", median(F.col("days.total")))
    contracts = contracts.withColumn("spread", median(F.transform("days.total", lambda total: F.abs(total - F.col("usual")))))
    each = contracts.select("Contract", F.explode("days").alias("day"), "usual", "spread", F.size("days").cast("long").alias("days"))
    return each.select("Contract", "day.log_date", "day.total", "usual", "spread", "days").where(F.abs(F.col("total") - F.col("usual")) > spreads * F.col("spread"))


def app_bundles(payload: DataFrame, support: float = BUNDLE_SUPPORT) -> DataFrame:
    """Sets of two or more apps that at least a share ``support`` of contracts use in full.

    No app of such a set can be rarer than the set, so rare apps are left out
    before the apps of a contract are brought together.
    """
    uses = reuse(payload.where(F.col("Contract").isNotNull() & F.col("AppName").isNotNull()).select("Contract", "AppName").distinct())
    n = uses.agg(F.count_distinct("Contract")).first()[0]
    # exact: as a double, 0.07 of 100 contracts would be more than 7
    least = max(1, int((Decimal(str(support)) * n).to_integral_value(ROUND_CEILING)))
    apps = uses.groupBy("AppName").agg(F.count("Contract").alias("users")).where(F.col("users") >= least)
    baskets = reuse(uses.join(apps.select("AppName"), "AppName", "left_semi").groupBy("Contract").agg(F.collect_list("AppName").alias("items")))
    # the model takes its support as a share of the baskets, which leave out contracts with rare apps only
    found = FPGrowth(minSupport=(least - 0.5) / max(baskets.count(), 1)).fit(baskets).freqItemsets.where(F.size("items") > 1)
    # at most 1 / support apps for each app that a contract uses on average
    counts = {"": 0} | dict(apps.collect())
    users = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    by_chance = F.aggregate("items", F.lit(1.0), lambda chance, app: chance * users[app] / n)
    share = F.col("freq") / F.lit(max(n, 1))
    return found.select(F.sort_array("items").alias("apps"), F.col("freq").alias("contracts"), share.alias("support"), (share / by_chance).alias("lift"))


def audience_summaries(classified: DataFrame) -> DataFrame:
    """(log_date, category, audience): a theta sketch of each day's contracts.

    Theta sketches can be merged, intersected and subtracted, so stored ones
    answer who was kept or lost between any spans of days without the log.
    """
    # sketches leave out the empty string, so every code gets a mark before it
    contract = F.concat(F.lit("="), F.col("Contract"))
    known = classified.where(F.col("Contract").isNotNull() & F.col("log_date").isNotNull())
    return known.groupBy("log_date", "category").agg(F.theta_sketch_agg(contract, THETA_LG_K).alias("audience"))


def audience_flow(summaries: DataFrame, span: Column, following: Column, name: str = "span") -> DataFrame:
    """(name, category, kept, gained, lost): each span's audience against that of the span before.

    ``span`` tells which span a ``log_date`` belongs to, and ``following`` which
    one comes after it.  The last span with any audience is the last one told.
    """
    spans = summaries.select(span.alias("span"), following.alias("following"), "category", "audience")
    merged = spans.groupBy("span", "following", "category").agg(F.theta_union_agg("audience", THETA_LG_K).alias("audience"))
    last = spans.agg(F.max("span")).scalar()
    now = merged.select("span", "category", F.col("audience").alias("now"))
    before = merged.select(F.col("following").alias("span"), "category", F.col("audience").alias("before")).where(F.col("span") <= last)

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    def without(one: str, other: str) -> Column:
        return size(F.coalesce(F.theta_difference(one, other), F.col(one)))

    return now.join(before, ["span", "category"], "full_outer").select(
        F.col("span").alias(name), "category", size(F.theta_intersection("now", "before")).alias("kept"), without("now", "before").alias("gained"), without("before", "now").alias("lost")
    )


def weekly_audience_flow(summaries: DataFrame) -> DataFrame:
    """The flow from week to week; weeks begin on Monday."""
    monday = F.date_sub("log_date", F.weekday("log_date"))
    return audience_flow(summaries, monday, F.date_add(monday, 7), "week_start")


# --- jobs over the tables -------------------------------------------------


def run_unusual_viewing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_viewing_days(payload_rows(read_table(spark, data_dir, "view_log")))


def run_app_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_bundles(payload_rows(read_table(spark, data_dir, "view_log")))


def run_weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily summaries under the shared work folder and compares weeks from there."""
    path = fresh_dir(spark, "daily-audiences")
    audience_summaries(profile_events(spark, data_dir, with_date=True)).write.parquet(path)
    return weekly_audience_flow(spark.read.parquet(path))


# --- result SQL (DuckDB) ----------------------------------------------------

UNUSUAL_VIEWING_DAYS_SQL = f"""WITH t AS (SELECT Contract, log_date, sum(duration) AS total FROM ({EVENTS_SQL})
  WHERE Contract IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration) GROUP BY Contract, log_date),
u AS (SELECT *, median(total) OVER (PARTITION BY Contract) AS usual, count(*) OVER (PARTITION BY Contract) AS days FROM t),
s AS (SELECT *, median(abs(total - usual)) OVER (PARTITION BY Contract) AS spread FROM u)
SELECT Contract, log_date, total, usual, spread, days FROM s WHERE abs(total - usual) > 10 * spread"""

# Grows every set of apps by one later app at a time while enough contracts use all of it.
APP_BUNDLES_SQL = """WITH RECURSIVE u AS (SELECT DISTINCT _source.Contract AS c, _source.AppName AS app FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.AppName IS NOT NULL),
n AS (SELECT count(DISTINCT c) AS n FROM u),
f AS (SELECT app, list(c) AS users, count(*) / any_value(n.n) AS share FROM u, n GROUP BY app HAVING 5 * count(*) >= any_value(n.n)),
s(apps, users, chance) AS (
  SELECT [app], users, share FROM f
  UNION ALL
  SELECT list_append(s.apps, f.app), list_intersect(s.users, f.users), chance * share FROM s, f, n
  WHERE f.app > s.apps[-1] AND 5 * len(list_intersect(s.users, f.users)) >= n.n)
SELECT apps, len(users) AS contracts, len(users) / n.n AS support, len(users) / n.n / chance AS lift
FROM s, n WHERE len(apps) > 1"""

# Exact counts that the flow estimates.
EXACT_WEEKLY_AUDIENCE_FLOW_SQL = f"""WITH a AS (SELECT DISTINCT date_trunc('week', log_date)::DATE AS w, category, Contract
  FROM ({EVENTS_SQL}) WHERE Contract IS NOT NULL),
p AS (SELECT w + 7 AS w, category, Contract FROM a WHERE w < (SELECT max(w) FROM a))
SELECT w AS week_start, category, count(*) FILTER (WHERE a.Contract IS NOT NULL AND p.Contract IS NOT NULL) AS kept,
       count(*) FILTER (WHERE p.Contract IS NULL) AS gained, count(*) FILTER (WHERE a.Contract IS NULL) AS lost
FROM a FULL JOIN p USING (w, category, Contract) GROUP BY w, category"""
