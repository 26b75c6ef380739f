"""When viewing happened: sessions of a device, and viewings that run at once.

A log record is written when its viewing ends, so a viewing of ``d`` seconds
runs from ``d`` seconds before its write time up to it.  ``d`` is the duration
rounded down to whole seconds; anything outside 1 second to a day is no viewing
time (0).  The name of the daily file plays no part.

Neither job sorts the log by device or puts all of it in one order: both reduce
it to grouped counts, which Spark combines before the shuffle, and only then
look at rows in sequence.  What is left to put in sequence depends on the span
of time, not on the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstat.functions.durations import parse_duration
from viewstat.functions.times import DAY, HOUR, MINUTE, SECOND, from_micros, to_micros
from viewstat.plans.sql_fragments import EVENTS_SQL
from viewstat.sources.tables import payload_rows, read_table

SESSION_GAP_MINUTES = 30


def whole_seconds(duration: Column | str = "TotalDuration") -> Column:
    """Viewing seconds of a record: the duration rounded down if that gives 1 to 86400, else 0."""
    value = parse_duration(duration)
    # NaN and infinity compare as larger than every number
    return F.when((value >= 1) & (value < DAY // SECOND + 1), F.floor(value)).otherwise(F.lit(0)).cast("long")


def viewings(payload: DataFrame) -> DataFrame:
    """``payload`` rows that have a write time, with ``seconds`` and the ``start`` and ``end`` in microseconds."""
    timed = payload.where(F.col("ingest_ts").isNotNull()).select("*", whole_seconds().alias("seconds"), to_micros("ingest_ts").alias("end"))
    return timed.withColumn("start", F.col("end") - F.col("seconds") * SECOND)


def viewing_sessions(payload: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each contract's device: records that overlap or lie at most ``gap_minutes`` apart.

    Records that start within the same stretch of ``gap_minutes`` always belong
    together, so the log is first grouped by such stretches.  A device then has
    at most one row for each stretch, however many records it wrote, and those
    rows are joined into sessions by the latest end so far.
    """
    gap = gap_minutes * MINUTE
    if gap <= 0:
        raise ValueError("the gap must be positive")
    device = ("Contract", "Mac")
    known = viewings(payload).where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull())
    stretches = known.groupBy(*device, F.floor(F.col("start") / gap).alias("stretch")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("events"), F.sum("seconds").alias("seconds")
    )
    in_order = Window.partitionBy(*device).orderBy("stretch")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before + gap, F.lit(True)).cast("long")
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    sessions = numbered.groupBy(*device, "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("seconds").alias("watched_seconds")
    )
    return sessions.select(
        *device, from_micros("start").alias("session_start"), from_micros("end").alias("session_end"), "events", "watched_seconds"
    )


def peak_concurrent_viewing(payload: DataFrame) -> DataFrame:
    """For each clock hour in which something was watched: the most viewings at one moment, when, and the time watched.

    Starts count 1 and ends -1.  Running sums are taken inside single minutes;
    their totals are carried through the minutes of an hour, and the totals of
    hours through the span of the log, which is the only order over all of it
    (24 rows for each day).
    """
    watched = viewings(payload).where("seconds > 0")
    steps = watched.select(
        F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s")
    ).select("s.*")
    moments = steps.groupBy("at").agg(F.sum("step").alias("step")).where("step <> 0")
    moments = moments.select("*", F.floor(F.col("at") / MINUTE).alias("minute"), F.floor(F.col("at") / HOUR).alias("hour"))

    # highest level and its first moment, counted from the level before the minute
    so_far = Window.partitionBy("hour", "minute").orderBy("at")
    level = F.struct(F.sum("step").over(so_far).alias("level"), (-F.col("at")).alias("early"))
    left = F.col("step").cast("decimal(20,0)") * ((F.col("hour") + 1) * HOUR - F.col("at"))
    minutes = moments.select("*", level.alias("top"), left.alias("left")).groupBy("hour", "minute").agg(
        F.sum("step").alias("net"),
        F.max("top").alias("top"),
        F.sum("left").alias("left"),
        F.sum(F.when(F.col("at") == F.col("hour") * HOUR, F.col("step")).otherwise(0)).alias("at_once"),
    )

    carried = F.coalesce(F.sum("net").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    top = F.struct((F.col("top.level") + carried).alias("level"), F.col("top.early").alias("early"))
    hours = minutes.withColumn("top", top).groupBy("hour").agg(
        F.sum("net").alias("net"), F.max("top").alias("top"), F.sum("left").alias("left"), F.sum("at_once").alias("at_once")
    )

    span = Window.orderBy("hour")
    hours = hours.select(
        "*",
        F.coalesce(F.sum("net").over(span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("net").over(span.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("after"),
        F.lead("hour").over(span).alias("next"),
    )
    opening = F.struct((F.col("before") + F.col("at_once")).alias("level"), (-F.col("hour") * HOUR).alias("early"))
    inside = F.struct((F.col("before") + F.col("top.level")).alias("level"), F.col("top.early").alias("early"))
    busy = hours.select("hour", F.greatest(opening, inside).alias("top"), (F.col("left") + F.col("before").cast("decimal(20,0)") * HOUR).alias("micros"))
    # nothing starts or ends in these hours, but viewings run through them; none is longer than a day
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), "after"
    ).select("hour", F.struct(F.col("after").alias("level"), (-F.col("hour") * HOUR).alias("early")).alias("top"), (F.col("after").cast("decimal(20,0)") * HOUR).alias("micros"))
    return busy.unionByName(quiet).where("top.level > 0").select(
        from_micros(F.col("hour") * HOUR).alias("hour"),
        F.col("top.level").alias("peak"),
        from_micros(-F.col("top.early")).alias("peak_at"),
        (F.col("micros") / SECOND).cast("double").alias("viewing_seconds"),
    )


# --- jobs over the tables -------------------------------------------------


def run_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_sessions(payload_rows(read_table(spark, data_dir, "view_log"), "ingest_ts"))


def run_peak_concurrent_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_viewing(payload_rows(read_table(spark, data_dir, "view_log"), "ingest_ts"))


# --- result SQL (DuckDB) ----------------------------------------------------

# Payload rows with a write time, their viewing seconds d, and when they began.
VIEWINGS_SQL = f"""SELECT Contract, Mac, ingest_ts, d, ingest_ts - to_seconds(d) AS start_ts
FROM (SELECT *, CASE WHEN duration >= 1 AND duration < 86401 THEN CAST(floor(duration) AS BIGINT) ELSE 0 END AS d
      FROM ({EVENTS_SQL}) WHERE ingest_ts IS NOT NULL)"""

VIEWING_SESSIONS_SQL = f"""WITH v AS ({VIEWINGS_SQL}),
o AS (SELECT *, max(ingest_ts) OVER (PARTITION BY Contract, Mac ORDER BY start_ts, ingest_ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM v WHERE Contract IS NOT NULL AND Mac IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR start_ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY Contract, Mac ORDER BY start_ts, ingest_ts ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT Contract, Mac, min(start_ts) AS session_start, max(ingest_ts) AS session_end,
       count(*) AS events, sum(d)::BIGINT AS watched_seconds
FROM s GROUP BY Contract, Mac, session"""

# Every start, end and full hour is a moment at which the level is read.
PEAK_CONCURRENT_VIEWING_SQL = f"""WITH v AS (SELECT * FROM ({VIEWINGS_SQL}) WHERE d > 0),
h AS (SELECT v.*, unnest(generate_series(date_trunc('hour', start_ts), date_trunc('hour', ingest_ts), INTERVAL 1 HOUR)) AS hour FROM v),
part AS (SELECT hour, greatest(start_ts, hour) AS a, least(ingest_ts, hour + INTERVAL 1 HOUR) AS b FROM h
         WHERE ingest_ts > hour),
step AS (SELECT hour, a AS moment, 1 AS n FROM part UNION ALL SELECT hour, b, -1 FROM part),
m AS (SELECT hour, moment, sum(sum(n)) OVER (PARTITION BY hour ORDER BY moment) AS level FROM step GROUP BY hour, moment),
top AS (SELECT hour, max(level) AS peak FROM m GROUP BY hour),
watched AS (SELECT hour, (sum(epoch_us(b) - epoch_us(a)) / 1e6)::DOUBLE AS viewing_seconds FROM part GROUP BY hour)
SELECT hour, any_value(peak)::BIGINT AS peak, min(moment) AS peak_at, any_value(viewing_seconds) AS viewing_seconds
FROM m JOIN top USING (hour) JOIN watched USING (hour) WHERE level = peak GROUP BY hour"""
