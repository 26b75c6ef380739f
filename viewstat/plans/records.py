"""Jobs that repair the log's records.

* ``clean_viewing_table``: one typed row per record, from its latest delivery,
  with one spelling for each contract and device.
* ``recover_missing_contracts``: records without a contract get the one that
  last used their device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration, usable_duration
from viewstat.functions.text import canonical_code
from viewstat.functions.times import to_micros
from viewstat.session import fresh_dir
from viewstat.sources.catalog import with_category
from viewstat.sources.tables import PAYLOAD_FIELDS, payload_rows, read_table

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in ("Contract", "Mac", "AppName", "Type")],
        T.StructField("duration", T.DoubleType()),
    ]
)

# Plain letters and digits without blanks or lower case are their own canonical form.
PLAIN_CODE = r"^[!-`{-~]*\z"


def latest_deliveries(view_log: DataFrame) -> DataFrame:
    """One row per record: that of its latest delivery by write time.

    Deliveries with the same ``_id`` are one record, whatever their file; those
    without one are the same record if they are equal in every column.  Equal
    write times are told apart by the smallest file name, then payload.
    """
    payload = view_log.where(F.col("_source").isNotNull())
    fields = [F.col(f"_source.{f}").alias(f) for f in PAYLOAD_FIELDS]
    # the smallest of these is the latest delivery; one without a write time comes last
    recency = F.coalesce(-to_micros("ingest_ts"), F.lit((1 << 63) - 1)).alias("recency")
    whole_row = F.when(F.col("_id").isNull(), F.struct(*view_log.columns))
    rows = payload.select("_id", whole_row.alias("row"), F.struct(recency, "log_file", *fields, "ingest_ts").alias("delivery"))
    return rows.groupBy("_id", "row").agg(F.min("delivery").alias("d")).select("_id", "d.log_file", *[f"d.{f}" for f in PAYLOAD_FIELDS], "d.ingest_ts")


def one_spelling(code: Column) -> Column:
    """The canonical form of a code; only unusual spellings go through Python."""
    return F.when(code.rlike(PLAIN_CODE), F.upper(code)).otherwise(canonical_code(F.when(~code.rlike(PLAIN_CODE), code)))


def clean_viewing(view_log: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """The cleaned viewing table; NaN and unreadable durations are null, negative ones stay."""
    rows = with_category(latest_deliveries(view_log), catalog, out="Type")
    return rows.select(
        "_id",
        log_date("log_file").alias("log_date"),
        "ingest_ts",
        one_spelling(F.col("Contract")).alias("Contract"),
        F.replace(one_spelling(F.col("Mac")), F.lit(":"), F.lit("")).alias("Mac"),
        "AppName",
        "Type",
        usable_duration(parse_duration("TotalDuration")).alias("duration"),
    )


def write_clean_viewing(view_log: DataFrame, catalog: DataFrame | None, path: str) -> None:
    """Write the cleaned table to the new folder ``path``, one partition for each day."""
    clean_viewing(view_log, catalog).hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)


def read_clean_viewing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.names)


def recover_missing_contracts(payload: DataFrame) -> DataFrame:
    """Rows without a contract, given the contract that last used the device by then.

    Uses of a device at the same time count as one, of the smallest contract.
    Every day of a device is looked at on its own, and only its last user is
    carried to later days, so a device with very many records is split.
    """
    lost = payload.where(F.col("Contract").isNull())
    kept = ("log_file", "_id", "Mac", "AppName", "TotalDuration", "ingest_ts")
    placed = F.col("Mac").isNotNull() & F.col("ingest_ts").isNotNull()
    asked = lost.where(placed).select(*kept, F.lit(None).cast("string").alias("user"))

    devices = asked.select("Mac").distinct()
    uses = payload.where(F.col("Contract").isNotNull() & placed).join(devices, "Mac", "left_semi")
    uses = uses.groupBy("Mac", "ingest_ts").agg(F.min("Contract").alias("user"))

    day = F.col("ingest_ts").cast("date")
    daily = uses.groupBy("Mac", day.alias("day")).agg(F.max(F.struct("ingest_ts", "user"))["user"].alias("user"))
    days = daily.unionByName(asked.select("Mac", day.alias("day"), "user").distinct()).groupBy("Mac", "day").agg(F.max("user").alias("user"))
    earlier = F.last("user", ignorenulls=True).over(Window.partitionBy("Mac").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    opening = days.select("Mac", "day", earlier.alias("user")).where(F.col("user").isNotNull())

    # within a day: first the user carried over, then uses, then questions of the same time
    start = F.col("day").cast("timestamp_ntz").alias("ingest_ts")
    rows = asked.select("*", day.alias("day"), F.lit(2).alias("turn"))
    rows = rows.unionByName(uses.select("*", day.alias("day"), F.lit(1).alias("turn")), allowMissingColumns=True)
    rows = rows.unionByName(opening.select("Mac", "day", "user", start, F.lit(0).alias("turn")), allowMissingColumns=True)
    last_user = F.last("user", ignorenulls=True).over(Window.partitionBy("Mac", "day").orderBy("ingest_ts", "turn"))
    found = rows.withColumn("Contract", last_user).where("turn = 2").select(*kept, "Contract")
    return found.unionByName(lost.where(~placed).select(*kept, "Contract"))


# --- jobs over the tables -------------------------------------------------


def run_clean_viewing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "clean-viewing")
    write_clean_viewing(read_table(spark, data_dir, "view_log"), read_table(spark, data_dir, "app_catalog"), path)
    return read_clean_viewing(spark, path)


def run_recover_missing_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_missing_contracts(payload_rows(read_table(spark, data_dir, "view_log"), "_id", "ingest_ts"))


# --- result SQL (DuckDB) ----------------------------------------------------

RECOVER_MISSING_CONTRACTS_SQL = """WITH r AS (SELECT log_file, _id, _source.Mac AS Mac, _source.AppName AS AppName,
       _source.TotalDuration AS TotalDuration, ingest_ts, _source.Contract AS Contract FROM view_log WHERE _source IS NOT NULL),
u AS (SELECT Mac, ingest_ts, min(Contract) AS Contract FROM r
      WHERE Contract IS NOT NULL AND Mac IS NOT NULL AND ingest_ts IS NOT NULL GROUP BY Mac, ingest_ts)
SELECT q.log_file, q._id, q.Mac, q.AppName, q.TotalDuration, q.ingest_ts, u.Contract
FROM (SELECT * FROM r WHERE Contract IS NULL) q ASOF LEFT JOIN u ON q.Mac = u.Mac AND q.ingest_ts >= u.ingest_ts"""
