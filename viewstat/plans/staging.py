"""Write the raw log back out in the daily delivery layout the scans read.

One folder per day, named ``yyyyMMdd.json``, holding JSON-lines part files
whose lines carry the payload under ``_source``.  The write is a single
partitioned job (every task writes its share of every day in parallel);
the partition folders are then renamed from ``log_file=<day>`` to ``<day>``,
a metadata operation per day.  Malformed lines and rows without a payload
are not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstat.session import fresh_dir
from viewstat.sources.json_logs import PAYLOAD_SCHEMA, scan_json
from viewstat.sources.tables import PAYLOAD_FIELDS, payload_rows, read_table


def stage_daily_json(view_log: DataFrame, out_dir: str) -> list[str]:
    """Write payload rows to ``out_dir/<yyyyMMdd>.json/`` folders; return the day names.

    ``out_dir`` must not exist yet.
    """
    spark = view_log.sparkSession
    rows = view_log.where(F.col("_source").isNotNull()).select(
        "log_file", F.struct(*[F.col(f"_source.{f}").alias(f) for f in PAYLOAD_FIELDS]).alias("_source")
    )
    # a day's rows meet in a few tasks, so that its folder holds a few files of good size
    rows.hint("rebalance", "log_file").write.mode("errorifexists").partitionBy("log_file").json(out_dir)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    days = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("log_file="):
            day = name[len("log_file="):]
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(root, day))
            days.append(day)
    return sorted(days)


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read every day folder back with the payload schema and each line's day name."""
    schema = T.StructType([T.StructField("_source", PAYLOAD_SCHEMA)])
    df = scan_json(spark, f"{out_dir.rstrip('/')}/*.json", schema)
    return df.select("log_file", *[F.col(f"_source.{f}").alias(f) for f in PAYLOAD_FIELDS])


def run_stage_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "daily-json")
    view_log = read_table(spark, data_dir, "view_log")
    if not stage_daily_json(view_log, out):
        return payload_rows(view_log)
    return read_staged(spark, out)


STAGE_DAILY_JSON_SQL = """SELECT log_file, _source.Contract AS Contract, _source.Mac AS Mac,
       _source.AppName AS AppName, _source.TotalDuration AS TotalDuration
FROM view_log WHERE _source IS NOT NULL"""
