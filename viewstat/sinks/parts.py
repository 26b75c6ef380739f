"""Parquet tables made of named parts, each of which is there once.

A write makes a new ``run-*`` folder with one folder for each part, and readers
take every part from the latest finished run that has it.  So a write that was
cut off is never seen, writing a part again replaces it as a whole, and nothing
is overwritten or deleted.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from viewstat.sinks.files import finished_writes, hadoop_path, new_run_folder


def write_parts(rows: DataFrame, table: str, part: Column) -> None:
    """Write ``rows``, each to the part that ``part`` (text) names; all parts become visible at once."""
    named = rows.withColumn("part", part)
    named.hint("rebalance", "part").write.partitionBy("part").parquet(new_run_folder(table))


def find_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Name and current folder of every part."""
    finished = set(finished_writes(spark, f"{table}/run-*"))
    found, files = hadoop_path(spark, f"{table}/run-*/part=*")
    folders = sorted(status.getPath().toString() for status in files.globStatus(found) or [])
    return {unquote(f.rsplit("/part=", 1)[1]): f for f in folders if f.rsplit("/", 1)[0] in finished}


def read_parts(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    """The rows of the given part folders."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
