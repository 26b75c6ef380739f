"""Scans of the daily JSON-lines viewing logs.

Each daily file is named ``yyyyMMdd.json`` and holds one JSON object per line
with the payload under ``_source``.  All scans use an explicit schema: no
inference pass over the input, a numeric or quoted duration both read as
text, and an empty file simply gives no rows.  Malformed lines are kept by the
permissive reader with only ``_corrupt_record`` set.

Date-range and file-list selection resolve names against the folder with one
glob listing, read the survivors in one job, and report what was missing.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstat.functions.dates import day_file_name

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("AppName", T.StringType()),
        T.StructField("TotalDuration", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_source", PAYLOAD_SCHEMA),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# The log as a table: the same lines with the name of their daily file.
VIEW_LOG_SCHEMA = T.StructType([T.StructField("log_file", T.StringType()), *LOG_SCHEMA.fields])


@dataclass
class ScanResult:
    """A scan and the bookkeeping of what was asked for and what was found."""

    frame: DataFrame
    requested: list[str] = field(default_factory=list)
    found: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)

    @property
    def empty(self) -> bool:
        return not self.found


def scan_json(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType = LOG_SCHEMA,
    infer: bool = False,
) -> DataFrame:
    """Read JSON-lines files (or day folders) with ``log_file`` taken from each path.

    A pattern that matches no file selects nothing, so a log without any daily
    file gives an empty table with the usual columns; a plain path that does not
    exist is an error (see :func:`scan_skip_missing`).  ``infer=True`` falls back
    to schema inference (one extra pass), matching a plain ``spark.read.json``.
    """
    wanted = [paths] if isinstance(paths, str) else list(paths)
    paths = [p for p in wanted if not re.search(r"[*?{\[]", p) or matches(spark, p)]
    if not paths:
        return empty_scan(spark, schema)
    reader = spark.read.option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record"
    )
    if not infer:
        reader = reader.schema(schema)
    df = reader.json(paths)
    return df.select(
        day_file_name(F.col("_metadata.file_path")).alias("log_file"), *df.columns
    )


def unnest_source(df: DataFrame, keep: tuple[str, ...] = ("log_file",)) -> DataFrame:
    """Promote every payload field to a column and drop the envelope.

    Rows without a payload (malformed lines) keep null payload fields.
    """
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, "_source.*")


def empty_scan(spark: SparkSession, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """A scan without rows: the day's file name, then the columns of ``schema``."""
    return spark.createDataFrame([], T.StructType([T.StructField("log_file", T.StringType()), *schema.fields]))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jvm


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits ``pattern``."""
    fs, jvm = _hadoop_fs(spark, pattern)
    return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)))


def existing_paths(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` that exist (files or folders), with one listing for each folder."""
    folders: dict[str, set[str]] = {}
    for path in paths:
        folder, slash, name = path.rstrip("/").rpartition("/")
        folders.setdefault(folder + slash, set()).add(name)
    found = set()
    for folder, names in folders.items():
        fs, jvm = _hadoop_fs(spark, folder or ".")
        listed = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}{{{','.join(sorted(names))}}}"))
        found |= {folder + status.getPath().getName() for status in listed or []}
    return {path for path in paths if path.rstrip("/") in found}


def _day(text: str) -> dt.date:
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"not a day written as yyyymmdd: {text!r}")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))


def daily_files(first: str, last: str) -> list[str]:
    """Names of the daily files of a period, its ``first`` and ``last`` day (yyyymmdd) included."""
    begin, finish = _day(first).toordinal(), _day(last).toordinal()
    if finish < begin:
        raise ValueError(f"the period ends on {last}, before it begins on {first}")
    return [f"{dt.date.fromordinal(n):%Y%m%d}.json" for n in range(begin, finish + 1)]


def _scan_names(
    spark: SparkSession, root: str, names: list[str], schema: T.StructType
) -> ScanResult:
    scan = scan_skip_missing(spark, [f"{root.rstrip('/')}/{n}" for n in names], schema)
    cut = len(root.rstrip("/")) + 1
    return ScanResult(scan.frame, names, [p[cut:] for p in scan.found], [p[cut:] for p in scan.missing])


def scan_date_range(
    spark: SparkSession,
    root: str,
    start_yyyymmdd: str,
    end_yyyymmdd: str,
    schema: T.StructType = LOG_SCHEMA,
) -> ScanResult:
    """Read the daily logs of a date range; absent days are reported, not fatal."""
    return _scan_names(spark, root, daily_files(start_yyyymmdd, end_yyyymmdd), schema)


def parse_file_list(text: str | list[str]) -> list[str]:
    """Comma-separated names, trimmed, blanks dropped, repeats kept."""
    items = text.split(",") if isinstance(text, str) else list(text)
    return [n.strip() for n in items if n and n.strip()]


def scan_file_list(
    spark: SparkSession,
    root: str,
    names: str | list[str],
    schema: T.StructType = LOG_SCHEMA,
) -> ScanResult:
    """Read named daily files under ``root``.

    A name listed twice is read twice (its rows count twice), which is why the
    survivors are passed as a path list rather than as one glob.
    """
    return _scan_names(spark, root, parse_file_list(names), schema)


def scan_skip_missing(
    spark: SparkSession, paths: list[str], schema: T.StructType = LOG_SCHEMA
) -> ScanResult:
    """Read the given paths that exist and report the rest."""
    present = existing_paths(spark, paths)
    found = [p for p in paths if p in present]
    missing = [p for p in paths if p not in present]
    if not found:
        return ScanResult(empty_scan(spark, schema), list(paths), [], missing)
    return ScanResult(scan_json(spark, found, schema), list(paths), found, missing)
