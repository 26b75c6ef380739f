"""Writing profiles out.

* CSV: every run writes a new ``run-<time>-<id>`` folder under the target
  and the latest run is the current result (:func:`read_csv` picks it), so a
  re-run replaces the result without deleting anything.  Blanks around values
  are kept (Spark's CSV writer trims them by default).  By default every task
  writes its own part file; ``single_file=True`` moves the last stage to one
  task for a single part file, which only suits small results.
* JDBC appends (a re-run adds the rows again, as the stored profile table
  shows); the caller passes URL, table, driver and credentials.

Both evaluate their input once, return the number of rows written, and leave an
earlier good output in place when there is nothing to write.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewstat.functions.taxonomy import PLAIN_NAMES
from viewstat.session import cut_lineage


@dataclass
class SinkReport:
    written: bool
    rows: int
    location: str | None = None


def new_run_folder(path: str) -> str:
    """A new run folder under ``path``; names sort by creation time."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark, path: str):
    """The Hadoop path of ``path`` and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> SinkReport:
    """Write ``df`` as the new current headed CSV result under ``path``, unless it is empty.

    ``df`` is evaluated once. The rows are counted in the written files, and only
    a run that has some gets the marker by which readers know a finished run; the
    folder of an empty run is removed again.
    """
    spark = df.sparkSession
    out = df.repartition(1) if single_file else df
    target = new_run_folder(path)
    # keep blanks: contract codes may be padded, and trimming would merge them
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .csv(target)
    )
    rows = _read_run(spark, target, df.schema).count()
    folder, fs = hadoop_path(spark, target)
    if not rows:
        fs.delete(folder, True)
        return SinkReport(False, 0)
    marker, _ = hadoop_path(spark, f"{target}/_SUCCESS")
    fs.create(marker, False).close()
    return SinkReport(True, rows, target)


# Spark writes an empty string as "" and a null as an empty field; reading
# with a null marker that never occurs keeps the two apart.
_NO_NULL_MARKER = "\u0000"


def _read_run(spark, folder: str, schema) -> DataFrame:
    # a quoted value may hold line ends, so each part file is read as a whole
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("nullValue", _NO_NULL_MARKER)
        .csv(folder)
    )


def finished_writes(spark, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write came to its end (one listing).

    ``_SUCCESS`` is the last file of a write; a folder without it was cut off.
    """
    marker, fs = hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(marker) or [])


def latest_run(spark, path: str) -> str | None:
    """The newest finished ``run-*`` folder under ``path``, or None."""
    runs = finished_writes(spark, f"{path.rstrip('/')}/run-*")
    return runs[-1] if runs else None


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read the current result written by :func:`write_csv` with its schema, exactly."""
    run = latest_run(spark, path)
    if run is None:
        return spark.createDataFrame([], schema)
    return _read_run(spark, run, schema)


def plain_column_names(profile: DataFrame) -> DataFrame:
    """Profile with ASCII column names, as stored in the database table."""
    renames = {c: PLAIN_NAMES[c] for c in PLAIN_NAMES}
    renames.update(
        {"Contract": "contract", "TotalDevices": "total_devices", "Most_Watched": "most_watched", "Customer_Taste": "customer_taste"}
    )
    return profile.withColumnsRenamed({k: v for k, v in renames.items() if k in profile.columns})


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    plain_names: bool = False,
) -> SinkReport:
    """Append ``df`` to a JDBC table (``properties`` holds user, password, driver)."""
    # the checkpoint is what gets written: counting it costs no second evaluation
    out = cut_lineage(plain_column_names(df) if plain_names else df)
    rows = out.count()
    if not rows:
        return SinkReport(False, 0)
    out.write.jdbc(url=url, table=table, mode=mode, properties=properties)
    return SinkReport(True, rows)
