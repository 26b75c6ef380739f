"""Parquet tables of the viewing-analytics data set.

``view_log`` holds one row per line of the daily JSON logs, as a permissive
JSON reader returns it: ``log_file``, the envelope (``_index``, ``_type``,
``_id``), the payload struct ``_source`` (``Contract``, ``Mac``, ``AppName``,
``TotalDuration``, all text), ``_corrupt_record`` and ``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAYLOAD_FIELDS = ("Contract", "Mac", "AppName", "TotalDuration")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    With a ``schema`` the result has exactly its columns, whatever the files hold.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def payload_rows(view_log: DataFrame, *extra: str) -> DataFrame:
    """Log rows that carry a payload, with the payload fields promoted to columns.

    Rows whose ``_source`` is null (malformed lines, empty envelopes) are
    left out.  ``log_file`` is kept, plus any ``extra`` top-level columns.
    Nested-schema pruning means only the payload fields used later are read.
    """
    cols = [F.col("log_file")] + [F.col(e) for e in extra]
    cols += [F.col(f"_source.{f}").alias(f) for f in PAYLOAD_FIELDS]
    return view_log.where(F.col("_source").isNotNull()).select(*cols)
