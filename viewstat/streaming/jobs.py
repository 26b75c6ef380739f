"""Streaming daily totals, record dedupe and hourly totals with a lateness limit."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration, usable_duration
from viewstat.plans.sql_fragments import EVENTS_SQL, USABLE
from viewstat.session import fresh_dir
from viewstat.sinks.files import finished_writes
from viewstat.sources.catalog import with_category
from viewstat.sources.json_logs import VIEW_LOG_SCHEMA
from viewstat.sources.tables import read_table


@dataclass
class StreamPaths:
    """Where a streaming job keeps its state and writes its output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/output")


def read_log_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw log rows from the files under ``source`` (a folder or glob)."""
    reader = spark.readStream.format(fmt).schema(VIEW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def batch_folder(output: str, batch_id: int) -> str:
    """A new folder for one attempt at one micro-batch; nothing is ever overwritten.

    A batch replayed after a failure writes a second attempt next to the
    first; readers take one finished attempt per batch (they hold the same rows).
    """
    return f"{output.rstrip('/')}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Rows of one finished attempt at every micro-batch, with their ``batch_id``."""
    chosen = {folder.rsplit("/", 2)[-2]: folder for folder in finished_writes(spark, f"{output.rstrip('/')}/batch_id=*/attempt=*")}
    return spark.read.option("basePath", output).parquet(*chosen.values()).drop("attempt")


def latest_batch(batches: DataFrame) -> DataFrame:
    """Rows written by the last micro-batch (a complete-mode result)."""
    last = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).drop("batch_id")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- running totals per log day and category ---------------------------------


def daily_category_totals_stream(stream: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Streaming aggregate: events and usable viewing time per (log_date, category).

    The key space is days x categories, so the state stays small; late rows
    simply update their file's day.
    """
    rows = stream.where(F.col("_source").isNotNull()).select(
        log_date("log_file").alias("log_date"),
        F.col("_source.AppName").alias("AppName"),
        parse_duration(F.col("_source.TotalDuration")).alias("duration"),
    )
    rows = with_category(rows, catalog)
    return rows.groupBy("log_date", "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(usable_duration(F.col("duration"))), F.lit(0.0)).alias("total_duration"),
    )


def run_daily_category_totals_stream(stream: DataFrame, catalog: DataFrame | None, paths: StreamPaths) -> DataFrame:
    """Run to the end of the available input; return the current totals table."""
    agg = daily_category_totals_stream(stream, catalog)

    def write(batch: DataFrame, batch_id: int) -> None:
        # complete mode hands over the whole (small) result of every batch
        batch.write.mode("errorifexists").parquet(batch_folder(paths.output, batch_id))

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), paths.checkpoint)
    spark = stream.sparkSession
    return latest_batch(read_batches(spark, paths.output))


# --- one record per envelope id ---------------------------------------------


def dedupe_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per-batch partial result: one row per _id with its count and one of its rows."""
    first = F.min(
        F.struct(
            F.col("log_file"),
            F.col("_source.Contract").alias("Contract"),
            F.col("_source.Mac").alias("Mac"),
            F.col("_source.AppName").alias("AppName"),
            F.col("_source.TotalDuration").alias("TotalDuration"),
        )
    )
    return (
        batch.where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("n"), first.alias("row"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def run_record_dedupe_stream(stream: DataFrame, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Split off rows without ``_id`` and keep one record per ``_id``.

    Each micro-batch writes its rejects and a per-_id partial (count plus one
    row) into folders named by batch id.  The deduplicated table merges the
    partials: ``n_seen`` sums the counts, the kept row is the one of the
    earliest batch.  Returns (deduplicated, rejects).
    """
    parts = f"{paths.output}/parts"
    rejects = f"{paths.output}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("_id").isNull()).write.mode("errorifexists").parquet(
            batch_folder(rejects, batch_id)
        )
        dedupe_batch(batch, batch_id).drop("batch_id").write.mode("errorifexists").parquet(
            batch_folder(parts, batch_id)
        )

    _run(stream.writeStream.foreachBatch(write), paths.checkpoint)
    spark = stream.sparkSession
    return deduplicated(read_batches(spark, parts)), read_batches(spark, rejects).drop("batch_id")


def deduplicated(parts: DataFrame) -> DataFrame:
    """Merge per-batch partials into one row per _id."""
    kept = F.min(F.struct(F.col("batch_id"), F.col("row")))
    merged = parts.groupBy("_id").agg(F.sum("n").alias("n_seen"), kept.alias("k"))
    return merged.select(
        "_id",
        F.col("k.row.log_file").alias("log_file"),
        F.col("k.row.Contract").alias("Contract"),
        F.col("k.row.Mac").alias("Mac"),
        F.col("k.row.AppName").alias("AppName"),
        F.col("k.row.TotalDuration").alias("TotalDuration"),
        "n_seen",
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """(_id, first): the delivery of every envelope id that was written first.

    Deliveries without a write time come after those with one; equal times are
    told apart by the record itself, so the choice does not depend on row order.
    """
    return rows.groupBy("_id").agg(F.min("first").alias("first"))


def run_first_records_stream(stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """The first delivery of every envelope id, however late it arrives.

    Each micro-batch writes its own first deliveries; reading merges them.  The
    stream keeps no state, and no id with a delivery is lost.  Rows without an
    id are left to the dedupe job, which rejects them.
    """
    fields = [F.col(f"_source.{f}").alias(f) for f in ("Contract", "Mac", "AppName", "TotalDuration")]
    delivery = F.struct(F.col("ingest_ts").isNull().alias("untimed"), "ingest_ts", "log_file", *fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("_id").isNotNull()).select("_id", delivery.alias("first"))
        first_deliveries(rows).write.mode("errorifexists").parquet(batch_folder(paths.output, batch_id))

    _run(stream.writeStream.foreachBatch(write), paths.checkpoint)
    return first_deliveries(read_batches(stream.sparkSession, paths.output)).select(
        "_id", *[f"first.{c}" for c in ("log_file", "Contract", "Mac", "AppName", "TotalDuration", "ingest_ts")]
    )


# --- hourly totals by write time, dropping records that arrive too late ------


def arrived_in_time(lateness: str) -> Column:
    """Whether a record was written no more than ``lateness`` before the day of its file began.

    A record reaches the job with a daily file, so that day tells how far behind
    it is.  The rule needs no other record: the same ones are dropped however the
    files are dealt to batches.  A file name without a day makes nothing late.
    """
    opened = log_date("log_file").cast("timestamp_ntz")
    return F.coalesce(F.col("ingest_ts") >= opened - F.expr(f"INTERVAL '{lateness}'"), F.lit(True))


def hourly_late_drop_stream(
    stream: DataFrame, catalog: DataFrame | None, lateness: str = "2 hours"
) -> DataFrame:
    """Events and viewing time per hour of writing and category, without late records.

    The state holds one row for each hour and category, however many records an
    hour has.  Records without a write time belong to no hour and are left out.
    """
    in_time = F.col("_source").isNotNull() & F.col("ingest_ts").isNotNull() & arrived_in_time(lateness)
    rows = stream.where(in_time).select(
        "ingest_ts", F.col("_source.AppName").alias("AppName"), parse_duration(F.col("_source.TotalDuration")).alias("duration")
    )
    hour = F.window("ingest_ts", "1 hour")["start"].alias("hour_start")
    return with_category(rows, catalog).groupBy(hour, "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(usable_duration(F.col("duration"))), F.lit(0.0)).alias("total_duration"),
    )


def run_hourly_late_drop_stream(
    stream: DataFrame, catalog: DataFrame | None, paths: StreamPaths, lateness: str = "2 hours"
) -> DataFrame:
    """Run to the end of the available input; return all hours, those still open included.

    Every micro-batch writes the hours that it changed, and the last value counts.
    """
    agg = hourly_late_drop_stream(stream, catalog, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(batch_folder(paths.output, batch_id))

    _run(agg.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint)
    last = F.max_by(F.struct("events", "total_duration"), "batch_id").alias("last")
    return read_batches(stream.sparkSession, paths.output).groupBy("hour_start", "category").agg(last).select("hour_start", "category", "last.*")


# --- jobs over the tables -------------------------------------------------


def table_stream_source(data_dir: str, name: str = "view_log") -> str:
    """A file-stream source path for a table stored as one ``<name>.parquet`` file or folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def run_streaming_daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_log_stream(spark, table_stream_source(data_dir))
    catalog = read_table(spark, data_dir, "app_catalog")
    return run_daily_category_totals_stream(stream, catalog, StreamPaths.under(fresh_dir(spark, "stream-totals")))


def run_streaming_record_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_log_stream(spark, table_stream_source(data_dir))
    deduped, _ = run_record_dedupe_stream(stream, StreamPaths.under(fresh_dir(spark, "stream-dedupe")))
    return deduped


def run_streaming_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_log_stream(spark, table_stream_source(data_dir))
    return run_first_records_stream(stream, StreamPaths.under(fresh_dir(spark, "stream-first")))


def run_streaming_hourly_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_log_stream(spark, table_stream_source(data_dir))
    catalog = read_table(spark, data_dir, "app_catalog")
    return run_hourly_late_drop_stream(stream, catalog, StreamPaths.under(fresh_dir(spark, "stream-hourly")))



# Final state of the streaming daily totals, as a batch statement.

STREAMING_DAILY_CATEGORY_TOTALS_SQL = f"""WITH ev AS ({EVENTS_SQL})
SELECT log_date, category, count(*) AS events, COALESCE(sum({USABLE}), 0)::DOUBLE AS total_duration
FROM ev GROUP BY log_date, category"""
