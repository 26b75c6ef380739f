"""Streaming jobs over a folder of per-day parquet files, including a restart."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from viewstat.plans.profiles import profile_events
from viewstat.plans.reports import daily_category_totals
from viewstat.sources.tables import read_table
from viewstat.streaming import jobs


def _drop_days(vl, folder, days):
    """Deliver the given days into ``folder``, one parquet file per day."""
    for d in days:
        vl.where(F.col("log_file") == d).coalesce(1).write.parquet(f"{folder}/{d.replace('.json', '')}")


@pytest.fixture(scope="module")
def log_and_days(spark, sf0001):
    vl = read_table(spark, sf0001, "view_log")
    days = sorted(r.log_file for r in vl.select("log_file").distinct().collect())
    return vl, days


def _batch_totals(spark, sf0001):
    return daily_category_totals(profile_events(spark, sf0001, with_date=True)).drop("contracts")


def test_daily_totals_stream_picks_up_new_files_after_restart(spark, sf0001, log_and_days, tmp_path):
    vl, days = log_and_days
    cat = read_table(spark, sf0001, "app_catalog")
    src = str(tmp_path / "src")
    paths = jobs.StreamPaths.under(str(tmp_path / "totals"))
    half = len(days) // 2
    _drop_days(vl, src, days[:half])
    first = jobs.run_daily_category_totals_stream(
        jobs.read_log_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=3), cat, paths
    ).collect()
    cut = F.to_date(F.lit(days[half][:8]), "yyyyMMdd")
    expected_first = _batch_totals(spark, sf0001).where(F.col("log_date") < cut)
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in expected_first.collect()])
    # restart from the same checkpoint after the rest of the days arrive
    _drop_days(vl, src, days[half:])
    full = jobs.run_daily_category_totals_stream(
        jobs.read_log_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=3), cat, paths
    ).collect()
    assert_same_rows([tuple(r) for r in full], [tuple(r) for r in _batch_totals(spark, sf0001).collect()])


def test_daily_totals_stream_equals_batch_on_the_table(spark, sf0001, tmp_path):
    cat = read_table(spark, sf0001, "app_catalog")
    stream = jobs.read_log_stream(spark, jobs.table_stream_source(sf0001))
    got = jobs.run_daily_category_totals_stream(stream, cat, jobs.StreamPaths.under(str(tmp_path / "t")))
    expected = _batch_totals(spark, sf0001).select(got.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_record_dedupe_counts_every_copy(spark, log_and_days, tmp_path):
    vl, days = log_and_days
    src = str(tmp_path / "src")
    _drop_days(vl, src, days)
    stream = jobs.read_log_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=4)
    deduped, rejects = jobs.run_record_dedupe_stream(stream, jobs.StreamPaths.under(str(tmp_path / "d")))
    per_id = vl.where(F.col("_id").isNotNull()).groupBy("_id").agg(F.count(F.lit(1)).alias("n"))
    assert {r["_id"]: r.n_seen for r in deduped.collect()} == {r["_id"]: r.n for r in per_id.collect()}
    assert rejects.count() == vl.where(F.col("_id").isNull()).count()
    # every kept row is one of the rows delivered with that id
    delivered = vl.select(
        "_id",
        "log_file",
        *[F.col(f"_source.{f}").alias(f) for f in ("Contract", "Mac", "AppName", "TotalDuration")],
    )
    keys = ["_id", "log_file", "Contract", "Mac", "AppName", "TotalDuration"]
    matched = deduped.join(delivered, [deduped[k].eqNullSafe(delivered[k]) for k in keys], "left_semi")
    assert matched.count() == deduped.count()


def test_hourly_stream_drops_only_late_rows(spark, sf0001, log_and_days, tmp_path):
    vl, days = log_and_days
    cat = read_table(spark, sf0001, "app_catalog")
    src = str(tmp_path / "src")
    _drop_days(vl, src, days)
    stream = jobs.read_log_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    got = jobs.run_hourly_late_drop_stream(stream, cat, jobs.StreamPaths.under(str(tmp_path / "h")), "1 hour")
    ev = profile_events(spark, sf0001, "ingest_ts").where(F.col("ingest_ts").isNotNull())
    batch = {
        (r.h, r.category): r.n
        for r in ev.groupBy(F.date_trunc("hour", "ingest_ts").alias("h"), "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    rows = got.collect()
    assert rows
    assert all(r.events <= batch[(r.hour_start, r.category)] for r in rows)
    assert sum(r.events for r in rows) < sum(batch.values())


def test_late_records_are_dropped_in_a_single_batch(spark, tmp_path):
    # made-up records: (file, write time); the limit is two hours before the file's day
    times = [("20240302.json", "2024-03-02 00:10"), ("20240302.json", "2024-03-01 22:00"), ("20240302.json", "2024-03-01 21:59"), ("20240301.json", "2024-03-01 21:59"), ("odd", "2024-03-01 21:00")]
    rows = spark.createDataFrame(times, "log_file string, t string").selectExpr(
        "log_file", "'i' AS _index", "'t' AS _type", "t AS _id", "named_struct('Contract', 'C', 'Mac', 'm', 'AppName', 'VOD', 'TotalDuration', '5') AS _source",
        "CAST(t AS timestamp_ntz) AS ingest_ts", "CAST(NULL AS string) AS _corrupt_record",
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "src"))
    got = jobs.run_hourly_late_drop_stream(jobs.read_log_stream(spark, str(tmp_path / "src")), None, jobs.StreamPaths.under(str(tmp_path / "h")))
    assert sorted((str(r.hour_start), r.events, r.total_duration) for r in got.collect()) == [
        ("2024-03-01 21:00:00", 2, 10.0), ("2024-03-01 22:00:00", 1, 5.0), ("2024-03-02 00:00:00", 1, 5.0)
    ]


def test_first_records_stream_keeps_one_row_per_id(spark, log_and_days, tmp_path):
    vl, days = log_and_days
    src = str(tmp_path / "src")
    _drop_days(vl, src, days)
    stream = jobs.read_log_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=3)
    firsts = jobs.run_first_records_stream(stream, jobs.StreamPaths.under(str(tmp_path / "f")))
    ids = [r["_id"] for r in firsts.select("_id").collect()]
    expected = {r["_id"] for r in vl.where(F.col("_id").isNotNull()).select("_id").collect()}
    assert len(ids) == len(set(ids))
    assert set(ids) == expected
    earliest = vl.where("_id IS NOT NULL").groupBy("_id").agg(F.min("ingest_ts").alias("ts"))
    assert {r["_id"]: r.ingest_ts for r in firsts.collect()} == {r["_id"]: r.ts for r in earliest.collect()}


def test_hours_still_open_are_in_the_result(spark, sf0001, log_and_days, tmp_path):
    vl, _ = log_and_days
    vl.write.parquet(str(tmp_path / "src"))
    stream = jobs.read_log_stream(spark, str(tmp_path / "src"))
    got = jobs.run_hourly_late_drop_stream(stream, read_table(spark, sf0001, "app_catalog"), jobs.StreamPaths.under(str(tmp_path / "h")))
    last = vl.where("_source IS NOT NULL").select(F.date_trunc("hour", F.max("ingest_ts"))).first()[0]
    assert got.select(F.max("hour_start")).first()[0] == last


def test_an_attempt_that_was_cut_off_is_not_read(spark, tmp_path):
    out = str(tmp_path / "out")
    spark.range(10).write.parquet(f"{out}/batch_id=0/attempt=a1")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch_id=0/attempt=b2")
    assert jobs.read_batches(spark, out).count() == 10
