"""Steps and small reports on hand-made rows and on a log without rows."""

import pytest

from viewstat.plans import staging, steps
from viewstat.sinks.files import read_csv, write_csv


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up logs: one without rows, one with three records from two sources."""
    root = tmp_path_factory.mktemp("tables")
    one = ("20240301.json", "s1", "t", "a", ("C1", "M1", "CHANNEL", "10"), None, None)
    two = ("20240301.json", "s2", "t", "b", ("C1", None, "CHANNEL", "5"), None, None)
    none = ("20240302.json", "s2", "t", "c", (None, "M2", "CHANNEL", "7"), None, None)
    shape = "log_file string, _index string, _type string, _id string, _source struct<Contract:string,Mac:string,AppName:string,TotalDuration:string>, _corrupt_record string, ingest_ts timestamp_ntz"
    for name, rows in (("empty", []), ("small", [one, two, none])):
        spark.createDataFrame(rows, shape).write.parquet(f"{root}/{name}/view_log.parquet")
        spark.createDataFrame([("CHANNEL", "Truyền Hình")], "app_code string, category string").write.parquet(f"{root}/{name}/app_catalog.parquet")
        contracts = [("C1", "active", None, "p", 1.0), ("C2", None, "2024-03-01", "p", 2.0), ("C3", None, None, "p", 2.0)]
        spark.createDataFrame(contracts, "contract_id string, status string, closed_on string, package string, monthly_fee double").write.parquet(f"{root}/{name}/contracts.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        staging.run_stage_daily_json,
        steps.run_union_profiles,
        steps.run_merge_profiles,
        steps.run_pivot_dynamic,
        steps.run_rename_columns,
    ],
)
def test_a_log_without_rows_gives_an_empty_table(spark, tables, job):
    assert job(spark, f"{tables}/empty").collect() == []


def test_totals_have_one_row_per_contract_null_included(spark, tables):
    rows = {tuple(r) for r in steps.run_rename_columns(spark, f"{tables}/small").collect()}
    assert rows == {("C1", 1, 15.0), (None, 1, 7.0)}


def test_partial_profiles_are_kept_per_source_and_merged(spark, tables):
    parts = steps.run_union_profiles(spark, f"{tables}/small").collect()
    assert sorted((r.Contract, r.TotalDevices) for r in parts) == [("C1", 0), ("C1", 1)]
    assert [(r.Contract, r.TotalDevices) for r in steps.run_merge_profiles(spark, f"{tables}/small").collect()] == [("C1", 1)]


def test_a_csv_run_that_was_cut_off_is_not_read(spark, tmp_path):
    out = str(tmp_path / "csv")
    write_csv(spark.range(10), out)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(f"{out}/run-99990101T000000-x")
    assert read_csv(spark, out, "id long").count() == 10
