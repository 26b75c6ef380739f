"""Scans of daily JSON files, profiles over them, and the sinks.

The daily files here are made up for the tests: a two-day edge log with
repeats, ties, unmapped and null apps, null devices and an odd contract key,
plus dirty lines (malformed JSON, no payload, text durations, an empty file).
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from viewstat.functions.taxonomy import CATEGORIES
from viewstat.operators.events import classify_events
from viewstat.plans.profiles import contract_profile, contract_profile_by_day, contract_profile_explore
from viewstat.sources import json_logs
from viewstat.sources.json_logs import unnest_source

DAY1 = [
    ("A", "m1", "CHANNEL", 100),
    ("A", "m1", "KPlus", 50),
    ("A", "m2", "VOD", 30),
    ("B", "m3", "VOD", 60),
    ("B", "m3", "SPORT", 60),
    ("C", "m4", "kplus", 500),
    ("D", None, "CHILD", 10),
    (None, "m5", "RELAX", 70),
    ("E", "m6", "RELAX", None),
    ("F", "m7", "CHANNEL", -5),
]
DAY2 = [
    ("A", "m1", "VOD", 200),
    ("A", "m2", "RELAX", 1),
    ("G", "m8", None, 40),
    ("H", "m9", "SPORT", 20),
    ("H", "m9", "SPORT", 20),
    ("0", "m10", "DANET", 5),
]
TH, PT, GT, TN, TT = CATEGORIES
EXPECTED = {
    "0": (0, 5, 0, 0, 0, 1, PT, PT),
    "A": (150, 230, 1, 0, 0, 5, PT, GT),
    "B": (0, 60, 0, 0, 60, 2, PT, TT),
    "C": (0, 0, 0, 0, 0, 1, TH, "Error"),
    "D": (0, 0, 0, 10, 0, 0, TN, TN),
    "E": (0, 0, 0, 0, 0, 1, TH, "Error"),
    "F": (-5, 0, 0, 0, 0, 1, PT, "Error"),
    "G": (0, 0, 0, 0, 0, 1, TH, "Error"),
    "H": (0, 0, 0, 0, 40, 2, TT, TT),
}


def _line(contract, mac, app, duration):
    src = {"Contract": contract, "Mac": mac, "AppName": app, "TotalDuration": duration}
    return json.dumps({"_index": "history", "_source": {k: v for k, v in src.items() if v is not None}})


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    for name, rows in (("20240101.json", DAY1), ("20240102.json", DAY2)):
        with open(root / name, "w", encoding="utf-8") as f:
            f.write("\n".join(_line(*r) for r in rows) + "\n")
    return str(root)


def _profile_rows(df):
    return {r.Contract: tuple(r)[1:] for r in df.collect()}


def test_edge_log_profiles(spark, edge_dir):
    scan = json_logs.scan_date_range(spark, edge_dir, "20240101", "20240103")
    assert scan.missing == ["20240103.json"]
    ev = classify_events(unnest_source(scan.frame))
    assert _profile_rows(contract_profile(ev)) == EXPECTED
    assert _profile_rows(contract_profile_by_day(ev)) == EXPECTED


def test_distinct_devices_option(spark, edge_dir):
    scan = json_logs.scan_date_range(spark, edge_dir, "20240101", "20240102")
    prof = _profile_rows(contract_profile(classify_events(unnest_source(scan.frame)), distinct_devices=True))
    assert prof["A"][5] == 2 and prof["B"][5] == 1 and prof["H"][5] == 1


def test_explore_profile_keeps_error_column(spark, edge_dir):
    scan = json_logs.scan_date_range(spark, edge_dir, "20240101", "20240102")
    out = contract_profile_explore(classify_events(unnest_source(scan.frame)))
    assert out.columns[1:7] == sorted([*CATEGORIES, "Error"])
    rows = {r.Contract: r for r in out.collect()}
    assert rows["D"].TotalDevices == 1
    assert rows["C"]["Error"] == 500 and rows["G"]["Error"] == 40


def test_explore_one_day_treats_absent_categories_as_zero(spark, edge_dir):
    scan = json_logs.scan_file_list(spark, edge_dir, "20240102.json")
    out = contract_profile_explore(classify_events(unnest_source(scan.frame)))
    assert TH not in out.columns and TN not in out.columns
    rows = {r.Contract: r for r in out.collect()}
    assert rows["A"].Customer_Taste == GT and rows["A"].Most_Watched == PT
    assert rows["G"].Most_Watched == TH  # absent categories count as 0, so all five tie


def test_file_list_repeats_count_twice(spark, edge_dir):
    scan = json_logs.scan_file_list(spark, edge_dir, " 20240102.json, ,20240102.json,nope.json")
    assert scan.found == ["20240102.json", "20240102.json"] and scan.missing == ["nope.json"]
    prof = _profile_rows(contract_profile(classify_events(unnest_source(scan.frame))))
    assert prof["H"][4] == 80 and prof["H"][5] == 4


def test_no_files_gives_empty_typed_frame(spark, edge_dir):
    scan = json_logs.scan_date_range(spark, edge_dir, "20250101", "20250102")
    assert scan.empty and scan.frame.count() == 0
    assert "_source" in scan.frame.columns
    skip = json_logs.scan_skip_missing(spark, [os.path.join(edge_dir, "x.json")])
    assert skip.empty and skip.missing


def test_bad_ranges_raise(spark, edge_dir):
    with pytest.raises(ValueError):
        json_logs.scan_date_range(spark, edge_dir, "20240102", "20240101")
    with pytest.raises(ValueError):
        json_logs.scan_date_range(spark, edge_dir, "2024-01-01", "20240101")


def test_dirty_lines(spark, tmp_path):
    # made-up dirty delivery: malformed JSON, an envelope without payload,
    # numeric and text durations, and an empty file
    lines = [
        '{"_source": {"Contract": "X", "Mac": "m", "AppName": "VOD", "TotalDuration": "7"}}',
        '{"_source": {"Contract": "X", "Mac": "m", "AppName": "VOD", "TotalDuration": 3}}',
        '{"_source": {"Contract": "X", "Mac": "m", "AppName": "VOD", "TotalDuration": "abc"}}',
        '{"_source": {"Contract": "Y", "Mac": "m", "AppName": "RELAX", "TotalDuration": "NaN"}}',
        '{"_index": "history"}',
        "{not json",
    ]
    (tmp_path / "20240101.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "20240102.json").write_text("")
    (tmp_path / "20240103.json").write_text(
        '{"_source": {"Contract": "Y", "Mac": "m", "AppName": "RELAX", "TotalDuration": "10"}}\n'
    )
    scan = json_logs.scan_date_range(spark, str(tmp_path), "20240101", "20240103")
    raw = scan.frame
    assert raw.count() == 7
    bad = raw.where(F.col("_corrupt_record").isNotNull() & F.col("_source").isNull())
    assert bad.count() == 1
    ev = classify_events(unnest_source(raw))
    one = _profile_rows(contract_profile(ev))
    assert one["X"][1] == 10.0 and one["X"][5] == 3
    assert one["Y"][2] == 0.0
    by_day = _profile_rows(contract_profile_by_day(ev))
    assert by_day["Y"][2] == 10.0
    with pytest.raises(Exception):
        classify_events(unnest_source(raw), strict=True).agg(F.sum("duration")).collect()


def test_csv_sink_round_trip_and_overwrite(spark, edge_dir, tmp_path):
    from viewstat.sinks.files import read_csv, write_csv

    scan = json_logs.scan_date_range(spark, edge_dir, "20240101", "20240102")
    prof = contract_profile(classify_events(unnest_source(scan.frame)))
    out = str(tmp_path / "csv")
    first = write_csv(prof, out, single_file=True)
    second = write_csv(prof, out, single_file=True)
    assert first.rows == second.rows == 9
    # a re-run becomes the current result; the earlier run is left in place
    assert second.location > first.location
    assert os.path.isdir(first.location)
    back = read_csv(spark, out, prof.schema)
    assert _profile_rows(back) == EXPECTED
    assert len([f for f in os.listdir(second.location) if f.startswith("part-")]) == 1
    assert not write_csv(prof.limit(0), out).written
    assert read_csv(spark, out, prof.schema).count() == 9


def test_an_empty_log_folder_gives_a_typed_empty_table(spark, tmp_path):
    found = json_logs.scan_json(spark, f"{tmp_path}/*.json")
    assert found.columns == ["log_file", *json_logs.LOG_SCHEMA.names] and found.count() == 0
    with pytest.raises(Exception):
        json_logs.scan_json(spark, f"{tmp_path}/20240101.json").count()


def test_a_csv_write_evaluates_its_input_once(spark, tmp_path):
    from viewstat.sinks.files import read_csv, write_csv

    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            seen.add(1)
            yield row

    table = spark.createDataFrame(spark.range(50).rdd.mapPartitions(count), "id long")
    out = str(tmp_path / "once")
    assert write_csv(table, out).rows == 50 and seen.value == 50
    assert not write_csv(table.where("id < 0"), out).written
    assert len(os.listdir(out)) == 1 and read_csv(spark, out, table.schema).count() == 50


def test_csv_keeps_blanks_empty_strings_and_nulls(spark, tmp_path):
    from viewstat.sinks.files import read_csv, write_csv

    # made-up values: empty, null, padded, with a quote and a comma, and with a line end
    df = spark.createDataFrame([("", 1), (None, 2), (" a ", 3), ('q"uo,te', 4), ("two\nlines", 5)], "c string, n int")
    out = str(tmp_path / "odd")
    write_csv(df, out)
    assert sorted(read_csv(spark, out, df.schema).collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_staged_json_reads_back(spark, sf0001, tmp_path):
    from viewstat.plans.staging import read_staged, stage_daily_json
    from viewstat.sources.tables import payload_rows, read_table

    vl = read_table(spark, sf0001, "view_log")
    out = str(tmp_path / "days")
    days = stage_daily_json(vl, out)
    assert days == sorted(r.log_file for r in vl.select("log_file").distinct().collect())
    assert all(os.path.isdir(os.path.join(out, d)) for d in days)
    back = sorted((tuple(r) for r in read_staged(spark, out).collect()), key=repr)
    expected = sorted((tuple(r) for r in payload_rows(vl).collect()), key=repr)
    assert back == expected
    # the profile over the staged JSON equals the profile over the table
    from viewstat.plans.profiles import run_contract_profile

    scan = json_logs.scan_date_range(spark, out, "20240301", "20240331")
    assert set(scan.missing) == {"20240311.json", "20240323.json", "20240331.json"}
    cat = read_table(spark, sf0001, "app_catalog")
    over_json = _profile_rows(contract_profile(classify_events(unnest_source(scan.frame), cat)))
    assert over_json == _profile_rows(run_contract_profile(spark, sf0001))


def test_inferred_schema_gives_the_same_profile(spark, edge_dir):
    raw = json_logs.scan_json(spark, [os.path.join(edge_dir, "20240101.json"), os.path.join(edge_dir, "20240102.json")], infer=True)
    prof = _profile_rows(contract_profile(classify_events(unnest_source(raw))))
    assert prof == EXPECTED
