"""Profiles kept from load to load, and from day to day."""

import json
import os

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows
from viewstat.plans import loads
from viewstat.plans.profiles import run_contract_profile
from viewstat.sinks.parts import find_parts


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("name", ["append_profile_load", "lifetime_profile", "audience_change_since_loads"])
def test_loads_match_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(getattr(loads, f"run_{name}")(spark, data_dir), data_dir, getattr(loads, f"{name.upper()}_SQL"))


def test_a_load_is_added_once_and_a_cut_off_write_is_not_seen(spark, sf0001, tmp_path):
    table, profile = str(tmp_path / "loads"), run_contract_profile(spark, sf0001)
    n = profile.count()
    profile.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/run-00/part=march")
    assert loads.append_load(profile, table, "march")
    assert not loads.append_load(profile.limit(1), table, "march")
    assert loads.append_load(profile, table, "april")
    assert sorted((r.load, r["count"]) for r in loads.read_loads(spark, table).groupBy("load").count().collect()) == [("april", n), ("march", n)]


def write_day(folder, day, *events):
    with open(os.path.join(folder, f"{day}.json"), "w", encoding="utf-8") as file:
        for contract, app, seconds in events:
            file.write(json.dumps({"_source": {"Contract": contract, "Mac": "m", "AppName": app, "TotalDuration": seconds}}) + "\n")


def totals(profile):
    return {r.Contract: (r["Phim Truyện"], r["Thể Thao"], r.TotalDevices, r.Most_Watched) for r in profile.collect()}


def test_only_new_and_changed_days_are_worked_out(spark, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "profiles")
    os.mkdir(log)
    assert loads.update_daily_profiles(spark, log, table) == [] and loads.stored_profile(spark, log, table).count() == 0
    write_day(log, "20240301", ("A", "VOD", 10), ("B", "SPORT", 5))
    write_day(log, "20240302", ("A", "SPORT", 30))
    assert loads.update_daily_profiles(spark, log, table) == ["20240301.json", "20240302.json"]
    assert loads.update_daily_profiles(spark, log, table) == []
    assert totals(loads.stored_profile(spark, log, table)) == {"A": (10, 30, 2, "Thể Thao"), "B": (0, 5, 1, "Thể Thao")}
    # a day is delivered again with other content, and one more day arrives
    write_day(log, "20240302", ("A", "SPORT", 3), ("C", "VOD", 1))
    write_day(log, "20240303", ("B", "VOD", 8))
    assert loads.update_daily_profiles(spark, log, table) == ["20240302.json", "20240303.json"]
    assert totals(loads.stored_profile(spark, log, table)) == {
        "A": (10, 3, 2, "Phim Truyện"),
        "B": (8, 5, 2, "Phim Truyện"),
        "C": (1, 0, 1, "Phim Truyện"),
    }
    assert len(find_parts(spark, table)) == 4
    os.remove(os.path.join(log, "20240301.json"))
    assert set(totals(loads.stored_profile(spark, log, table))) == {"A", "B", "C"}
    assert totals(loads.stored_profile(spark, log, table))["B"] == (8, 0, 1, "Phim Truyện")


def test_rows_of_a_load_that_ran_twice_count_once(spark):
    # made-up stored rows: one load stored twice, and a later one
    stored = spark.createDataFrame(
        [("A", 1.0, 0.0, 0.0, 0.0, 0.0, 2, "x", "y")] * 2 + [("A", 0.0, 5.0, 0.0, 0.0, 0.0, 1, "x", "y")],
        "contract string, truyen_hinh double, phim_truyen double, giai_tri double, thieu_nhi double, the_thao double, total_devices long, most_watched string, customer_taste string",
    )
    assert_same_rows([tuple(r) for r in loads.lifetime_profile(stored).collect()], [("A", 1.0, 5.0, 0.0, 0.0, 0.0, 3, "Phim Truyện", "Truyền Hình")])
