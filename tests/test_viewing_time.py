"""Sessions and concurrent viewing against SQL, and on made-up records."""

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql
from viewstat.plans import viewing_time

LOG = "Contract string, Mac string, AppName string, TotalDuration string, ingest_ts timestamp_ntz"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def log(spark, *rows):
    """Records of (contract, device, duration, write time)."""
    return spark.createDataFrame([(c, m, "VOD", d, t and at(t)) for c, m, d, t in rows], LOG)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["viewing_sessions", "peak_concurrent_viewing"])
def test_viewing_time_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(getattr(viewing_time, f"run_{name}")(spark, data_dir), data_dir, getattr(viewing_time, f"{name.upper()}_SQL"))


def test_sessions_join_up_to_the_gap_and_across_midnight(spark):
    rows = log(
        spark,
        ("A", "m", "600", "01 23:50:00"),  # 23:40 to 23:50
        ("A", "m", "600", "02 00:30:00"),  # begins exactly 30 minutes later
        ("A", "m", "60", "02 01:01:00.000001"),  # a millionth of a second too late
        ("A", "n", "NaN", "02 00:00:00"),  # no viewing time
        ("B", "m", "90000", "01 12:00:00"),  # longer than a day: no viewing time
        ("A", None, "5", "01 12:00:00"),
        (None, "m", "5", "01 12:00:00"),
        ("A", "m", "5", None),
    )
    assert {tuple(r) for r in viewing_time.viewing_sessions(rows).collect()} == {
        ("A", "m", at("01 23:40:00"), at("02 00:30:00"), 2, 1200),
        ("A", "m", at("02 01:00:00.000001"), at("02 01:01:00.000001"), 1, 60),
        ("A", "n", at("02 00:00:00"), at("02 00:00:00"), 1, 0),
        ("B", "m", at("01 12:00:00"), at("01 12:00:00"), 1, 0),
    }
    assert viewing_time.viewing_sessions(rows, gap_minutes=31).where("events = 3").count() == 1
    with pytest.raises(ValueError):
        viewing_time.viewing_sessions(rows, gap_minutes=0)


def test_a_long_viewing_covers_what_begins_after_short_ones(spark):
    rows = log(spark, ("A", "m", "36000", "01 20:00:00"), ("A", "m", "60", "01 11:00:00"), ("A", "m", "60", "01 19:00:00"))
    assert [(r.events, r.session_start) for r in viewing_time.viewing_sessions(rows).collect()] == [(3, at("01 10:00:00"))]


def test_peaks_count_viewings_that_run_through_an_hour(spark):
    rows = log(
        spark,
        ("A", "m", "10800", "01 13:00:00"),  # 10:00 to 13:00
        ("B", "n", "1800", "01 10:30:00"),  # 10:00 to 10:30
        ("C", "o", "1800", "01 11:00:00"),  # 10:30 to 11:00: B has just ended
    )
    assert sorted(tuple(r) for r in viewing_time.peak_concurrent_viewing(rows).collect()) == [
        (at("01 10:00:00"), 2, at("01 10:00:00"), 7200.0),
        (at("01 11:00:00"), 1, at("01 11:00:00"), 3600.0),
        (at("01 12:00:00"), 1, at("01 12:00:00"), 3600.0),
    ]


def test_the_session_time_zone_moves_nothing(spark):
    # 31 March 2024, 02:30 does not exist on Berlin clocks
    rows = log(spark, ("A", "m", "600", "31 02:30:00"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = viewing_time.peak_concurrent_viewing(rows).selectExpr("CAST(hour AS string)", "CAST(peak_at AS string)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found] == [("2024-03-31 02:00:00", "2024-03-31 02:20:00")]
