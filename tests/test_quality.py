import unicodedata

import pytest
from pyspark.sql import Row

from tests.conftest import assert_matches_sql
from viewstat.functions.text import canonical_code_text
from viewstat.plans import quality

NAMES = [
    "clean_contract_profile",
    "duration_outliers",
    "duplicate_record_report",
    "resent_record_conflicts",
    "log_file_quality_report",
    "quarantine_bad_records",
    "stale_label_audit",
]


@pytest.mark.parametrize("name", NAMES)
def test_quality_report_matches_sql(spark, sf001, name):
    df = getattr(quality, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(quality, f"{name.upper()}_SQL"))


def test_code_variants_match_brute_force(spark, sf001):
    import duckdb

    rows = duckdb.sql(
        f"SELECT _source.Contract, count(*) FROM read_parquet('{sf001}/view_log.parquet') "
        "WHERE _source IS NOT NULL AND _source.Contract IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_canon: dict[str, list] = {}
    for raw, n in rows:
        canon = unicodedata.normalize("NFKC", raw).strip().upper()
        by_canon.setdefault(canon, []).append((raw, canon, n))
    expected = sorted(r for group in by_canon.values() if len(group) >= 2 for r in group)
    got = sorted(tuple(r) for r in quality.run_contract_code_variants(spark, sf001).collect())
    assert got == expected
    assert len(got) > 0


def test_canonical_code_handles_full_width_and_blanks():
    # made-up contract codes
    assert canonical_code_text("ＫＥＴ０１ ") == "KET01"
    assert canonical_code_text("  ket01") == "KET01"
    assert canonical_code_text(None) is None


def test_method_agreement_flags_only_nan_days(spark):
    # made-up rows: contract A has a NaN movie duration on day 1 and a real one on day 2
    rows = [
        Row(log_file="20240301.json", Contract="A", Mac="m1", AppName="VOD", TotalDuration="NaN"),
        Row(log_file="20240302.json", Contract="A", Mac="m1", AppName="VOD", TotalDuration="10"),
        Row(log_file="20240301.json", Contract="B", Mac="m2", AppName="RELAX", TotalDuration="5"),
    ]
    from viewstat.operators.events import classify_events
    from viewstat.plans.profiles import contract_profile, contract_profile_by_day

    ev = classify_events(spark.createDataFrame(rows))
    out = quality.profile_method_agreement(contract_profile(ev), contract_profile_by_day(ev)).collect()
    assert [(r.Contract, r.differs) for r in out] == [("A", "Phim Truyện,Most_Watched,Customer_Taste")]


def test_quarantine_by_hand(spark):
    # made-up lines: one of each kind, in the order in which reasons count
    payload = "struct<Contract:string,Mac:string,AppName:string,TotalDuration:string>"
    rows = [("f", "1", None, "{x"), ("f", "2", None, None), ("f", "3", (None, "m", "VOD", "x"), None), ("f", "4", ("C", "m", "VOD", "1,5"), None), ("f", "5", ("C", None, None, None), None)]
    clean, bad = quality.split_quarantine(spark.createDataFrame(rows, f"log_file string, _id string, _source {payload}, _corrupt_record string"))
    assert sorted(tuple(r) for r in bad.collect()) == [("f", "1", "malformed", "{x"), ("f", "2", "no_payload", None), ("f", "3", "no_contract", None), ("f", "4", "bad_duration", None)]
    assert [r["_id"] for r in clean.collect()] == ["5"]


def test_quarantine_job_writes_table_and_profiles_clean_rows(spark, sf001, tmp_path):
    from viewstat.sources.tables import read_table

    vl = read_table(spark, sf001, "view_log")
    target = str(tmp_path / "q")
    profile = quality.quarantine_and_profile(vl, read_table(spark, sf001, "app_catalog"), target)
    bad = spark.read.parquet(target)
    clean, _ = quality.split_quarantine(vl)
    assert bad.count() + clean.count() == vl.count()
    assert profile.count() > 0
