"""Cleaned and recovered records."""

import datetime as dt

import duckdb
import pytest

from tests.conftest import assert_matches_sql
from viewstat.functions.taxonomy import CATEGORY_CODES
from viewstat.functions.text import canonical_code_text
from viewstat.plans import records

T1, T2 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 11)
LOG = "log_file string, _index string, _type string, _id string, _source struct<Contract:string,Mac:string,AppName:string,TotalDuration:string>, _corrupt_record string, ingest_ts timestamp_ntz"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recovered_contracts_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(records.run_recover_missing_contracts(spark, data_dir), data_dir, records.RECOVER_MISSING_CONTRACTS_SQL)


def test_a_device_belongs_to_its_last_user_by_then(spark):
    rows = [
        ("f", "1", "B", "m", T1), ("f", "2", "A", "m", T1), ("f", "3", "", "m", T1 + dt.timedelta(days=9)),
        ("f", "q1", None, "m", T1 - dt.timedelta(seconds=1)), ("f", "q2", None, "m", T1), ("f", "q3", None, "m", T1 + dt.timedelta(days=5)),
        ("f", "q4", None, "m", T1 + dt.timedelta(days=30)), ("f", "q5", None, None, T1), ("f", "q6", None, "m", None), ("f", "q2", None, "m", T1),
    ]  # made-up uses (with a contract) and questions (without)
    table = spark.createDataFrame(rows, "log_file string, _id string, Contract string, Mac string, ingest_ts timestamp_ntz")
    found = records.recover_missing_contracts(table.selectExpr("*", "'VOD' AS AppName", "'1' AS TotalDuration")).collect()
    assert sorted((r["_id"], r.Contract) for r in found) == [("q1", None), ("q2", "A"), ("q2", "A"), ("q3", "A"), ("q4", ""), ("q5", None), ("q6", None)]


def cleaned(rows):
    """The cleaned table by plain sorting and grouping."""
    types = {code: category for category, codes in CATEGORY_CODES.items() for code in codes}
    groups = {}
    for row in rows:
        groups.setdefault(row["_id"] or repr(sorted(row.items(), key=str)), []).append(row)
    out = []
    for same in groups.values():
        def order(r):
            s = r["_source"]
            return (-(r["ingest_ts"] or dt.datetime.min).timestamp() if r["ingest_ts"] else 1e18, r["log_file"]) + tuple((s[f] is not None, s[f] or "") for f in ("Contract", "Mac", "AppName", "TotalDuration"))

        best = min(same, key=order)
        source = best["_source"]
        mac = canonical_code_text(source["Mac"])
        out.append((best["_id"], dt.datetime.strptime(best["log_file"][:8], "%Y%m%d").date(), best["ingest_ts"], canonical_code_text(source["Contract"]),
                    mac and mac.replace(":", ""), source["AppName"], types.get(source["AppName"], "Error")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_clean_table_matches_plain_grouping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    found = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/view_log.parquet') WHERE _source IS NOT NULL")
    rows = [dict(zip(found.columns, r)) for r in found.fetchall()]
    got = records.run_clean_viewing_table(spark, data_dir).drop("duration").collect()
    assert sorted((tuple(r) for r in got), key=repr) == cleaned(rows)


def test_delivering_rows_again_changes_nothing(spark):
    # made-up deliveries: one record sent twice, one record without an id, odd spellings
    rows = [
        ("20240302.json", "i", "t", "a", (" ket01", "aa:0b", "VOD", "NaN"), None, T1),
        ("20240301.json", "i", "t", "a", ("ＫＥＴ０１", "AA0B", "VOD", "-7"), None, T2),
        ("20240301.json", "i", "t", None, ("x\t", None, " VOD", "4"), None, None),
    ]
    table = spark.createDataFrame(rows, LOG)
    day = dt.date(2024, 3, 1)
    expected = {("a", day, T2, "KET01", "AA0B", "VOD", "Phim Truyện", -7.0), (None, day, None, "X", None, " VOD", "Error", 4.0)}
    assert {tuple(r) for r in records.clean_viewing(table, None).collect()} == expected
    again = records.clean_viewing(table.union(table), None).collect()
    assert {tuple(r) for r in again} == expected and len(again) == 2
