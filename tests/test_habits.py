"""Unusual days, app bundles and weekly audiences; subscribers."""

import pytest

from tests.conftest import assert_matches_sql, duck_rows
from viewstat.plans import habits, subscribers


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "module, name",
    [(habits, "unusual_viewing_days"), (habits, "app_bundles"), (subscribers, "subscriber_overview"), (subscribers, "revenue_by_category")],
)
def test_job_matches_sql(spark, request, tables, module, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(getattr(module, f"run_{name}")(spark, data_dir), data_dir, getattr(module, f"{name.upper()}_SQL"))


def test_unusual_days_by_hand(spark):
    # made-up days: B watches the same every day but one, A varies by a second or two
    days = {"A": [10, 11, 12, 13, 40], "B": [5, 5, 5, 6]}
    rows = [(f"2024030{i + 1}.json", c, str(v)) for c, values in days.items() for i, v in enumerate(values)]
    table = spark.createDataFrame([*rows, ("20240301.json", "A", "NaN"), ("20240307.json", "A", None)], "log_file string, Contract string, TotalDuration string")
    found = [(r.Contract, str(r.log_date), r.total, r.usual, r.spread, r.days) for r in habits.unusual_viewing_days(table).collect()]
    assert sorted(found) == [("A", "2024-03-05", 40.0, 12.0, 1.0, 5), ("B", "2024-03-04", 6.0, 5.0, 0.0, 4)]


def test_weekly_flow_is_close_to_exact_counts(spark, sf001):
    _, exact = duck_rows(sf001, habits.EXACT_WEEKLY_AUDIENCE_FLOW_SQL)
    exact = {r[:2]: r[2:] for r in exact}
    found = {(r.week_start, r.category): (r.kept, r.gained, r.lost) for r in habits.run_weekly_audience_flow(spark, sf001).collect()}
    assert set(found) == set(exact)
    for key, counts in exact.items():
        assert all(abs(a - b) <= 0.05 * sum(counts) for a, b in zip(found[key], counts))


def test_sketches_estimate_large_audiences(spark):
    rows = spark.range(100_000).selectExpr("DATE'2024-03-04' + CAST(7 * (id % 2) AS int) AS log_date", "'x' AS category", "CAST(id DIV 3 AS string) AS Contract")
    flow = {str(r.week_start): (r.kept, r.gained, r.lost) for r in habits.weekly_audience_flow(habits.audience_summaries(rows)).collect()}
    kept, gained, lost = flow["2024-03-11"]
    # of three neighbouring numbers, two are even or two are odd: every contract watches in both weeks
    assert kept == pytest.approx(33_334, rel=0.05) and gained < 1700 and lost < 1700
    assert flow["2024-03-04"][1] == pytest.approx(33_334, rel=0.05)
