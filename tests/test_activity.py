import pytest

from tests.conftest import assert_matches_sql
from viewstat.plans import activity

NAMES = [
    "contract_activity_summary",
    "viewing_streaks",
    "new_contracts_by_day",
    "retention_cohorts",
    "taste_change_day_over_day",
    "missing_log_days",
]


@pytest.mark.parametrize("name", NAMES)
def test_activity_report_matches_sql(spark, sf001, name):
    df = getattr(activity, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(activity, f"{name.upper()}_SQL"))


def test_missing_days_reject_bad_ranges(spark, sf001):
    with pytest.raises(ValueError):
        activity.run_missing_log_days(spark, sf001, "20240310", "20240301")
    with pytest.raises(ValueError):
        activity.run_missing_log_days(spark, sf001, "20240230", "20240301")


def test_missing_days_of_a_short_range(spark, sf001):
    rows = activity.run_missing_log_days(spark, sf001, "20240309", "20240312").collect()
    assert [str(r.log_date) for r in rows] == ["2024-03-11"]
