import pytest

from tests.conftest import assert_matches_sql
from viewstat.plans import reports

NAMES = [
    "daily_category_totals",
    "daily_active_contracts",
    "app_usage_ranking",
    "top_contracts_per_category",
    "taste_distribution",
    "hourly_viewing_profile",
    "category_share_vectors",
    "category_cooccurrence",
    "classify_app",
    "cast_duration",
    "duration_by_type",
    "device_count",
    "event_count",
    "run_counts",
    "scan_envelope",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(reports, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(reports, f"{name.upper()}_SQL"))
