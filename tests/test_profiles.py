import pytest

from tests.conftest import assert_matches_sql
from viewstat.plans import profiles


@pytest.mark.parametrize("name", ["contract_profile", "contract_profile_by_day"])
def test_profile_matches_sql(spark, sf001, name):
    df = getattr(profiles, f"run_{name}")(spark, sf001)
    sql = getattr(profiles, f"{name.upper()}_SQL")
    assert_matches_sql(df, sf001, sql)
