import pytest

from tests.conftest import assert_matches_sql
from viewstat.plans import registry

NAMES = [
    "province_taste_mix",
    "province_package_rollup",
    "orphan_contract_viewing",
    "unregistered_devices",
    "device_owner_mismatch",
    "viewing_after_closure",
    "device_model_category_mix",
    "shared_devices",
]


@pytest.mark.parametrize("name", NAMES)
def test_registry_report_matches_sql(spark, sf001, name):
    df = getattr(registry, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(registry, f"{name.upper()}_SQL"))
