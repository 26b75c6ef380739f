"""Properties of the profile on generated rows (made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewstat.functions.taxonomy import CATEGORIES, CATEGORY_CODES
from viewstat.operators.aggregates import merge_profiles
from viewstat.operators.events import classify_events
from viewstat.plans.profiles import contract_profile, contract_profile_by_day, daily_partial_profiles

APPS = [c for codes in CATEGORY_CODES.values() for c in codes] + ["kplus", " VOD", "GAME", None]
DURATIONS = st.one_of(
    st.integers(-50, 5000).map(str), st.sampled_from(["abc", "", " 120", "12,5", "1.5", "45e2", None])
)
ROW = st.tuples(
    st.sampled_from(["20240301.json", "20240302.json", "20240303.json"]),
    st.sampled_from(["A", "B", "", "0", " A", None]),
    st.sampled_from(["m1", "m2", None]),
    st.sampled_from(APPS),
    DURATIONS,
)
SCHEMA = "log_file string, Contract string, Mac string, AppName string, TotalDuration string"


def _rows(df):
    return {r.Contract: tuple(r)[1:] for r in df.collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_single_pass_equals_per_day_without_nan(spark, rows):
    ev = classify_events(spark.createDataFrame(rows, SCHEMA))
    assert _rows(contract_profile(ev)) == _rows(contract_profile_by_day(ev))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_category_totals_equal_mapped_durations(spark, rows):
    ev = classify_events(spark.createDataFrame(rows, SCHEMA))
    prof = _rows(contract_profile(ev))
    for contract, values in prof.items():
        for i, cat in enumerate(CATEGORIES):
            expected = 0.0
            for log_file, c, mac, app, dur in rows:
                if c == contract and app in CATEGORY_CODES[cat] and dur is not None:
                    text = dur.strip()
                    try:
                        if "," not in text and text:
                            expected += float(text)
                    except ValueError:
                        pass
            assert values[i] == expected, (contract, cat)
    assert set(prof) == {r[1] for r in rows if r[1] is not None}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_merging_partials_is_order_free(spark, rows):
    ev = classify_events(spark.createDataFrame(rows, SCHEMA))
    parts = daily_partial_profiles(ev).drop("Most_Watched", "Customer_Taste")
    forward = merge_profiles(parts.drop("log_file"))
    reverse = merge_profiles(parts.orderBy(F.col("log_file").desc()).drop("log_file").repartition(3))
    assert _rows(forward) == _rows(reverse)
