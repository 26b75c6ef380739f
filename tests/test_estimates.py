import bisect
import math
from collections import defaultdict

import pytest

from tests.conftest import assert_matches_sql, duck_rows
from viewstat.plans import estimates


@pytest.mark.parametrize("name", ["duration_quantiles_exact", "heavy_hitter_contracts"])
def test_exact_estimates_match_sql(spark, sf001, name):
    df = getattr(estimates, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(estimates, f"{name.upper()}_SQL"))


def _within(est, exact):
    return abs(est - exact) <= 0.05 * max(exact, 1), abs(est - exact) <= 0.10 * max(exact, 1)


def test_daily_distinct_estimates_within_bounds(spark, sf001):
    _, exact = duck_rows(sf001, estimates.EXACT_DAILY_DISTINCT_SQL)
    exact = {r[0]: r[1:] for r in exact}
    got = estimates.run_approx_daily_distinct_devices(spark, sf001).collect()
    assert len(got) == len(exact)
    checks = []
    for r in got:
        dev, con = exact[r.log_date]
        checks += [_within(r.devices, dev), _within(r.contracts, con)]
    assert all(c[1] for c in checks)
    assert sum(c[0] for c in checks) >= 0.95 * len(checks)


def test_category_audience_estimates_within_bounds(spark, sf001):
    _, exact = duck_rows(sf001, estimates.EXACT_CATEGORY_AUDIENCE_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.log_date, r.category): r.contracts for r in estimates.run_approx_category_audience(spark, sf001).collect()}
    assert set(got) == set(exact)
    checks = [_within(got[k], exact[k]) for k in exact]
    assert all(c[1] for c in checks)
    assert sum(c[0] for c in checks) >= 0.95 * len(checks)


def test_approx_quantiles_rank_error(spark, sf001):
    _, rows = duck_rows(sf001, estimates.EXACT_CATEGORY_VALUES_SQL)
    values = defaultdict(list)
    for cat, v in rows:
        values[cat].append(v)
    got = estimates.run_approx_duration_quantiles(spark, sf001).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.category])
        assert r.n == len(vs)
        for q, name in zip(estimates.QUANTILES, estimates.QUANTILE_NAMES):
            v = getattr(r, name)
            lo = bisect.bisect_left(vs, v) / len(vs)
            hi = bisect.bisect_right(vs, v) / len(vs)
            assert v in set(vs)
            assert lo - 0.01 <= q <= hi + 0.01, (r.category, name, v, lo, hi)


def test_exact_quantiles_on_odd_values(spark):
    from viewstat.operators.quantiles import exact_quantiles

    # made-up values: negatives, zeros, repeats, a huge value and a one-value group
    data = [("a", float(x)) for x in [5, -3, 0, 0, 1e9, 2.5, 2.5, -1e-7, 7]] + [("b", 42.0)]
    data += [("c", float(i)) for i in range(1, 11)]
    df = spark.createDataFrame(data, "g string, v double")
    out = {r.g: r for r in exact_quantiles(df, "g", "v", (0.5, 0.9, 0.99), ("p50", "p90", "p99")).collect()}
    for g in ("a", "b", "c"):
        vs = sorted(v for k, v in data if k == g)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            need = math.ceil(round(q * len(vs), 9))
            assert getattr(out[g], name) == vs[need - 1], (g, name)
    assert out["c"].p90 == 9.0


def test_sampled_totals_are_exact_at_full_fraction(spark, sf001):
    from viewstat.sources.tables import payload_rows, read_table

    _, exact = duck_rows(sf001, estimates.CATEGORY_USABLE_TOTALS_SQL)
    exact = {r[0]: r for r in exact}
    log, catalog = (read_table(spark, sf001, name) for name in ("view_log", "app_catalog"))
    full = estimates.sampled_category_totals(payload_rows(log), catalog, fraction=1.0).collect()
    assert {r.category for r in full} == set(exact)
    for r in full:
        assert r.estimated_events == exact[r.category][1]
        assert math.isclose(r.estimated_total_duration, exact[r.category][2], rel_tol=1e-9)
        assert r.total_duration_se == 0.0


def test_sampled_event_counts_within_sampling_error(spark, sf001):
    _, exact = duck_rows(sf001, estimates.CATEGORY_USABLE_TOTALS_SQL)
    exact = {r[0]: r[1] for r in exact}
    p = 0.1
    for r in estimates.run_sampled_category_totals(spark, sf001).collect():
        n = exact[r.category]
        se = math.sqrt(n * (1 - p) / p)
        assert abs(r.estimated_events - n) <= 5 * se + 1 / p, (r.category, r.estimated_events, n)


def test_stored_sketches_merge_like_the_span(spark, sf001, tmp_path):
    from viewstat.plans.profiles import profile_events

    sketches = estimates.category_audience_sketches(profile_events(spark, sf001, with_date=True))
    path = str(tmp_path / "sketches")
    sketches.write.parquet(path)
    merged = {r.category: r.contracts for r in estimates.merge_audience_sketches(spark.read.parquet(path)).collect()}
    span = {
        r.category: r.contracts
        for r in estimates.run_approx_category_audience(spark, sf001).where("log_date IS NULL").collect()
    }
    assert merged == span
