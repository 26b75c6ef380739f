"""Shape of the physical plans of the headline jobs."""

import re

from viewstat.plans import profiles, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_pass_profile_has_one_scan_one_shuffle_no_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(profiles.run_contract_profile(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"FileScan parquet \S*\[_source", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan  # only the small app catalog is joined
    assert "EvalPython" not in plan
    # the scan reads only the payload fields, with the null filters pushed down
    assert "ReadSchema: struct<_source:struct<Contract:string,Mac:string,AppName:string,TotalDuration:string>>" in plan
    assert "PushedFilters: [IsNotNull(_source)" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.run_top_contracts_per_category(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_registry_joins_shuffle_only_pre_aggregated_log_rows(spark, sf001):
    from viewstat.plans import registry

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (registry.run_orphan_contract_viewing, registry.run_shared_devices, registry.run_unregistered_devices):
            lines = _plan(job(spark, sf001)).splitlines()
            scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "_source" in line)
            # the nearest exchange above the log scan sits on a partial aggregate
            exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange hashpartitioning" in line)
            assert any("partial_" in line for line in lines[exchange:scan]), job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repeated_rows_are_dealt_before_they_are_counted(spark, sf001):
    from viewstat.plans import quality

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(quality.run_duplicate_record_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # a task never keeps all different rows of a file
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
