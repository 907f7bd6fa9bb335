"""Physical plans: pruned scans, no Python evaluation, one shuffle per report."""

from __future__ import annotations

import pytest

from adlens.plans import queries
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["region_funnel_report", "carrier_funnel_report", "network_funnel_report",
           "media_type_funnel_report", "client_os_funnel_report", "device_type_funnel_report",
           "funnel_totals", "daily_app_funnel", "hourly_region_funnel"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_read_few_columns_and_run_in_the_jvm(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert schema.count(":") <= 12, schema
    assert plan.count("Exchange") <= 1


def test_profiles_scan_the_log_once(spark):
    df = queries.daily_user_profiles(spark, data_dir("sf0.001"))
    assert plan_text(df).count("/adlog.parquet]") == 1


def test_all_dimensions_scan_the_log_once(spark):
    df = queries.all_dimensions_funnel(spark, data_dir("sf0.001"))
    assert plan_text(df).count("/adlog.parquet]") == 1
