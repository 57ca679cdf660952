"""Plan shape: no Python evaluation, pushed filters, no needless shuffles."""

import contextlib
import io

from adpulse import jobs


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_no_python_evaluation_in_marts(spark, sf0001):
    for name in ["daily_funnel", "budget_variance", "channel_pivot", "cohort_activity", "linear_attribution",
                 "latest_customer_status", "campaign_history"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_scan(spark, sf0001):
    df = jobs.user_acquisition(spark, sf0001)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(conversion_date)]" in _plan(df)


def test_performance_mart_has_three_exchanges(spark, sf0001):
    from adpulse.operators.performance import marketing_performance
    from adpulse.sources.raw import RawTables

    raw = RawTables(spark, sf0001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(marketing_performance(raw.perf, raw.conv), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3  # counting the funnel, joining it, and the rolling window
