"""Stated laws of queries whose output has no independent SQL statement."""

import datetime as dt

from pyspark.sql import functions as F

from adpulse import jobs
from adpulse.operators import mix as MX
from adpulse.operators import pacing as PC
from adpulse.sources.raw import RawTables
from adpulse.sources.schemas import MARKETING_PERF_RAW


def test_weekday_target_reaches_budget_at_month_end(spark, odd):
    raw = RawTables(spark, odd)
    out = PC.weekday_pacing(raw.perf, raw.budgets)
    base = PC.budget_variance(PC.month_to_date_spend(PC.daily_spend(raw.perf)), raw.budgets)
    joined = out.join(base.select("date", "campaign_id", "channel", "monthly_allocated_budget"),
                      ["date", "campaign_id", "channel"])
    month_end = joined.filter(F.col("date") == F.last_day("date"))
    bad = month_end.filter(F.abs(F.col("weighted_target_mtd_spend") - F.round(F.col("monthly_allocated_budget"), 2)) > 0.011)
    assert month_end.count() > 0 and bad.count() == 0
    assert out.count() == base.count()
    assert out.filter(F.col("date").isNull() & F.col("weighted_target_mtd_spend").isNotNull()).count() == 0


def test_flat_weights_without_spend(spark):
    perf = spark.createDataFrame(
        [(dt.date(2025, 2, d), 9, "Quiet", "x", None, None, None, None, dt.datetime(2025, 3, 1)) for d in (1, 14)],
        MARKETING_PERF_RAW,
    )
    budgets = spark.createDataFrame([(dt.date(2025, 2, 1), 9, "Quiet", 2800.0)],
                                    "budget_month date, campaign_id bigint, channel string, monthly_allocated_budget double")
    rows = {r.date: r.weighted_target_mtd_spend for r in PC.weekday_pacing(perf, budgets).collect()}
    assert rows == {dt.date(2025, 2, 1): 100.0, dt.date(2025, 2, 14): 1400.0}


def test_hill_laws(spark):
    df = spark.createDataFrame([(d, a, a) for d, a in [(1, None), (2, -5.0), (3, 0.0), (4, 1500.0), (5, 1e6), (6, 10.0)]],
                               "date int, adstock_spend_linkedin double, adstock_spend_google double")
    rows = {r.date: r for r in MX.hill_saturation(df, {"linkedin": (2.0, 1500.0), "google": (1.0, 10.0)}).collect()}
    assert rows[1].saturated_linkedin is None
    assert rows[2].saturated_linkedin == 0.0 and rows[3].saturated_linkedin == 0.0
    assert abs(rows[4].saturated_linkedin - 0.5) < 1e-12 and abs(rows[6].saturated_google - 0.5) < 1e-12
    values = [rows[k].saturated_linkedin for k in (3, 6, 4, 5)]
    assert values == sorted(values) and all(0.0 <= v < 1.0 for v in values)


def test_milestones_compare_spend_up_to_their_due_date(spark):
    day = lambda d: dt.date(2025, 3, d)
    perf = spark.createDataFrame([(day(5), 7, "Events", 400.0), (day(20), 7, "Events", 900.0), (day(5), 7, "Email", 50.0)], "date date, campaign_id long, channel string, spend double")
    budgets = spark.createDataFrame([(day(1), 7, "Events", 1000.0), (day(1), 8, "Events", 200.0)], "budget_month date, campaign_id long, channel string, monthly_allocated_budget double")
    plan = [(7, day(1), "Build", day(10), 0.4), (7, day(1), "Wrap-up", day(31), 1.0), (8, day(1), "Build", day(9), 0.5), (9, day(1), "Build", day(9), 0.5)]
    milestones = spark.createDataFrame(plan, "campaign_id long, budget_month date, milestone string, due_date date, planned_budget_share double")
    out = {(r.campaign_id, r.milestone): r for r in PC.events_milestone_pacing(perf, budgets, milestones).collect()}
    got = {k: (r.milestone_target_spend, r.cumulative_event_spend, r.milestone_status) for k, r in out.items()}
    assert got == {
        (7, "Build"): (400.0, 400.0, "ON TRACK (Milestone)"),
        (7, "Wrap-up"): (1000.0, 1300.0, "ON TRACK (Milestone)"),
        (8, "Build"): (100.0, 0.0, PC.UNDERPACING),
        (9, "Build"): (0.0, 0.0, "ON TRACK (Milestone)"),
    }
