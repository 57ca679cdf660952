"""Small hand-worked inputs with known answers, including NULLs, repeats and dirty labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import cohorts as C
from adpulse.operators import mix as MX
from adpulse.operators import pacing as PC
from adpulse.operators import performance as P
from adpulse.operators import staging as S
from adpulse.sources.schemas import CAMPAIGN_BUDGETS_DIM, CONVERSION_RAW, CRM_EVENTS_RAW, MARKETING_PERF_RAW

D = dt.date
TS = dt.datetime(2025, 6, 1, 0, 0, 0)


def perf_rows(spark, rows):
    full = [r + (None,) * (8 - len(r)) + (TS,) for r in rows]
    return spark.createDataFrame(full, MARKETING_PERF_RAW)


def conv_rows(spark, rows):
    return spark.createDataFrame([r + (TS,) for r in rows], CONVERSION_RAW)


def test_performance_mart_hand_case(spark):
    perf = perf_rows(spark, [
        (D(2025, 1, 1), 101, "LinkedIn Ads", "linkedin / cpc", 1000, 50, 200.0, 40),
        (D(2025, 1, 2), 101, "LinkedIn Ads", "linkedin / cpc", 0, None, 100.0, 0),
        (D(2025, 1, 1), 103, "Organic Search", "google / organic", None, 20, None, 30),
        (D(2025, 1, 1), 105, "Events", "events / webinar", None, 10, 0.0, 5),
    ])
    conv = conv_rows(spark, [
        (1, D(2025, 1, 1), 101, "A", "MQL", None),
        (2, D(2025, 1, 1), 101, "B", "Closed Won", 1000.0),
        (3, D(2025, 1, 1), 103, "C", "MQL", None),
        (4, D(2025, 1, 1), 105, "D", "Closed Won", 500.0),
        (5, D(2025, 1, 3), 101, "E", "Closed Won", 900.0),
    ])
    out = {(r.date, r.campaign_id): r for r in P.marketing_performance(perf, conv).collect()}
    assert len(out) == 4
    a = out[(D(2025, 1, 1), 101)]
    assert (a.click_dropoff_volume, a.click_through_rate, a.cost_per_click, a.conversion_rate) == (10, 5.0, 4.0, 5.0)
    assert (a.cost_per_mql, a.cac, a.roas, a.rolling_7day_avg_spend, a.cost_per_demo) == (200.0, 200.0, 5.0, 200.0, None)
    b = out[(D(2025, 1, 2), 101)]
    assert (b.click_through_rate, b.cost_per_click, b.conversion_rate, b.cac, b.roas) == (None, None, None, None, 0.0)
    assert b.rolling_7day_avg_spend == 150.0
    c = out[(D(2025, 1, 1), 103)]
    assert (c.is_paid_channel, c.cost_per_click, c.conversion_rate, c.cost_per_mql, c.cac, c.roas) == (
        False, 0.0, 3.3333, 0.0, None, None)
    e = out[(D(2025, 1, 1), 105)]
    assert (e.click_dropoff_volume, e.conversion_rate, e.cac, e.roas, e.rolling_7day_avg_spend) == (5, 20.0, 0.0, None, 0.0)


def test_pacing_hand_case(spark):
    perf = perf_rows(spark, [
        (D(2025, 1, 1), 101, "LinkedIn Ads", "x", None, None, 1150.0),
        (D(2025, 1, 2), 101, "LinkedIn Ads", "x", None, None, 1200.0),
        (D(2025, 1, 3), 101, "LinkedIn Ads", "x", None, None, 0.0),
        (D(2025, 2, 1), 101, "LinkedIn Ads", "x", None, None, 1000.0),
        (D(2025, 3, 1), 101, "LinkedIn Ads", "x", None, None, 10.0),
        (D(2025, 1, 1), 105, "Events", "x", None, None, 1300.0),
        (D(2025, 1, 1), 104, "Email", "x", None, None, None),
    ])
    budgets = spark.createDataFrame([
        (D(2025, 1, 1), 101, "LinkedIn Ads", 31000.0), (D(2025, 1, 1), 101, "LinkedIn Ads", 31000.0),
        (D(2025, 2, 1), 101, "LinkedIn Ads", 28000.0), (D(2025, 1, 1), 105, "Events", 31000.0),
    ], CAMPAIGN_BUDGETS_DIM)
    rows = {(r.date, r.campaign_id): r for r in PC.budget_pacing(perf, budgets).collect()}
    assert len(rows) == 7
    expect = {
        (D(2025, 1, 1), 101): (1150.0, 1000.0, 3.71, 150.0, "OPTIMAL"),
        (D(2025, 1, 2), 101): (2350.0, 2000.0, 7.58, 350.0, "OVERPACING (High Burn)"),
        (D(2025, 1, 3), 101): (2350.0, 3000.0, 7.58, -650.0, "UNDERPACING (Stalled)"),
        (D(2025, 2, 1), 101): (1000.0, 1000.0, 3.57, 0.0, "OPTIMAL"),
        (D(2025, 3, 1), 101): (10.0, 0.0, 0.0, 10.0, "OVERPACING (High Burn)"),
        (D(2025, 1, 1), 105): (1300.0, 1000.0, 4.19, 300.0, "OPTIMAL (Bursty Channel)"),
        (D(2025, 1, 1), 104): (0.0, 0.0, 0.0, 0.0, "N/A (Zero-Cost Channel)"),
    }
    for key, (mtd, target, burn, var, status) in expect.items():
        r = rows[key]
        assert (r.cumulative_mtd_spend, r.target_linear_mtd_spend, r.monthly_budget_burn_pct,
                r.budget_variance_amount, r.pacing_status_alert) == (mtd, target, burn, var, status), key


def test_boundary_is_overpacing_in_doubles(spark):
    perf = perf_rows(spark, [(D(2025, 4, 30), 101, "LinkedIn Ads", "x", None, None, 115.0)])
    budgets = spark.createDataFrame([(D(2025, 4, 1), 101, "LinkedIn Ads", 100.0)], CAMPAIGN_BUDGETS_DIM)
    r = PC.budget_pacing(perf, budgets).first()
    assert r.target_linear_mtd_spend == 100.0
    assert r.pacing_status_alert == "OVERPACING (High Burn)"


def test_adstock_impulse_ignores_gaps(spark):
    df = spark.createDataFrame(
        [(D(2025, 1, 1), 100.0, 100.0), (D(2025, 1, 5), 0.0, 0.0), (D(2025, 2, 1), 0.0, 0.0), (D(2025, 3, 9), 0.0, 0.0)],
        "date date, spend_linkedin double, spend_google double",
    )
    out = MX.adstock(df).orderBy("date").collect()
    assert [r.adstock_spend_linkedin for r in out] == [100.0, 70.0, 49.0, 0.0]
    assert [r.adstock_spend_google for r in out] == [100.0, 60.0, 36.0, 0.0]
    longer = MX.long_adstock(df, lags=2).orderBy("date").collect()
    assert [r.adstock_long_linkedin for r in longer] == [100.0, 70.0, 49.0, 0.0]


def test_email_prefix_counts_in_pivot_but_is_paid(spark):
    fact = spark.createDataFrame(
        [(D(2025, 1, 1), "Email Nurture", 12.5, None, 0.0), (D(2025, 1, 1), "email", 99.0, None, 0.0)],
        "date date, channel string, spend double, impressions bigint, attributed_revenue double",
    )
    r = MX.channel_pivot(fact).first()
    assert r.spend_email == 12.5
    assert S.classify_channels(fact).filter("channel = 'Email Nurture'").first().is_paid_channel is True


def test_cohort_hand_case(spark):
    conv = conv_rows(spark, [
        (1, D(2025, 1, 31), 101, "A", "MQL", None),
        (2, D(2025, 1, 31), 102, "A", "Demo Request", None),
        (3, D(2025, 1, 10), 101, "B", "MQL", None),
        (4, D(2025, 2, 1), 102, "A", "Closed Won", 1000.0),
        (5, D(2025, 4, 15), 101, "B", "Trial Sign-up", 50.0),
    ])
    dim = spark.createDataFrame([(101, "LinkedIn Ads", "x", "Paid")], "campaign_id bigint, channel string, source_medium string, channel_spend_type string")
    rows = sorted(C.cohort_ltv_matrix(conv, dim).collect(), key=lambda r: r.cohort_age_month)
    got = [(r.cohort_age_month, r.active_users_in_period, r.retention_rate_pct, r.gross_period_revenue,
            r.period_closed_won_revenue, r.period_closed_won_count, r.cumulative_cohort_revenue,
            r.cumulative_per_user_ltv, r.cumulative_closed_won_ltv_per_user) for r in rows]
    assert got == [
        (0, 2, 100.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0),
        (1, 1, 50.0, 1000.0, 1000.0, 1, 1000.0, 500.0, 500.0),
        (3, 1, 50.0, 50.0, 0.0, 0, 1050.0, 525.0, 500.0),
    ]
    assert {r.acquisition_channel for r in rows} == {"LinkedIn Ads"}


def test_first_touch_tie_break_and_nulls(spark):
    conv = conv_rows(spark, [
        (None, D(2025, 1, 1), 101, "A", "MQL", None),
        (7, D(2025, 1, 1), 102, "A", "MQL", None),
        (3, None, 103, "A", "MQL", None),
        (2, D(2025, 1, 2), None, "B", None, None),
        (1, D(2025, 1, 2), None, None, "MQL", None),
    ])
    acq = {r.user_id: r for r in C.user_acquisition(conv).collect()}
    assert set(acq) == {"A", "B"}
    assert acq["A"].acquisition_campaign_id == 102
    assert acq["B"].acquisition_campaign_id is None and acq["B"].acquisition_conversion_type is None


def test_staging_rules(spark):
    conv = conv_rows(spark, [(1, D(2025, 1, 1), 101, "A", "Webinar", None), (None, D(2025, 1, 1), 101, "A", "MQL", 1.0),
                             (2, D(2025, 1, 1), 101, "A", "Closed Won ", 5.0)])
    rows = {r.conversion_id: r for r in S.stage_conversions(conv).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].is_closed_won, rows[1].funnel_stage_order, rows[1].revenue) == (False, None, 0.0)
    assert rows[2].is_closed_won is False
    crm = spark.createDataFrame([("U", D(2025, 1, 1), "Churned", None, TS), ("V", D(2025, 1, 1), "Expanded", 10, TS),
                                 (None, D(2025, 1, 1), "Active", 5, TS)], CRM_EVENTS_RAW)
    got = {r.user_id: r for r in S.stage_crm_events(crm).collect()}
    assert set(got) == {"U", "V"}
    assert (got["U"].monthly_recurring_revenue, got["U"].is_paying_customer, got["U"].customer_segment) == (0.0, True, "Lost")
    assert got["V"].customer_segment == "Unknown"
    perf = perf_rows(spark, [(D(2025, 1, 1), 7, "Email", "a"), (D(2025, 1, 2), 7, "Google Ads", "b")])
    dim = S.campaign_dimension(perf).first()
    assert (dim.channel, dim.channel_spend_type) == ("Google Ads", "Zero-Cost")
    assert S.stage_performance(perf_rows(spark, [(None, 1, None, "a")])).count() == 0


@pytest.mark.parametrize("cac,kept", [(0.0, True), (49999.99, True), (50000.0, False), (None, False)])
def test_cac_training_filter(spark, cac, kept):
    from adpulse.operators import models as M
    fact = spark.createDataFrame([(D(2025, 1, 1), True, cac)], "date date, is_paid_channel boolean, cac double")
    mmm = spark.createDataFrame([(D(2025, 1, 1), 1.0, 2.0, 0.0, 3.0)],
                                "date date, adstock_spend_linkedin double, adstock_spend_google double, spend_email double, spend_events double")
    assert (M.cac_training_set(fact, mmm).count() == 1) is kept
