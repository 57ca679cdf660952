"""Recurring revenue movements and cohorts by the channel at acquisition, on hand-worked rows."""

import datetime as dt

from adpulse import jobs
from adpulse.operators import cohorts as C
from adpulse.operators import customers as CU
from adpulse.operators.history import campaign_history
from adpulse.sources.schemas import CRM_EVENTS_RAW
from tests.test_hand_cases import TS, conv_rows, perf_rows

D = dt.date


def test_mrr_movements(spark):
    rows = [
        ("a", D(2025, 1, 5), "Active", 100), ("a", D(2025, 2, 3), "Expanded", 150), ("a", D(2025, 4, 1), "Churned", None),
        ("a", D(2025, 5, 9), "Active", 80), ("b", D(2025, 1, 1), "Active", 900), ("b", D(2025, 1, 31), "Active", 50),
        ("b", D(2025, 2, 1), "Active", 20), ("c", D(2025, 2, 1), "Active Free Tier", -5), ("c", D(2025, 5, 1), "Active", 10),
        (None, D(2024, 1, 1), "Active", 7), ("d", None, "Active", 7),
    ]
    got = CU.mrr_movements(spark.createDataFrame([(*r, TS) for r in rows], CRM_EVENTS_RAW)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        (D(2025, 1, 1), 0, 150, 0, 0, 0, 0, 150, None),
        (D(2025, 2, 1), 150, 0, 0, 50, -30, 0, 170, 113.33),
        (D(2025, 3, 1), 170, 0, 0, 0, 0, 0, 170, 100.0),
        (D(2025, 4, 1), 170, 0, 0, 0, 0, -150, 20, 11.76),
        (D(2025, 5, 1), 20, 10, 80, 0, 0, 0, 110, 100.0),
    ]
    assert CU.mrr_movements(spark.createDataFrame([], CRM_EVENTS_RAW)).collect() == []


def test_mrr_closes_at_the_total_of_current_states(spark, sf0001):
    got = jobs.mrr_movements(spark, sf0001).orderBy("month").collect()
    now = jobs.latest_customer_status(spark, sf0001).collect()
    assert got[-1].closing_mrr == sum(max(0, r.monthly_recurring_revenue or 0) for r in now)
    assert all(a.closing_mrr == b.opening_mrr for a, b in zip(got, got[1:]))


def test_relabelled_campaign_keeps_its_earlier_users(spark):
    perf = perf_rows(spark, [
        (D(2025, 1, 2), 7, " Email ", "x"), (D(2025, 1, 10), 7, None, "x"), (D(2025, 1, 20), 7, "Events", "x"),
    ])
    conv = conv_rows(spark, [
        (1, D(2025, 1, 1), 7, "early", "MQL", None), (2, D(2025, 1, 12), 7, "a", "MQL", 1.5), (3, D(2025, 1, 5), 7, "b", "MQL", None),
        (4, D(2025, 2, 25), 7, "a", "Closed Won", 100.0), (5, D(2025, 1, 20), 7, "c", "Closed Won", 10.0), (6, D(2025, 1, 20), None, "n", "MQL", None),
    ])
    got = {tuple(r) for r in C.channel_ltv_as_acquired(conv, campaign_history(perf)).collect()}
    month = D(2025, 1, 1)
    assert got == {
        (month, None, 0, 2, 2, 100.0, 0.0, 0.0, 0.0),
        (month, "email", 0, 2, 2, 100.0, 1.5, 0.75, 0.0),
        (month, "email", 1, 2, 1, 50.0, 100.0, 50.75, 50.0),
        (month, "events", 0, 1, 1, 100.0, 10.0, 10.0, 10.0),
    }
