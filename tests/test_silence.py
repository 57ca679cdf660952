"""Silence alerts over a feed in several files equal a plain search, also when the stream is stopped in between."""

import datetime as dt
import random

from adpulse.sources.schemas import CAMPAIGN_BUDGETS_DIM, MARKETING_PERF_RAW
from adpulse.sources.store import TableStore
from adpulse.streaming.silence import stream_silent_campaigns
from adpulse.streaming.tables import read_feed

DAY = dt.date(2025, 1, 1)


def plain(rows, budgets, silent_days=3):
    midnight = lambda d: dt.datetime.combine(d, dt.time())
    spends = [r for r in rows if r[0] and (r[6] or 0) > 0 and r[2] and r[2].strip().lower() != "events"]
    out = set()
    for d, c in {(r[0], r[1]) for r in spends}:
        alert = d + dt.timedelta(silent_days + 1)
        known = [r[0] for r in spends if r[1] == c and r[8] < midnight(alert)]
        if known and max(known) == d and (c, alert.replace(day=1)) in budgets and any(r[8] >= midnight(alert) for r in rows):
            out.add((c, d, alert))
    return out


def test_alerts_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for campaign in range(8):
        for i in range(70):
            if rng.random() < (0.25 if campaign % 2 else 0.8):
                late = rng.choice([0, 0, 1, 1, 2, 5, 30])
                loaded = dt.datetime.combine(DAY + dt.timedelta(i + late), dt.time(rng.choice([0, 0, 9, 23]), rng.choice([0, 59])))
                rows.append((rng.choice([DAY + dt.timedelta(i)] * 9 + [None]), campaign, rng.choice(["Google Ads"] * 6 + ["Events ", None]), "x", None, None, rng.choice([5.0, 5.0, 0.0, None]), None, loaded))
    budgets = {(c, dt.date(2025, m, 1)) for c in range(7) for m in (1, 2, 3) if (c, m) != (3, 2)}
    money = spark.createDataFrame([(m, c, "x", 10.0) for c, m in budgets] + [(dt.date(2025, 2, 1), 3, "x", 0.0)], CAMPAIGN_BUDGETS_DIM)
    rows.sort(key=lambda r: r[8])
    store, feed = TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/feed"
    cuts = [0, 40, 41, 150, len(rows)]
    for a, b in zip(cuts, cuts[1:]):  # each part is a new start from the checkpoint
        spark.createDataFrame(rows[a:b], MARKETING_PERF_RAW).coalesce(1).write.mode("append").parquet(feed)
        got = [tuple(r) for r in stream_silent_campaigns(read_feed(spark, feed, "marketing_perf_raw"), money, store, "alerts", f"{tmp_path}/checkpoint").collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows[:b], budgets), b
    assert len(got) > 20


def test_waiting_files_may_lie_in_any_order(spark, tmp_path):
    row = lambda day, campaign: (DAY + dt.timedelta(day), campaign, "Google Ads", "x", None, None, 5.0, None, dt.datetime.combine(DAY + dt.timedelta(day + 1), dt.time(9)))
    feed = f"{tmp_path}/feed"
    for rows in [[row(day, 1) for day in range(25)], [row(day, 2) for day in range(3)]]:  # the file with the later rows comes first
        spark.createDataFrame(rows, MARKETING_PERF_RAW).coalesce(1).write.mode("append").parquet(feed)
    money = spark.createDataFrame([(DAY, c, "x", 10.0) for c in (1, 2)], CAMPAIGN_BUDGETS_DIM)
    alerts = stream_silent_campaigns(read_feed(spark, feed, "marketing_perf_raw"), money, TableStore(spark, f"{tmp_path}/store"), "alerts", f"{tmp_path}/checkpoint")
    assert [tuple(r) for r in alerts.collect()] == [(2, DAY + dt.timedelta(2), DAY + dt.timedelta(6))]
