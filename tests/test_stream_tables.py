"""Streamed tables equal batch results over parts of a feed, and a backlog of many files is merged at once."""

import datetime as dt
import random

import pytest

from adpulse.operators.customers import latest_customer_status
from adpulse.operators.pacing import budget_pacing
from adpulse.operators.performance import daily_funnel
from adpulse.sources.schemas import CAMPAIGN_BUDGETS_DIM, RAW_TABLES
from adpulse.sources.store import TableStore
from adpulse.streaming import jobs
from adpulse.streaming.tables import merge_batch, read_feed

DAY = dt.date(2025, 1, 20)


def made_up(table, rng):
    """One made-up row with few distinct keys, so that parts of the feed share them."""
    day, campaign = rng.choice([None, *(DAY + dt.timedelta(i) for i in range(0, 30, 3))]), rng.choice([None, 1, 2])
    loaded = dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(5))
    money = rng.choice([None, 0.1, 0.2, 7.35])
    if table == "marketing_perf_raw":
        return day, campaign or 3, rng.choice([None, "Google Ads", "Events"]), "x", 1, 1, money, 1, loaded
    if table == "conversion_raw":
        return rng.randrange(9), day, campaign, "u", rng.choice([None, "MQL", "Closed Won"]), money, loaded
    return rng.choice([None, "a", "b", "c"]), day, rng.choice(["Active", "Churned", "Trial"]), rng.choice([None, 5, 9]), loaded


@pytest.mark.parametrize("table", ["conversion_raw", "crm_events_raw", "marketing_perf_raw"])
def test_parts_of_a_feed_add_up(spark, tmp_path, table):
    rng = random.Random(3)
    budgets = spark.createDataFrame([(dt.date(2025, m, 1), c, "x", 50.0) for m in (1, 2) for c in (1, 2)], CAMPAIGN_BUDGETS_DIM)
    stream, batch = {
        "conversion_raw": (jobs.stream_daily_funnel, daily_funnel),
        "crm_events_raw": (jobs.stream_customer_status, latest_customer_status),
        "marketing_perf_raw": (lambda feed, *a: jobs.stream_budget_pacing(feed, budgets, *a), lambda rows: budget_pacing(rows, budgets)),
    }[table]
    store, feed = TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/feed"
    for files in (5, 1, 3):  # each part is a new start from the checkpoint
        rows = spark.createDataFrame([made_up(table, rng) for _ in range(60)], RAW_TABLES[table])
        rows.repartition(files).write.mode("append").parquet(feed)
        got = stream(read_feed(spark, feed, table), store, "kept", f"{tmp_path}/checkpoint")
        want = batch(spark.read.schema(RAW_TABLES[table]).parquet(feed))
        assert got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert store.commits("kept").count() == 3


def test_a_repeated_batch_counts_once(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    rows = spark.createDataFrame([(1,), (2,)], "n long")
    assert merge_batch(store, "sums", rows, lambda df: df.groupBy().sum("n").toDF("n"), 0)
    assert not merge_batch(store, "sums", rows, lambda df: df.groupBy().sum("n").toDF("n"), 0)
    assert store.read("sums").first()["n"] == 3
