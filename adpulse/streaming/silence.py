"""Alerts for campaigns whose expected spend has stopped arriving, from the performance feed as a stream.

Each campaign keeps a few numbers of state: its latest date with spend, and when that falls silent. A timer in event time (the
feed's loaded_at) raises the alert as soon as any campaign's rows show that the day has come, without waiting for the silent
campaign. State and timers are part of the checkpoint, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adpulse.functions import labels as L
from adpulse.functions.dates import month_start, utc_date
from adpulse.sources.store import TableStore
from adpulse.streaming.tables import epoch_tag, run_available

SILENT_DAYS = 3
ALERT = "campaign_id long, last_spend_date date, alert_date date"
_EPOCH = dt.date(1970, 1, 1)
_DAY_MS = 86_400_000


def spend_days(feed: DataFrame) -> DataFrame:
    """campaign_id, day (of spend), loaded (day of arrival) and clock of every row; day is null where no regular spend is told.

    Rows without spend still move the clock. Days count from 1970 in UTC, clock is loaded_at in whole milliseconds.
    """
    channel = L.normalize_label(F.col("channel"))
    counts = (F.col("spend") > 0) & (channel != F.lit(L.BURSTY_CHANNELS[0].lower()))
    return feed.filter(F.col("loaded_at").isNotNull()).select(
        "campaign_id",
        F.when(counts, F.unix_date("date")).cast("int").alias("day"),
        F.unix_date(utc_date(F.col("loaded_at"))).cast("int").alias("loaded"),
        F.timestamp_millis(F.unix_millis("loaded_at")).alias("clock"),
    )


def silences(feed: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """A stream of alerts: campaigns without newer spend ``silent_days`` whole days after their latest day with spend.

    What was loaded before the alert's day decides, so late rows for older dates don't end a silence, and later rows don't
    withdraw an alert. The feed must arrive in order of loaded_at, up to rows of one batch.
    """
    wait = silent_days + 1

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # The latest day with spend, and the day of its alert, or -1 if it is past or has been raised.
        latest, due = state.get if state.exists else (-(10**6), -1)
        found = []
        if state.hasTimedOut:
            found, due = [(latest, due)], -1
        newest: dict[int, int] = {}  # per day of arrival, the latest day with spend: a calendar's worth of numbers
        for batch in batches:
            for loaded, day in batch.dropna(subset=["day"]).groupby("loaded")["day"].max().items():
                newest[loaded] = max(int(day), newest.get(loaded, int(day)))
        for loaded in sorted(newest):
            if 0 <= due <= loaded:
                found.append((latest, due))
                due = -1
            if newest[loaded] > latest:
                latest = newest[loaded]
                due = latest + wait if loaded < latest + wait else -1
        state.update((latest, due))
        if due >= 0:
            # The watermark is a millisecond behind the clock and must pass the timer, so this is due once the clock shows midnight.
            state.setTimeoutTimestamp(max(due * _DAY_MS - 2, state.getCurrentWatermarkMs() + 1))
        days = [[_EPOCH + dt.timedelta(d) for d in pair] for pair in found]
        yield pd.DataFrame({"campaign_id": key[0], "last_spend_date": [a for a, _ in days], "alert_date": [b for _, b in days]})

    days = spend_days(feed).withWatermark("clock", "1 millisecond")
    return days.groupBy("campaign_id").applyInPandasWithState(follow, ALERT, "latest int, due int", "append", GroupStateTimeout.EventTimeTimeout)


def stream_silent_campaigns(feed: DataFrame, budgets: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Adds the alerts of campaigns with a budget for the month of the alert to table ``name``, one version per batch with alerts."""
    funded = budgets.filter("monthly_allocated_budget > 0").select("campaign_id", F.col("budget_month").alias("month")).distinct()
    funded = funded.hint("merge")  # budgets grow with the campaigns, so no batch may send them through the driver

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if store.latest(name, tag=epoch_tag(epoch_id)) is None:
            alerts = batch.withColumn("month", month_start(F.col("alert_date"))).join(funded, ["campaign_id", "month"], "left_semi").drop("month")
            known = store.read(name).unionByName(alerts) if store.exists(name) else alerts
            store.write(known, name, tag=epoch_tag(epoch_id))

    run_available(silences(feed), handle, checkpoint, "append")
    return store.read(name).select("campaign_id", "last_spend_date", "alert_date")
