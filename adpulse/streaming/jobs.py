"""Streaming versions of the daily funnel, current customer status and budget pacing.

Each job merges its micro-batches into a store table that holds the counts, sums or latest change of every key so far.
These don't depend on the order in which rows arrive, so no late row is ever dropped. Pacing additionally recomputes the month-to-date
figures of every (campaign, month) a batch touched, so a late row updates its
day and all later days of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators import customers as CU
from adpulse.operators import pacing as PC
from adpulse.operators import performance as P
from adpulse.sources.store import TableStore
from adpulse.functions.numeric import money
from adpulse.streaming.tables import epoch_tag, merge_batch, run_available, same_key

FUNNEL_KEYS = ["date", "campaign_id"]
DAILY_KEYS = ["date", "campaign_id", "channel"]
MONTH_KEYS = ["campaign_id", "budget_month"]


def merge_funnels(days: DataFrame) -> DataFrame:
    """The daily funnel of several parts of the conversions, from the daily funnel of each."""
    counts = {c: F.sum(c).alias(c) for c in P.FUNNEL_MEASURES}
    counts["attributed_revenue"] = F.sum(money("attributed_revenue")).cast("double").alias("attributed_revenue")
    return days.groupBy(*FUNNEL_KEYS).agg(*counts.values())


def stream_daily_funnel(events: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Keep ``name`` equal to the daily funnel of every conversion row streamed so far."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(store, name, P.daily_funnel(batch), merge_funnels, epoch_id)

    run_available(events, handle, checkpoint)
    return store.read(name)


def stream_customer_status(events: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Keep ``name`` equal to the latest status per customer; older late rows never win.

    The table also keeps when the latest change was loaded, which decides between changes of one day.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        changes = CU.identified_changes(batch).withColumn("status_events", F.lit(1).cast("bigint"))
        merge_batch(store, name, changes, CU.latest_changes, epoch_id)

    run_available(events, handle, checkpoint)
    return CU.current_status(store.read(name))


def stream_budget_pacing(events: DataFrame, budgets: DataFrame, store: TableStore, name: str,
                         checkpoint: str) -> DataFrame:
    """Keep ``name`` equal to the pacing mart over every performance row streamed so far."""
    daily_name = f"{name}_daily"
    exact = "decimal(28,2)"

    def add_up(days: DataFrame) -> DataFrame:
        return days.groupBy(*DAILY_KEYS).agg(F.sum("daily_spend_exact").cast(exact).alias("daily_spend_exact"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if store.latest(name, tag=epoch_tag(epoch_id)) is not None:
            return
        spend = money(F.coalesce(F.col("spend"), F.lit(0.0))).alias("daily_spend_exact")
        merge_batch(store, daily_name, batch.select(*DAILY_KEYS, spend), add_up, epoch_id)
        days = store.read(daily_name).withColumns({
            "budget_month": F.trunc("date", "month"),
            "daily_actual_spend": F.col("daily_spend_exact").cast("double"),
        })
        if store.exists(name):
            touched = batch.select("campaign_id", F.trunc("date", "month").alias("budget_month")).distinct()
            affected = days.join(touched, same_key(days, touched, MONTH_KEYS), "left_semi")
            current = store.read(name)
            current = current.join(touched, same_key(current, touched, MONTH_KEYS), "left_anti")
            rows = current.unionByName(PC.pacing_from_daily(affected, budgets))
        else:
            rows = PC.pacing_from_daily(days, budgets)
        store.write(rows, name, tag=epoch_tag(epoch_id))

    run_available(events, handle, checkpoint)
    return store.read(name)
