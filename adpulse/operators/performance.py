"""Campaign performance: funnel counts, last-touch attribution, cost metrics, rolling spend.

The mart keeps one row per raw performance row. Conversions are aggregated to
(date, campaign) before the join, so the largest table is reduced map-side
and the join only sees day-grain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.numeric import money, money_sum0, r2, r4, ratio

#: Rows of a campaign, this one included, over which its spend is averaged.
ROLLING_ROWS = 7

FUNNEL_MEASURES = [
    "total_conversions", "mql_count", "demo_request_count", "trial_count", "closed_won_count",
    "attributed_revenue",
]

PERFORMANCE_COLUMNS = [
    "date", "campaign_id", "channel", "source_medium", "is_paid_channel", "impressions", "clicks",
    "sessions", "spend", "platform_reported_spend", "analytical_spend", "click_dropoff_volume",
    "total_conversions", "mql_count", "demo_request_count", "trial_count", "closed_won_count",
    "attributed_revenue", "click_through_rate", "cost_per_click", "conversion_rate", "cost_per_mql",
    "cost_per_demo", "rolling_7day_avg_spend", "cac", "roas",
]


def _count_stage(stage: str):
    return F.count_if(F.col("conversion_type") == stage).cast("bigint")


def daily_funnel(conv: DataFrame) -> DataFrame:
    """Per (date, campaign): all conversions, the four stage counts and won revenue."""
    won = F.col("conversion_type") == L.CLOSED_WON
    mql, demo, trial, closed = L.FUNNEL_STAGES
    return conv.groupBy(F.col("conversion_date").alias("date"), "campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_conversions"),
        _count_stage(mql).alias("mql_count"),
        _count_stage(demo).alias("demo_request_count"),
        _count_stage(trial).alias("trial_count"),
        _count_stage(closed).alias("closed_won_count"),
        money_sum0(F.when(won, F.col("revenue"))).alias("attributed_revenue"),
    )


def attribute_last_touch(perf: DataFrame, funnel: DataFrame) -> DataFrame:
    """Attach each campaign-day's funnel to every performance row of that day.

    A left join on (date, campaign_id): NULL keys match nothing, unmatched rows get
    zero counts, and funnel groups without a performance row are dropped.
    """
    joined = perf.join(funnel.filter(F.col("date").isNotNull() & F.col("campaign_id").isNotNull()),
                       ["date", "campaign_id"], "left")
    fills = {m: F.coalesce(F.col(m), F.lit(0).cast("bigint")) for m in FUNNEL_MEASURES[:-1]}
    fills["attributed_revenue"] = F.coalesce(F.col("attributed_revenue"), F.lit(0.0))
    return joined.withColumns(fills)


def reconcile_spend(df: DataFrame) -> DataFrame:
    """Reported versus analytical spend, and clicks that never became sessions."""
    return df.withColumns({
        "platform_reported_spend": F.col("spend"),
        "analytical_spend": F.coalesce(F.col("spend"), F.lit(0.0)),
        "click_dropoff_volume": F.greatest(
            F.coalesce(F.col("clicks"), F.lit(0)) - F.coalesce(F.col("sessions"), F.lit(0)), F.lit(0)
        ).cast("bigint"),
    })


def engagement_metrics(df: DataFrame) -> DataFrame:
    """Click-through rate, cost per click and session conversion rate."""
    spend0 = F.coalesce(F.col("spend"), F.lit(0.0))
    return df.withColumns({
        "click_through_rate": r4(ratio("clicks", "impressions") * 100),
        "cost_per_click": r2(ratio(spend0, "clicks")),
        "conversion_rate": r4(ratio("total_conversions", "sessions") * 100),
    })


def acquisition_costs(df: DataFrame) -> DataFrame:
    """CAC and ROAS (NULL on unpaid channels), cost per MQL and per demo (every row)."""
    spend0 = F.coalesce(F.col("spend"), F.lit(0.0))
    paid = L.is_paid(F.col("channel"))
    return df.withColumns({
        "cost_per_mql": r2(ratio(spend0, "mql_count")),
        "cost_per_demo": r2(ratio(spend0, "demo_request_count")),
        "cac": F.when(paid, r2(ratio(spend0, "closed_won_count"))),
        "roas": F.when(paid, r4(ratio("attributed_revenue", spend0))),
    })


def rolling_window(rows: int = ROLLING_ROWS) -> Window:
    """This row and the ``rows - 1`` before it, per campaign.

    Rows are ordered by date, loaded_at and spend (NULLs first); the remaining raw
    columns break any further tie so the result does not depend on row arrival.
    """
    keys = ["date", "loaded_at", "spend", "channel", "source_medium", "impressions", "clicks", "sessions"]
    return (
        Window.partitionBy("campaign_id")
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
        .rowsBetween(-(rows - 1), Window.currentRow)
    )


def rolling_spend(df: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean of spend (NULL as 0) over a campaign's last ``rows`` rows, rounded to cents.

    The window counts rows, not days, and sums exactly before dividing by the row count.
    """
    w = rolling_window(rows)
    spend0 = F.coalesce(F.col("spend"), F.lit(0.0))
    total = F.sum(money(spend0)).over(w).cast("double")
    n = F.count(F.lit(1)).over(w)
    return df.withColumn("rolling_7day_avg_spend", r2(total / n))


def marketing_performance(perf: DataFrame, conv: DataFrame) -> DataFrame:
    """The 26-column performance mart over raw performance and conversion rows.

    Conversions are counted per campaign-day before they meet the performance rows. Spend is averaged first, while
    rows are narrow, as that sorts all rows of a campaign.
    """
    df = attribute_last_touch(rolling_spend(perf), daily_funnel(conv))
    df = df.withColumn("is_paid_channel", L.is_paid(F.col("channel")))
    df = reconcile_spend(df)
    df = engagement_metrics(df)
    df = acquisition_costs(df)
    return df.select(*PERFORMANCE_COLUMNS)
