"""Budget pacing: daily spend, month-to-date spend, linear and weekday-weighted targets, alerts.

Spend is reduced to (date, campaign, channel) before any window, so the
month-to-date window runs on day-grain rows partitioned by campaign and month.
Budgets are reduced to one row per (campaign, month) before the join, so the
join can never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.dates import day_of_week, month_start
from adpulse.functions.numeric import MONEY, money, r2, ratio

OVERPACING = "OVERPACING (High Burn)"
UNDERPACING = "UNDERPACING (Stalled)"
OPTIMAL = "OPTIMAL"
OPTIMAL_BURSTY = "OPTIMAL (Bursty Channel)"
NOT_APPLICABLE = "N/A (Zero-Cost Channel)"

PACING_COLUMNS = [
    "date", "budget_month", "campaign_id", "channel", "channel_spend_type", "daily_actual_spend",
    "cumulative_mtd_spend", "target_linear_mtd_spend", "monthly_allocated_budget",
    "monthly_budget_burn_pct", "budget_variance_amount", "pacing_status_alert",
]


def daily_spend(perf: DataFrame) -> DataFrame:
    """Exact spend (NULL as 0) per (date, campaign, channel label), with its budget month.

    ``daily_spend_exact`` keeps the decimal sum for exact running totals downstream.
    """
    spend0 = money(F.coalesce(F.col("spend"), F.lit(0.0)))
    return (
        perf.groupBy("date", "campaign_id", "channel")
        .agg(F.sum(spend0).alias("daily_spend_exact"))
        .withColumn("budget_month", month_start(F.col("date")))
        .withColumn("daily_actual_spend", F.col("daily_spend_exact").cast("double"))
    )


def month_to_date_spend(daily: DataFrame) -> DataFrame:
    """Running spend per campaign within each month, ordered by date then channel."""
    w = (
        Window.partitionBy("campaign_id", "budget_month")
        .orderBy(F.col("date").asc_nulls_first(), F.col("channel").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumns({
        "mtd_exact": F.sum("daily_spend_exact").over(w),
        "day_of_month": F.dayofmonth("date").cast("bigint"),
        "total_days_in_month": F.dayofmonth(F.last_day("date")).cast("bigint"),
    }).withColumn("cumulative_mtd_spend", F.col("mtd_exact").cast("double"))


def monthly_budgets(budgets: DataFrame) -> DataFrame:
    """One budget per (campaign, month); identical repeated rows count once."""
    return budgets.groupBy("campaign_id", "budget_month").agg(
        F.max("monthly_allocated_budget").alias("monthly_allocated_budget")
    )


def budget_variance(mtd: DataFrame, budgets: DataFrame) -> DataFrame:
    """Linear target, burn percentage and variance against the month's budget (0 when none).

    ``mtd_spend`` keeps the unrounded month-to-date spend for the alert rules;
    ``cumulative_mtd_spend`` is rounded to cents.
    """
    joined = mtd.join(monthly_budgets(budgets), ["campaign_id", "budget_month"], "left")
    b = F.coalesce(F.col("monthly_allocated_budget"), F.lit(0.0))
    m = F.col("mtd_exact").cast("double")
    target = r2(b / F.col("total_days_in_month").cast("double") * F.col("day_of_month").cast("double"))
    return joined.withColumns({
        "monthly_allocated_budget": b,
        "mtd_spend": m,
        "target_linear_mtd_spend": target,
    }).withColumns({
        "monthly_budget_burn_pct": F.coalesce(r2(ratio(m, b) * 100), F.lit(0.0)),
        "budget_variance_amount": r2(m - F.col("target_linear_mtd_spend")),
        "cumulative_mtd_spend": r2(m),
    })


def alert(spend_type, mtd, target, paid_band: float = 0.15, bursty_band: float = 0.40):
    """Five-valued pacing alert; strict comparisons in doubles, first match wins."""
    bursty = spend_type == L.BURSTY
    paid = spend_type == L.PAID
    return (
        F.when(spend_type == L.ZERO_COST, F.lit(NOT_APPLICABLE))
        .when(bursty & (mtd > target * F.lit(1.0 + bursty_band)), F.lit(OVERPACING))
        .when(bursty & (mtd < target * F.lit(1.0 - bursty_band)), F.lit(UNDERPACING))
        .when(bursty, F.lit(OPTIMAL_BURSTY))
        .when(paid & (mtd > target * F.lit(1.0 + paid_band)), F.lit(OVERPACING))
        .when(paid & (mtd < target * F.lit(1.0 - paid_band)), F.lit(UNDERPACING))
        .otherwise(F.lit(OPTIMAL))
    )


def pacing_status(df: DataFrame, paid_band: float = 0.15, bursty_band: float = 0.40) -> DataFrame:
    """Spend type and alert from the unrounded MTD spend and the rounded target."""
    df = df.withColumn("channel_spend_type", L.spend_type(F.col("channel")))
    return df.withColumn(
        "pacing_status_alert",
        alert(F.col("channel_spend_type"), F.col("mtd_spend"), F.col("target_linear_mtd_spend"),
              paid_band, bursty_band),
    )


def pacing_from_daily(daily: DataFrame, budgets: DataFrame) -> DataFrame:
    """The pacing mart from daily spend rows (as produced by ``daily_spend``)."""
    df = month_to_date_spend(daily)
    df = pacing_status(budget_variance(df, budgets))
    return df.select(*PACING_COLUMNS)


def budget_pacing(perf: DataFrame, budgets: DataFrame) -> DataFrame:
    """The 12-column pacing mart, one row per (date, campaign, channel label)."""
    return pacing_from_daily(daily_spend(perf), budgets)


def missing_budgets(perf: DataFrame, budgets: DataFrame) -> DataFrame:
    """Campaign-months with spend rows but no budget row."""
    spend0 = money(F.coalesce(F.col("spend"), F.lit(0.0)))
    months = (
        perf.filter(F.col("date").isNotNull())
        .withColumn("budget_month", month_start(F.col("date")))
        .groupBy("campaign_id", "budget_month")
        .agg(F.countDistinct("date").cast("bigint").alias("campaign_days"),
             F.sum(spend0).cast("double").alias("month_spend"))
    )
    keys = budgets.select("campaign_id", "budget_month")
    return months.join(keys, ["campaign_id", "budget_month"], "left_anti")


def weekday_weights(perf: DataFrame) -> DataFrame:
    """Per exact channel label (NULL its own label) and weekday 1-7: the label's share of spend.

    The share is the weekday's spend over the label's total spend (NULL as 0); a label
    with no spend weighs every weekday 1/7. Output has labels x 7 rows.
    """
    spend0 = money(F.coalesce(F.col("spend"), F.lit(0.0)))
    per_day = perf.groupBy("channel", day_of_week(F.col("date")).alias("weekday")).agg(F.sum(spend0).alias("spend"))
    totals = per_day.groupBy("channel").agg(F.sum("spend").alias("total"))
    grid = totals.select("channel", "total", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(7).cast("bigint"))).alias("weekday"))
    dated = per_day.filter(F.col("weekday").isNotNull()).select(
        F.col("channel").alias("d_channel"), F.col("weekday").alias("d_weekday"), F.col("spend").alias("d_spend")
    )
    on = F.col("channel").eqNullSafe(F.col("d_channel")) & (F.col("weekday") == F.col("d_weekday"))
    return grid.join(dated, on, "left").select(
        "channel", "weekday",
        F.when(F.col("total") == 0, F.lit(1.0 / 7.0))
        .otherwise(F.coalesce(F.col("d_spend").cast("double"), F.lit(0.0)) / F.col("total").cast("double"))
        .alias("weight"),
    )


def weekday_pacing(perf: DataFrame, budgets: DataFrame, paid_band: float = 0.15, bursty_band: float = 0.40) -> DataFrame:
    """Pace month-to-date spend against a target weighted by the label's weekday pattern.

    S1 sums the weights of the month's days up to the row's date and S2 over the whole
    month. The day grid covers only the (label, month) pairs present, each expanded to
    its calendar days, so it is bounded by labels x the date span.
    """
    base = budget_variance(month_to_date_spend(daily_spend(perf)), budgets)
    weights = weekday_weights(perf).select(
        F.col("channel").alias("w_channel"), F.col("weekday").alias("w_weekday"), "weight"
    )
    months = base.filter(F.col("budget_month").isNotNull()).select("channel", "budget_month").distinct()
    days = months.select(
        F.col("channel").alias("c_channel"), F.col("budget_month").alias("c_month"),
        F.explode(F.sequence(F.col("budget_month"), F.last_day("budget_month"))).alias("c_date"),
    ).withColumn("c_weekday", day_of_week(F.col("c_date")))
    on = F.col("c_channel").eqNullSafe(F.col("w_channel")) & (F.col("c_weekday") == F.col("w_weekday"))
    days = days.join(weights, on, "left").withColumn("weight", F.coalesce(F.col("weight"), F.lit(0.0)))
    upto = Window.partitionBy("c_channel", "c_month").orderBy("c_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = Window.partitionBy("c_channel", "c_month")
    cal = days.select(
        "c_channel", "c_date",
        F.sum("weight").over(upto).alias("s1"),
        F.sum("weight").over(month).alias("s2"),
    )
    joined = base.join(cal, F.col("channel").eqNullSafe(F.col("c_channel")) & (F.col("date") == F.col("c_date")), "left")
    target = r2(ratio(F.col("monthly_allocated_budget") * F.col("s1"), F.col("s2")))
    target = F.when(F.col("date").isNotNull(), target)
    return joined.withColumn("weighted_target_mtd_spend", target).select(
        "date", "campaign_id", "channel", "cumulative_mtd_spend", "weighted_target_mtd_spend",
        r2(F.col("mtd_spend") - F.col("weighted_target_mtd_spend")).alias("weighted_variance_amount"),
        alert(L.spend_type(F.col("channel")), F.col("mtd_spend"), F.col("weighted_target_mtd_spend"),
              paid_band, bursty_band).alias("weighted_pacing_status"),
    )


def events_milestone_pacing(perf: DataFrame, budgets: DataFrame, milestones: DataFrame, band: float = 0.40) -> DataFrame:
    """Events spend tracked against the month's budget by planned milestones.

    Events spend lands on a few days, so a linear daily target reads as stalled on all
    others. Each milestone plans a share of the month's budget to be spent by its due
    date; actual spend up to that day is compared with it. One row per milestone, also
    of months without spend or budget (0). Only the exact Events label counts.
    """
    daily = daily_spend(perf.filter(F.col("channel").isin(*L.BURSTY_CHANNELS) & F.col("date").isNotNull()))
    daily = daily.select("campaign_id", "budget_month", "date", "daily_spend_exact")
    keys = ["campaign_id", "budget_month", "milestone", "due_date", "planned_budget_share"]
    spent = F.sum(F.when(F.col("date") <= F.col("due_date"), F.col("daily_spend_exact")))
    df = milestones.join(daily, ["campaign_id", "budget_month"], "left").groupBy(*keys).agg(spent.cast("double").alias("spent"))
    df = df.join(monthly_budgets(budgets), ["campaign_id", "budget_month"], "left")
    budget, spent = F.coalesce(F.col("monthly_allocated_budget"), F.lit(0.0)), F.coalesce(F.col("spent"), F.lit(0.0))
    target = r2(budget * F.col("planned_budget_share"))
    status = F.when(spent > target * (1 + band), OVERPACING).when(spent < target * (1 - band), UNDERPACING).otherwise("ON TRACK (Milestone)")
    return df.select(
        *keys,
        budget.alias("monthly_allocated_budget"),
        target.alias("milestone_target_spend"),
        r2(spent).alias("cumulative_event_spend"),
        r2(spent - target).alias("milestone_variance_amount"),
        status.alias("milestone_status"),
    )
