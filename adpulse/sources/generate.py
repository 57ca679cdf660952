"""Seeded table generators for the five house campaigns, at any size.

Every random value is a keyed hash draw (``functions.draws.uniform``), so the
tables are identical however Spark partitions the work. Rows come from
``spark.range`` and per-row array explosion; no driver-side loop builds rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.draws import uniform
from adpulse.functions.numeric import r2


def _campaigns() -> F.Column:
    return F.array(*[
        F.struct(F.lit(cid).cast("bigint").alias("campaign_id"), F.lit(ch).alias("channel"), F.lit(sm).alias("source_medium"))
        for cid, ch, sm in L.HOUSE_CAMPAIGNS
    ])


def _days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def generate_performance(spark: SparkSession, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2026, 5, 20),
                         seed: int = 42) -> DataFrame:
    """Day x house campaign rows of impressions, clicks, sessions and spend."""
    rows = _days(spark, start, end).select("date", F.explode(_campaigns()).alias("c")).select("date", "c.*")
    d, cid = F.col("date"), F.col("campaign_id")

    def u(name: str):
        return uniform(seed, name, d, cid)

    paid_reach = cid.isin(101, 102)
    spend = (
        F.when(cid == 101, r2(F.lit(200.0) + F.lit(2000.0) * u("spend")))
        .when(cid == 102, r2(F.lit(100.0) + F.lit(1500.0) * u("spend")))
        .when(cid == 105, F.when(u("burst") < 0.08, r2(F.lit(500.0) + F.lit(5000.0) * u("spend"))).otherwise(F.lit(0.0)))
    )
    return rows.select(
        "date", "campaign_id", "channel", "source_medium",
        F.when(paid_reach, F.floor(F.lit(500.0) + F.lit(30000.0) * u("impressions"))).cast("bigint").alias("impressions"),
        F.when(u("clicks_null") >= 0.03, F.floor(F.lit(10.0) + F.lit(800.0) * u("clicks"))).cast("bigint").alias("clicks"),
        spend.cast("double").alias("spend"),
        F.when(u("sessions_null") >= 0.02, F.floor(F.lit(5.0) + F.lit(600.0) * u("sessions"))).cast("bigint").alias("sessions"),
    )


def generate_conversions(spark: SparkSession, n: int = 10000, days: int = 420, users: int = 900000,
                         start: dt.date = dt.date(2025, 1, 1), seed: int = 42) -> DataFrame:
    """Conversion events 1..n with a stage and, for wins, revenue."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("conversion_id"))
    key = F.col("conversion_id")

    def u(name: str):
        return uniform(seed, name, key)

    t = u("type")
    stage = (
        F.when(t < 0.35, F.lit("MQL")).when(t < 0.65, F.lit("Demo Request"))
        .when(t < 0.90, F.lit("Trial Sign-up")).otherwise(F.lit(L.CLOSED_WON))
    )
    df = ids.select(
        "conversion_id",
        F.date_add(F.lit(start), F.floor(F.lit(float(days)) * u("date")).cast("int")).alias("conversion_date"),
        (F.lit(101) + F.floor(F.lit(5.0) * u("campaign"))).cast("bigint").alias("campaign_id"),
        F.concat(F.lit("USR-"), (F.lit(100000) + F.floor(F.lit(float(users)) * u("user"))).cast("bigint").cast("string")).alias("user_id"),
        stage.alias("conversion_type"),
        u("revenue").alias("_rev"),
    )
    return df.withColumn(
        "revenue", F.when(F.col("conversion_type") == L.CLOSED_WON, r2(F.lit(500.0) + F.lit(25000.0) * F.col("_rev")))
    ).drop("_rev")


def generate_crm_events(spark: SparkSession, n: int = 4500, days: int = 505, users: int = 900000,
                        start: dt.date = dt.date(2025, 1, 1), seed: int = 42) -> DataFrame:
    """CRM status changes 1..n (the row number is not returned)."""
    rows = spark.range(1, n + 1).select(F.col("id").alias("r"))
    key = F.col("r")

    def u(name: str):
        return uniform(seed, name, key)

    s = u("status")
    status = (
        F.when(s < 0.15, F.lit("Churned")).when(s < 0.30, F.lit("Expanded"))
        .when(s < 0.50, F.lit("At Risk")).otherwise(F.lit("Active"))
    )
    return rows.select(
        F.concat(F.lit("USR-"), (F.lit(100000) + F.floor(F.lit(float(users)) * u("user"))).cast("bigint").cast("string")).alias("user_id"),
        F.date_add(F.lit(start), F.floor(F.lit(float(days)) * u("date")).cast("int")).alias("status_change_date"),
        status.alias("customer_status"),
        F.when(s >= 0.15, F.floor(F.lit(500.0) + F.lit(4500.0) * u("mrr"))).cast("bigint").alias("monthly_recurring_revenue"),
    )


# Quarter multipliers and LinkedIn / Google budget spans by quarter.
QUARTER_MULTIPLIER = {1: 0.8, 2: 1.0, 3: 1.3, 4: 1.1}
LINKEDIN_SPAN = {1: 20000.0, 2: 25000.0, 3: 30000.0, 4: 25000.0}
GOOGLE_SPAN = {1: 15000.0, 2: 20000.0, 3: 25000.0, 4: 20000.0}
EVENT_MONTHS = [3, 6, 9, 11]


def _by_quarter(q: F.Column, values: dict[int, float]) -> F.Column:
    expr = None
    for k, v in values.items():
        expr = F.when(q == k, F.lit(v)) if expr is None else expr.when(q == k, F.lit(v))
    return expr


def generate_budgets(spark: SparkSession, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2026, 5, 1),
                     seed: int = 42) -> DataFrame:
    """Month x house campaign budgets scaled by a quarterly multiplier."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("budget_month")
    )
    rows = months.select("budget_month", F.explode(_campaigns()).alias("c")).select("budget_month", "c.campaign_id", "c.channel")
    m, cid = F.col("budget_month"), F.col("campaign_id")
    u = uniform(seed, "budget", m, cid)
    q = F.quarter(m)
    mult = _by_quarter(q, QUARTER_MULTIPLIER)
    budget = (
        F.when(cid == 101, r2((F.lit(15000.0) + _by_quarter(q, LINKEDIN_SPAN) * u) * mult))
        .when(cid == 102, r2((F.lit(10000.0) + _by_quarter(q, GOOGLE_SPAN) * u) * mult))
        .when(cid == 105, F.when(F.month(m).isin(*EVENT_MONTHS), r2(F.lit(5000.0) + F.lit(15000.0) * u)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    return rows.select("budget_month", "campaign_id", "channel", budget.cast("double").alias("monthly_allocated_budget"))
