"""Cleaning of the raw feeds and the campaign dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L


def classify_channels(perf: DataFrame) -> DataFrame:
    """Add ``channel_spend_type`` and ``is_paid_channel`` from the exact channel label."""
    ch = F.col("channel")
    return perf.withColumns({
        "channel_spend_type": L.spend_type(ch),
        "is_paid_channel": L.is_paid(ch),
    })


def stage_performance(perf: DataFrame) -> DataFrame:
    """Drop rows without a date, zero-fill engagement and spend, flag paid channels."""
    return perf.filter(F.col("date").isNotNull()).select(
        "date",
        "campaign_id",
        "channel",
        "source_medium",
        F.coalesce(F.col("impressions").cast("bigint"), F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce(F.col("clicks").cast("bigint"), F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("sessions").cast("bigint"), F.lit(0).cast("bigint")).alias("sessions"),
        L.is_paid(F.col("channel")).alias("is_paid_channel"),
    )


def stage_conversions(conv: DataFrame) -> DataFrame:
    """Drop rows without date or id, zero-fill revenue, flag wins and number the stage."""
    stage = F.col("conversion_type")
    return conv.filter(F.col("conversion_date").isNotNull() & F.col("conversion_id").isNotNull()).select(
        F.col("conversion_id").cast("bigint"),
        "conversion_date",
        "campaign_id",
        "user_id",
        "conversion_type",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(stage == L.CLOSED_WON, F.lit(False)).alias("is_closed_won"),
        L.stage_order(stage).alias("funnel_stage_order"),
    )


def stage_crm_events(crm: DataFrame, segments=L.STATUS_SEGMENTS, free_statuses=L.FREE_STATUSES) -> DataFrame:
    """Drop rows without user or date, zero-fill MRR, flag paying customers, map segments."""
    status = F.col("customer_status")
    return crm.filter(F.col("user_id").isNotNull() & F.col("status_change_date").isNotNull()).select(
        "user_id",
        "status_change_date",
        "customer_status",
        F.coalesce(F.col("monthly_recurring_revenue").cast("double"), F.lit(0.0)).alias("monthly_recurring_revenue"),
        L.is_paying(status, free_statuses).alias("is_paying_customer"),
        L.customer_segment(status, segments).alias("customer_segment"),
    )


def campaign_dimension(perf: DataFrame) -> DataFrame:
    """One row per campaign: greatest channel, source and spend type, taken independently.

    Strings compare in binary (UTF-8 byte) order, so 'Zero-Cost' > 'Paid' > 'Bursty'.
    The maxima are partial aggregates, so a campaign holding most rows costs one
    row per map task in the shuffle.
    """
    return perf.groupBy("campaign_id").agg(
        F.max("channel").alias("channel"),
        F.max("source_medium").alias("source_medium"),
        F.max(L.spend_type(F.col("channel"))).alias("channel_spend_type"),
    )
