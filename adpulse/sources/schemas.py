"""Declared schemas of the raw feeds. Every column is nullable."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MARKETING_PERF_RAW = _schema(
    ("date", T.DateType()),
    ("campaign_id", T.LongType()),
    ("channel", T.StringType()),
    ("source_medium", T.StringType()),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("spend", T.DoubleType()),
    ("sessions", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

CONVERSION_RAW = _schema(
    ("conversion_id", T.LongType()),
    ("conversion_date", T.DateType()),
    ("campaign_id", T.LongType()),
    ("user_id", T.StringType()),
    ("conversion_type", T.StringType()),
    ("revenue", T.DoubleType()),
    ("loaded_at", T.TimestampType()),
)

CRM_EVENTS_RAW = _schema(
    ("user_id", T.StringType()),
    ("status_change_date", T.DateType()),
    ("customer_status", T.StringType()),
    ("monthly_recurring_revenue", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

CAMPAIGN_BUDGETS_DIM = _schema(
    ("budget_month", T.DateType()),
    ("campaign_id", T.LongType()),
    ("channel", T.StringType()),
    ("monthly_allocated_budget", T.DoubleType()),
)

SPEND_PLAN = _schema(
    ("plan_id", T.LongType()),
    ("plan_date", T.DateType()),
    ("channel", T.StringType()),
    ("planned_spend", T.DoubleType()),
    ("planned_impressions", T.LongType()),
)

USER_ACCOUNTS = _schema(
    ("user_id", T.StringType()),
    ("account_id", T.LongType()),
)

EVENT_MILESTONES = _schema(
    ("campaign_id", T.LongType()),
    ("budget_month", T.DateType()),
    ("milestone", T.StringType()),
    ("due_date", T.DateType()),
    ("planned_budget_share", T.DoubleType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "marketing_perf_raw": MARKETING_PERF_RAW,
    "conversion_raw": CONVERSION_RAW,
    "crm_events_raw": CRM_EVENTS_RAW,
    "campaign_budgets_dim": CAMPAIGN_BUDGETS_DIM,
    "spend_plan": SPEND_PLAN,
    "user_accounts": USER_ACCOUNTS,
    "event_milestones": EVENT_MILESTONES,
}


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
