"""Landing jobs: read a feed with its declared schema, quarantine invalid rows, drop exact repeats.

Rows that break no rule are valid; the broken rules of the others are collected
into an array column. The landed table and the quarantine are each written as a new
version of a table-store table, so a rerun or a resumed run replaces them
whole and never duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.sources.raw import read_checked
from adpulse.sources.store import TableStore


@dataclass
class Landing:
    landed: DataFrame
    quarantine: DataFrame


def _non_negative(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) < 0)




def rules(name: str) -> list[tuple[str, Column]]:
    if name == "marketing_perf_raw":
        return [
            ("date_missing", F.col("date").isNull()),
            ("campaign_missing", F.col("campaign_id").isNull()),
            ("channel_missing", F.col("channel").isNull()),
            ("impressions_negative", _non_negative("impressions")),
            ("clicks_negative", _non_negative("clicks")),
            ("sessions_negative", _non_negative("sessions")),
            ("spend_negative", _non_negative("spend")),
        ]
    if name == "conversion_raw":
        return [
            ("id_missing", F.col("conversion_id").isNull()),
            ("date_missing", F.col("conversion_date").isNull()),
            ("revenue_negative", _non_negative("revenue")),
        ]
    if name == "crm_events_raw":
        return [
            ("user_missing", F.col("user_id").isNull()),
            ("date_missing", F.col("status_change_date").isNull()),
            ("mrr_negative", _non_negative("monthly_recurring_revenue")),
        ]
    if name == "campaign_budgets_dim":
        return [
            ("month_not_first_day", F.col("budget_month").isNull() | (F.dayofmonth("budget_month") != 1)),
            ("budget_negative", F.col("monthly_allocated_budget").isNull() | (F.col("monthly_allocated_budget") < 0)),
        ]
    raise KeyError(name)


def check_rules(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules a row breaks (empty when valid)."""
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in checks])
    return df.withColumn("broken_rules", F.filter(broken, lambda r: r.isNotNull()))


def land(df: DataFrame, checks: list[tuple[str, Column]]) -> Landing:
    invalid = reduce(Column.__or__, [F.coalesce(cond, F.lit(False)) for _, cond in checks])
    return Landing(df.filter(~invalid).distinct(), check_rules(df.filter(invalid), checks))


def land_budgets(df: DataFrame) -> Landing:
    """Budgets: valid distinct rows, except keys with two different valid rows, which go to quarantine."""
    checks = rules("campaign_budgets_dim")
    base = land(df, checks)
    per_key = Window.partitionBy("budget_month", "campaign_id")
    counted = base.landed.withColumn("versions", F.count(F.lit(1)).over(per_key))
    conflicts = counted.filter(F.col("versions") > 1).drop("versions").withColumn(
        "broken_rules", F.array(F.lit("conflicting_budget"))
    )
    return Landing(counted.filter(F.col("versions") == 1).drop("versions"), base.quarantine.unionByName(conflicts))


def ingest(spark: SparkSession, source_dir: str, name: str, store: TableStore, target: str | None = None) -> DataFrame:
    """Land feed ``name`` into ``target`` (default ``landed_<name>``) and ``quarantine_<name>``."""
    df = read_checked(spark, source_dir, name)
    result = land_budgets(df) if name == "campaign_budgets_dim" else land(df, rules(name))
    target = target or f"landed_{name}"
    store.write(result.quarantine, f"quarantine_{name}")
    return store.read(target, store.write(result.landed, target))
