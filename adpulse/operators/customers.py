"""CRM customer state: latest status per customer, month-end snapshots, health by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.dates import month_start
from adpulse.functions.numeric import r2, ratio


def identified_changes(crm: DataFrame) -> DataFrame:
    return crm.filter(F.col("user_id").isNotNull() & F.col("status_change_date").isNotNull())


def latest_key():
    """Order of status changes: date, then loaded_at, status (binary), MRR (NULL lowest)."""
    return F.struct(
        F.col("status_change_date").alias("d"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("customer_status").alias("status"),
        F.col("monthly_recurring_revenue").alias("mrr"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each customer's latest change, with the sum of status_events; parts of the changes can be reduced first.

    ``max(struct)`` is a partial aggregate, so a customer with many changes costs one
    row per map task in the shuffle.
    """
    agg = changes.groupBy("user_id").agg(F.max(latest_key()).alias("last"), F.sum("status_events").alias("status_events"))
    return agg.select(
        "user_id",
        F.col("last.d").alias("status_change_date"),
        F.col("last.status").alias("customer_status"),
        F.col("last.mrr").alias("monthly_recurring_revenue"),
        F.col("last.loaded_at").alias("loaded_at"),
        "status_events",
    )


def current_status(latest: DataFrame) -> DataFrame:
    """What is told of each customer from their latest change."""
    status = F.col("customer_status")
    return latest.select(
        "user_id",
        "status_change_date",
        "customer_status",
        "monthly_recurring_revenue",
        L.customer_segment(status).alias("customer_segment"),
        L.is_paying(status).alias("is_paying_customer"),
        "status_events",
    )


def latest_customer_status(crm: DataFrame) -> DataFrame:
    """One row per customer: their latest status change, its MRR and segment, and change count."""
    return current_status(latest_changes(identified_changes(crm).withColumn("status_events", F.lit(1).cast("bigint"))))


def mrr_by_status_month(crm: DataFrame) -> DataFrame:
    """Month-end customers and MRR by the status each customer holds at the month's end.

    Each customer's last change of each month is found with a partial aggregate; a
    customer holds that state from that month until the month before their next
    change. Instead of pairing customers with months, every state adds +1 (and its
    MRR) at its first month and -1 at the month it ends; a running sum over months
    per status then gives the snapshot. The month grid per status is expanded only
    between the months where the totals change, bounded by the calendar span.
    """
    changes = identified_changes(crm).withColumn("month", month_start(F.col("status_change_date")))
    last_month = changes.agg(F.max("month")).first()[0]
    if last_month is None:
        return changes.select(
            "month", "customer_status", F.lit(0).cast("bigint").alias("customers"),
            F.lit(0).cast("bigint").alias("total_mrr"),
        ).filter(F.lit(False))
    monthly = changes.groupBy("user_id", "month").agg(F.max(latest_key()).alias("last"))
    per_user = Window.partitionBy("user_id").orderBy("month")
    states = monthly.select(
        "month",
        F.lead("month").over(per_user).alias("ends"),
        F.col("last.status").alias("customer_status"),
        F.coalesce(F.col("last.mrr"), F.lit(0)).cast("bigint").alias("mrr"),
    )
    starts = states.select("customer_status", "month", F.lit(1).alias("dn"), F.col("mrr").alias("dm"))
    stops = states.filter(F.col("ends").isNotNull()).select(
        "customer_status", F.col("ends").alias("month"), F.lit(-1).alias("dn"), (-F.col("mrr")).alias("dm")
    )
    deltas = starts.unionByName(stops).groupBy("customer_status", "month").agg(
        F.sum("dn").alias("dn"), F.sum("dm").alias("dm")
    )
    per_status = Window.partitionBy("customer_status").orderBy("month")
    running = deltas.select(
        "customer_status", "month",
        F.sum("dn").over(per_status.rowsBetween(Window.unboundedPreceding, 0)).alias("customers"),
        F.sum("dm").over(per_status.rowsBetween(Window.unboundedPreceding, 0)).alias("total_mrr"),
        F.lead("month").over(per_status).alias("next_month"),
    )
    until = F.coalesce(F.add_months(F.col("next_month"), -1), F.lit(last_month))
    filled = running.select(
        F.explode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "customer_status", "customers", "total_mrr",
    )
    return filled.filter(F.col("customers") > 0).select(
        "month", "customer_status", F.col("customers").cast("bigint"), F.col("total_mrr").cast("bigint")
    )


def mrr_movements(crm: DataFrame) -> DataFrame:
    """Each month's change in recurring revenue by cause, and net revenue retention.

    Only a user's months with changes are compared, each with the one before, so a window holds at most one row per
    calendar month. Totals then run over the months, which the calendar bounds as well.
    """
    changes = identified_changes(crm).withColumn("month", month_start(F.col("status_change_date")))
    last = changes.groupBy("user_id", "month").agg(F.max(latest_key()).alias("last"))
    closing = last.select("user_id", "month", F.greatest(F.coalesce("last.mrr", F.lit(0)), F.lit(0)).cast("bigint").alias("mrr"))
    per_user = Window.partitionBy("user_id").orderBy("month")
    before = F.lag("mrr", 1, 0).over(per_user)
    peak = F.coalesce(F.max("mrr").over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moves = closing.select("month", "mrr", before.alias("before"), peak.alias("peak"))
    moves = moves.withColumn("change", F.col("mrr") - F.col("before"))
    started, paid = (F.col("before") == 0) & (F.col("mrr") > 0), F.col("before") > 0
    causes = {
        "new_mrr": started & (F.col("peak") == 0),
        "reactivated_mrr": started & (F.col("peak") > 0),
        "expansion_mrr": paid & (F.col("change") > 0),
        "contraction_mrr": paid & (F.col("change") < 0) & (F.col("mrr") > 0),
        "churned_mrr": paid & (F.col("mrr") == 0),
    }
    monthly = moves.groupBy("month").agg(*(F.sum(F.when(c, F.col("change")).otherwise(0)).alias(n) for n, c in causes.items()))
    months = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, "month", "left").fillna(0, list(causes))
    net = sum((F.col(c) for c in causes), F.lit(0))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.withColumn("closing_mrr", F.sum(net).over(running)).withColumn("opening_mrr", F.col("closing_mrr") - net)
    kept = F.col("opening_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("churned_mrr")
    amounts = ["opening_mrr", *causes, "closing_mrr"]
    return out.select("month", *(F.col(c).cast("bigint").alias(c) for c in amounts), r2(ratio(kept, "opening_mrr") * 100).alias("net_retention_pct"))


def customer_health_by_channel(latest: DataFrame, acq: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Churn share and current MRR of CRM customers per acquiring channel (exact user match).

    Customers are counted per campaign before the channel is looked up, so a large campaign joins as one row.
    """
    users = latest.join(acq.select("user_id", "acquisition_campaign_id"), "user_id", "inner")
    counts = users.groupBy("acquisition_campaign_id").agg(
        F.count(F.lit(1)).alias("crm_customers"),
        F.count_if(F.col("customer_status") == L.CHURNED).alias("churned"),
        F.sum(F.coalesce(F.col("monthly_recurring_revenue"), F.lit(0))).alias("current_mrr"),
    )
    dim = campaigns.select(F.col("campaign_id").alias("acquisition_campaign_id"), F.col("channel").alias("acquisition_channel"))
    out = counts.join(dim, "acquisition_campaign_id", "left").groupBy("acquisition_channel").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("crm_customers", "churned", "current_mrr"))
    )
    return out.select(
        "acquisition_channel", "crm_customers", "churned",
        r2(ratio("churned", "crm_customers") * 100).alias("churn_pct"), "current_mrr",
    )
