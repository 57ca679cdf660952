"""One profile per person, whatever the spellings of their user id in the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.labels import resolved_user_id
from adpulse.operators.cohorts import user_summary
from adpulse.operators.customers import latest_customer_status


def user_id_map(conv: DataFrame, crm: DataFrame) -> DataFrame:
    """Each exported user_id of the two feeds, once, with the person_id that it resolves to."""
    exported = conv.select("user_id").union(crm.select("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    return exported.withColumn("person_id", resolved_user_id(F.col("user_id")))


def customer_profiles(ids: DataFrame, current: DataFrame, crm: DataFrame, accounts: DataFrame) -> DataFrame:
    """Acquisition, wins, CRM state and company account of every person in `ids` (from user_id_map).

    `current` holds each conversion once. Every feed is reduced to one row per person before the feeds are joined.
    """

    def by_person(df: DataFrame) -> DataFrame:
        return df.withColumn("user_id", resolved_user_id(F.col("user_id")))

    people = ids.groupBy(F.col("person_id").alias("user_id")).agg(F.count(F.lit(1)).cast("bigint").alias("spellings"))
    account = by_person(accounts).groupBy("user_id").agg(F.min("account_id").alias("account_id"))
    joined = people.join(account, "user_id", "left").join(user_summary(by_person(current)), "user_id", "left")
    joined = joined.join(latest_customer_status(by_person(crm)), "user_id", "left")
    return joined.select(
        "user_id", "spellings", "account_id", "acquisition_date", "acquisition_campaign_id",
        F.coalesce("closed_won_count", F.lit(0)).cast("bigint").alias("closed_won_count"),
        F.coalesce(F.col("won_revenue_exact").cast("double"), F.lit(0.0)).alias("won_revenue"),
        "customer_status", "monthly_recurring_revenue",
    )
