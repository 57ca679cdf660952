"""Campaign history dimension (type-2): label versions with validity dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def campaign_history(perf: DataFrame) -> DataFrame:
    """Versions of each campaign's (channel, source_medium), in row order by date.

    A new version starts at a campaign's first row and wherever the label pair differs
    from the previous row's (NULL equal to NULL). valid_to is the day before the next
    version starts; the last version is current. Windows run per campaign over its
    dated rows, which the calendar bounds.
    """
    df = perf.filter(F.col("date").isNotNull()).select("campaign_id", "date", "loaded_at", "channel", "source_medium")
    order = Window.partitionBy("campaign_id").orderBy(
        F.col("date").asc_nulls_first(), F.col("loaded_at").asc_nulls_first(),
        F.col("channel").asc_nulls_first(), F.col("source_medium").asc_nulls_first(),
    )
    prev_ch = F.lag("channel").over(order)
    prev_sm = F.lag("source_medium").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(F.col("channel").eqNullSafe(prev_ch) & F.col("source_medium").eqNullSafe(prev_sm))
    flagged = df.withColumn("starts", F.when(changed, 1).otherwise(0))
    versioned = flagged.withColumn(
        "version", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint")
    )
    starts = versioned.filter(F.col("starts") == 1).select("campaign_id", "version", "channel", "source_medium",
                                                             F.col("date").alias("valid_from"))
    per_campaign = Window.partitionBy("campaign_id").orderBy("version")
    nxt = F.lead("valid_from").over(per_campaign)
    return starts.select(
        "campaign_id", "version", "channel", "source_medium", "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
