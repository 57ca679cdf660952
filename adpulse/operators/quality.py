"""Data-quality profiles of the raw feeds: missing values, lateness, label spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.dates import month_start, utc_date
from adpulse.functions.numeric import r2, ratio


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share for every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
                for i, c in enumerate(cols)
            ])).alias("c"),
        )
        parts.append(stacked.select("table_name", "c.column_name", "row_count", "c.null_count"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_pct", r2(ratio("null_count", "row_count") * 100))


def late_arrivals(feeds: dict[str, tuple[DataFrame, str]], late_after: int = 7) -> DataFrame:
    """Rows, late rows, largest lag and late share per feed and business month.

    ``feeds`` maps a table name to (frame, business date column). The lag is the UTC
    calendar date of ``loaded_at`` minus the business date.
    """
    parts = []
    for name, (df, date_col) in feeds.items():
        d = F.col(date_col)
        parts.append(df.filter(d.isNotNull()).select(
            F.lit(name).alias("table_name"),
            month_start(d).alias("month"),
            F.datediff(utc_date(F.col("loaded_at")), d).cast("bigint").alias("lag_days"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    out = rows.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag_days") > late_after).cast("bigint").alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )
    return out.withColumn("late_pct", r2(ratio("late_rows", "rows") * 100))


def label_audit(columns: dict[str, tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Every distinct label value with its count, exact-known flag and normalised form.

    ``columns`` maps 'table.column' to (frame, column, known values).
    """
    parts = []
    for qualified, (df, col, known) in columns.items():
        counted = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        norm = L.normalize_label(F.col("value"))
        known_norm = sorted({k.strip().lower() for k in known})
        parts.append(counted.select(
            F.lit(qualified).alias("column_name"), "value", "rows",
            F.coalesce(F.col("value").isin(*known), F.lit(False)).alias("is_known"),
            norm.alias("normalized"),
            F.coalesce(norm.isin(*known_norm), F.lit(False)).alias("matches_known"),
        ))
    return reduce(DataFrame.unionByName, parts)
