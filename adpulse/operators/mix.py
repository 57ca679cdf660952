"""Marketing-mix features: daily channel pivot, adstock carry-over, Hill saturation.

The pivot reduces the performance mart to one row per date with one
aggregate (conditional sums, partial aggregation map-side). Adstock needs the
dates in one global order; it runs after the reduction, so its single ordered
partition holds one row per calendar day, bounded by the date span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.numeric import money, r2

# Adstock decay per channel: weight of yesterday's spend; the day before weighs decay^2.
ADSTOCK_DECAY = {"linkedin": 0.70, "google": 0.60}

PIVOT_COLUMNS = (
    ["date"]
    + [f"spend_{s}" for s, _ in L.MIX_CHANNELS]
    + [f"impressions_{s}" for s, _ in L.MIX_CHANNELS]
    + ["total_revenue"]
)


def channel_sums(df: DataFrame, keys: list[Column | str], channel: str, spend: str, impressions: str,
                 revenue: str | None) -> DataFrame:
    """Conditional sums of spend and impressions per mix channel, grouped by ``keys``.

    Rows of other channels add 0, NULL values are skipped, so a cell is NULL only
    when every row of the group is of that channel with a NULL value.
    """
    ch = F.col(channel)
    aggs = []
    for suffix, label in L.MIX_CHANNELS:
        hit = L.mix_channel_match(ch, suffix, label)
        aggs.append(F.sum(money(F.when(hit, F.col(spend)).otherwise(F.lit(0.0)))).cast("double").alias(f"spend_{suffix}"))
    for suffix, label in L.MIX_CHANNELS:
        hit = L.mix_channel_match(ch, suffix, label)
        aggs.append(F.sum(F.when(hit, F.col(impressions)).otherwise(F.lit(0))).cast("bigint").alias(f"impressions_{suffix}"))
    if revenue is not None:
        aggs.append(F.sum(money(revenue)).cast("double").alias("total_revenue"))
    return df.groupBy(*keys).agg(*aggs)


def channel_pivot(fact: DataFrame) -> DataFrame:
    """One row per date of the performance mart with per-channel spend and impressions."""
    return channel_sums(fact, ["date"], "channel", "spend", "impressions", "attributed_revenue").select(*PIVOT_COLUMNS)


def adstock_expr(x: str, decay: float, lags: int, order: Window, nulls_as_zero: bool = False) -> Column:
    """r2(sum over k = 0..lags of decay^k * x[t-k]); lags count rows, 0.0 before the first row."""
    src = F.coalesce(F.col(x), F.lit(0.0)) if nulls_as_zero else F.col(x)
    total = src
    for k in range(1, lags + 1):
        weight = float(f"{decay**k:.12g}")
        total = total + F.lit(weight) * F.lag(src, k, 0.0).over(order)
    return r2(total)


def adstock(df: DataFrame, decay: dict[str, float] | None = None, lags: int = 2, by: list[str] | None = None,
            order_col: str = "date") -> DataFrame:
    """Geometric carry-over of LinkedIn and Google spend over the previous ``lags`` rows.

    Not recursive and not normalised. A NULL among the terms gives NULL. ``by`` runs
    one independent series per key (for example per spend plan).
    """
    decay = decay or ADSTOCK_DECAY
    w = Window.partitionBy(*(by or [])).orderBy(F.col(order_col).asc_nulls_first())
    return df.withColumns({
        f"adstock_spend_{ch}": adstock_expr(f"spend_{ch}", lam, lags, w) for ch, lam in decay.items()
    })


def mmm_features(fact: DataFrame) -> DataFrame:
    """The 14-column mix feature mart: the channel pivot plus LinkedIn and Google adstock."""
    return adstock(channel_pivot(fact))


def long_adstock(pivot: DataFrame, lags: int = 56, decay: dict[str, float] | None = None) -> DataFrame:
    """Adstock over ``lags`` previous rows (28-56 typical), NULL spend counted as 0.

    Rows are numbered in date order (one row per date, bounded by the calendar); each
    row then sends ``decay^k * x`` to the row ``k`` places later, and the contributions
    are summed per receiving row. That is an ordinary distributed aggregate instead of
    ``lags`` window lags.
    """
    decay = decay or ADSTOCK_DECAY
    names = list(decay)
    order = Window.orderBy(F.col("date").asc_nulls_first())
    indexed = pivot.select(
        "date", F.row_number().over(order).alias("idx"),
        *[F.coalesce(F.col(f"spend_{ch}"), F.lit(0.0)).alias(f"x_{ch}") for ch in names],
    )
    steps = F.array(*[
        F.struct(F.lit(k).alias("k"), *[F.lit(float(f"{decay[ch]**k:.12g}")).alias(f"w_{ch}") for ch in names])
        for k in range(lags + 1)
    ])
    sent = indexed.select(F.explode(steps).alias("s"), "idx", *[f"x_{ch}" for ch in names]).select(
        (F.col("idx") + F.col("s.k")).alias("target"),
        *[(F.col(f"s.w_{ch}") * F.col(f"x_{ch}")).alias(f"c_{ch}") for ch in names],
    )
    received = sent.groupBy("target").agg(*[F.sum(f"c_{ch}").alias(f"a_{ch}") for ch in names])
    joined = indexed.join(received, indexed["idx"] == received["target"], "inner")
    return joined.select("date", *[r2(F.col(f"a_{ch}")).alias(f"adstock_long_{ch}") for ch in names])


# Default Hill curve parameters (shape alpha, half-saturation K) per channel.
HILL_PARAMETERS = {"linkedin": (2.0, 1500.0), "google": (2.0, 1000.0)}


def hill(a: Column, alpha: float, k: float) -> Column:
    """a^alpha / (a^alpha + K^alpha), written as 1 / (1 + (K/a)^alpha) to avoid overflow; 0 for a <= 0."""
    if alpha <= 0 or k <= 0:
        raise ValueError("alpha and K must be positive")
    return F.when(a.isNull(), F.lit(None).cast("double")).when(a <= 0, F.lit(0.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(k) / a, F.lit(alpha)))
    )


def hill_saturation(mmm: DataFrame, parameters: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    params = parameters or HILL_PARAMETERS
    return mmm.select(
        "date",
        *[hill(F.col(f"adstock_spend_{ch}"), a, k).alias(f"saturated_{ch}") for ch, (a, k) in params.items()],
    )
