"""Linear models for daily revenue and CAC: training sets, time split, fit, evaluation, attribution.

Fitting is ordinary least squares with an intercept. The executors aggregate
the centred normal equations (means, then centred cross-products) in two
passes over the training rows; the driver then solves the small p x p system
with a pseudo-inverse, which gives the minimum-norm solution when features
are collinear. Features constant over the training rows get coefficient 0
and are left out of the system. Nothing but p x p sums reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.dates import day_of_week
from adpulse.operators.mix import adstock, channel_sums

REVENUE_FEATURES = [
    "adstock_spend_google", "adstock_spend_linkedin", "spend_organic", "spend_email", "impressions_google",
    "impressions_linkedin", "day_of_week", "month",
]
REVENUE_LABEL = "total_revenue"

CAC_FEATURES = [
    "adstock_spend_linkedin", "adstock_spend_google", "spend_email", "spend_events", "day_of_week",
    "month_of_year", "quarter",
]
CAC_LABEL = "cac"
SALES_FEATURES = ["deal_size", "win_rate", "days_to_close"]
MAX_CAC = 50000.0

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("coefficient", T.DoubleType(), True),
])


def revenue_training_set(mmm: DataFrame) -> DataFrame:
    """Daily rows with revenue: mix features, weekday (Sunday = 1) and month; date orders the split."""
    df = mmm.filter(F.col("date").isNotNull() & F.col(REVENUE_LABEL).isNotNull())
    return df.select(
        "date", "adstock_spend_google", "adstock_spend_linkedin", "spend_organic", "spend_email",
        "impressions_google", "impressions_linkedin",
        day_of_week(F.col("date")).alias("day_of_week"),
        F.month("date").cast("bigint").alias("month"),
        REVENUE_LABEL,
    )


def cac_training_set(fact: DataFrame, mmm: DataFrame, max_cac: float = MAX_CAC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Paid campaign-days with a finite CAC below ``max_cac``, joined to that day's mix features.

    Columns of the mart named in ``keep`` come along.
    """
    rows = fact.filter(F.col("is_paid_channel") & F.col("cac").isNotNull() & (F.col("cac") < max_cac)).select("date", "cac", *keep)
    feats = mmm.filter(F.col("date").isNotNull()).select(
        "date", "adstock_spend_linkedin", "adstock_spend_google", "spend_email", "spend_events"
    )
    df = rows.join(feats, "date", "inner")
    return df.select(
        "adstock_spend_linkedin", "adstock_spend_google", "spend_email", "spend_events",
        day_of_week(F.col("date")).alias("day_of_week"),
        F.month("date").cast("bigint").alias("month_of_year"),
        F.quarter("date").cast("bigint").alias("quarter"),
        F.unix_date("date").cast("bigint").alias("split_date"),
        CAC_LABEL, *keep,
    )


def sequential_split(df: DataFrame, order_col: str = "split_date", eval_fraction: float = 0.2) -> DataFrame:
    """Per distinct ``order_col`` value: its rows, the running row count and whether it trains.

    A value trains when its cumulative count is at most (1 - eval_fraction) of all rows,
    so a value never straddles the cut. The window runs on one row per distinct value
    (dates, bounded by the calendar).
    """
    counts = df.groupBy(order_col).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    running = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = counts.withColumns({
        "cumulative_rows": F.sum("row_count").over(running).cast("bigint"),
        "total_rows": F.sum("row_count").over(everything),
    })
    return out.select(
        order_col, "row_count", "cumulative_rows",
        (F.col("cumulative_rows").cast("double") <= F.lit(1.0 - eval_fraction) * F.col("total_rows").cast("double"))
        .alias("is_train"),
    )


def split_rows(df: DataFrame, order_col: str, eval_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Train and evaluation rows; every train value precedes every evaluation value."""
    split = sequential_split(df, order_col, eval_fraction)
    last_train = split.filter("is_train").agg(F.max(order_col)).first()[0]
    if last_train is None:
        return df.filter(F.lit(False)), df
    return df.filter(F.col(order_col) <= F.lit(last_train)), df.filter(F.col(order_col) > F.lit(last_train))


def complete_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


@dataclass
class LinearModel:
    """Fitted OLS: intercept, one coefficient per feature, and the training means."""

    features: list[str]
    intercept: float | None
    coefficients: dict[str, float]
    means: dict[str, float]
    n_train: int

    def coefficient_rows(self) -> list[tuple[str, float | None]]:
        return [("intercept", self.intercept)] + [(f, self.coefficients[f]) for f in self.features]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(), COEFFICIENT_SCHEMA)

    def prediction(self) -> F.Column:
        expr = F.lit(self.intercept if self.intercept is not None else float("nan"))
        for f in self.features:
            expr = expr + F.lit(self.coefficients[f]) * F.col(f).cast("double")
        return expr


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least-squares coefficients; of collinear features, those of minimum norm.

    Rank is judged on features scaled to unit length, so a feature's unit of measure
    never decides whether it counts.
    """
    scale = np.sqrt(np.diag(xtx))
    values, vectors = np.linalg.eigh(xtx / np.outer(scale, scale))
    kept = values > 1e-10 * values[-1]
    beta = vectors[:, kept] @ (vectors[:, kept].T @ (xty / scale) / values[kept]) / scale
    if not kept.all():
        free, _ = np.linalg.qr(vectors[:, ~kept] / scale[:, None])
        beta -= free @ (free.T @ beta)
    return beta


def fit_ols(train: DataFrame, features: list[str], label: str) -> LinearModel:
    """OLS with intercept via distributed centred normal equations, solved on the driver."""
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    first = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(x)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(x)],
    ).first()
    n = int(first["n"])
    means = {f: (first[f"m{i}"] if first[f"m{i}"] is not None else 0.0) for i, f in enumerate(features)}
    coefs = {f: 0.0 for f in features}
    if n == 0:
        return LinearModel(features, None, coefs, means, 0)
    active = [i for i, _ in enumerate(features) if first[f"lo{i}"] != first[f"hi{i}"]]
    my = float(first["my"])
    if active:
        dx = {i: x[i] - F.lit(float(means[features[i]])) for i in active}
        dy = y - F.lit(my)
        pairs = [(a, b) for ai, a in enumerate(active) for b in active[ai:]]
        second = train.agg(
            *[F.sum(dx[a] * dx[b]).alias(f"c{a}_{b}") for a, b in pairs],
            *[F.sum(dx[a] * dy).alias(f"r{a}") for a in active],
        ).first()
        k = len(active)
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        pos = {a: j for j, a in enumerate(active)}
        for a, b in pairs:
            v = second[f"c{a}_{b}"]
            xtx[pos[a], pos[b]] = xtx[pos[b], pos[a]] = v
        for a in active:
            xty[pos[a]] = second[f"r{a}"]
        beta = solve_normal_equations(xtx, xty)
        for a in active:
            coefs[features[a]] = float(beta[pos[a]])
    intercept = my - sum(coefs[f] * float(means[f]) for f in features)
    return LinearModel(features, float(intercept), coefs, means, n)


def model_from_rows(rows: list[tuple[str, float | None]], features: list[str], means: dict[str, float] | None = None,
                    n_train: int = 0) -> LinearModel:
    d = dict(rows)
    return LinearModel(features, d.get("intercept"), {f: float(d.get(f) or 0.0) for f in features},
                       means or {f: 0.0 for f in features}, n_train)


def evaluate_model(model: LinearModel, holdout: DataFrame, label: str) -> DataFrame:
    """Holdout R², MAE, MSE and RMSE; R² is NULL when the label does not vary."""
    pred = model.prediction()
    y = F.col(label).cast("double")
    scored = holdout.select(y.alias("y"), (y - pred).alias("e"))
    mean_y = scored.agg(F.avg("y")).first()[0]
    stats = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.sum(F.col("e") * F.col("e")).alias("ssr"),
        F.sum((F.col("y") - F.lit(mean_y if mean_y is not None else 0.0)) ** 2).alias("sst"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
    )
    return stats.select(
        F.lit(model.n_train).cast("bigint").alias("n_train"), "n_eval",
        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("ssr") / F.col("sst")).alias("r2"),
        "mae", "mse", F.sqrt("mse").alias("rmse"),
    )


def explain_model(model: LinearModel, holdout: DataFrame) -> DataFrame:
    """Mean |β_j (x_j - training mean_j)| over holdout rows, ranked (ties by feature name)."""
    parts = [
        F.avg(F.abs(F.lit(model.coefficients[f]) * (F.col(f).cast("double") - F.lit(float(model.means[f])))))
        for f in model.features
    ]
    wide = holdout.agg(*[p.alias(f"a{i}") for i, p in enumerate(parts)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f"a{i}"), F.lit(0.0)).alias("attribution"))
        for i, f in enumerate(model.features)
    ])).alias("a")).select("a.feature", "a.attribution")
    rank = Window.orderBy(F.col("attribution").desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(rank).cast("bigint"))


def plan_features(plan: DataFrame) -> DataFrame:
    """Per (plan, day): channel spend and impressions (NULL as 0), adstock per plan, calendar parts."""
    filled = plan.withColumns({
        "planned_spend": F.coalesce(F.col("planned_spend"), F.lit(0.0)),
        "planned_impressions": F.coalesce(F.col("planned_impressions"), F.lit(0)),
    })
    daily = channel_sums(filled, ["plan_id", "plan_date"], "channel", "planned_spend", "planned_impressions", None)
    daily = adstock(daily, by=["plan_id"], order_col="plan_date")
    d = F.col("plan_date")
    return daily.withColumns({
        "day_of_week": day_of_week(d),
        "month": F.month(d).cast("bigint"),
        "month_of_year": F.month(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
    })


def score_spend_plan(plan: DataFrame, revenue_model: LinearModel, cac_model: LinearModel) -> DataFrame:
    """Predicted daily revenue and CAC per spend-plan scenario and day."""
    feats = plan_features(plan)
    return feats.select(
        "plan_id", "plan_date",
        revenue_model.prediction().alias("predicted_revenue"),
        cac_model.prediction().alias("predicted_cac"),
    )


ROLLING_SCHEMA = "eval_month date, n_train long, intercept double, beta array<double>, mean_label double"


def _unique_fit(n: int, sums: np.ndarray, products: np.ndarray, varying: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients of the last column on the others, from their sums and cross-products.

    Columns that don't vary get 0. None if the rest doesn't determine a single solution.
    """
    mean = sums / n
    spread = products - n * np.outer(mean, mean)
    active = np.flatnonzero(varying)
    beta = np.zeros(len(sums) - 1)
    if len(active):
        x = spread[np.ix_(active, active)]
        scale = np.sqrt(np.maximum(np.diag(x), 0))
        if n <= len(active) or not scale.all():
            return None
        values = np.linalg.eigvalsh(x / np.outer(scale, scale))
        if values[0] <= 1e-10 * values[-1]:
            return None
        beta[active] = np.linalg.solve(x / np.outer(scale, scale), spread[active, -1] / scale) / scale
    return np.concatenate([[mean[-1] - mean[:-1] @ beta], beta])


def rolling_evaluation(rows: DataFrame, features: list[str], label: str, date: F.Column) -> DataFrame:
    """Tests a linear model on each month after the first, trained on all months before it.

    Sums and cross-products are taken once per month; added up over months they give every fit, so the rows are not read
    again for each one. They are taken around the means of the first month, which keeps them exact and independent of later
    rows. ``rows`` has no NULL features and is read three times, so pass a stored table.
    """
    names = [*features, label]
    data = rows.select(F.trunc(date, "month").alias("eval_month"), *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(names)))
    columns = [f"x{i}" for i in range(len(names))]
    means = data.groupBy("eval_month").agg(*(F.avg(c).alias(c) for c in columns)).orderBy("eval_month").first()
    spark = rows.sparkSession
    fits = []
    if means is not None:
        around = [F.col(c) - F.lit(means[c]) for c in columns]
        pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
        monthly = data.groupBy("eval_month").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.sum(c) for c in around)).alias("sums"),
            F.array(*(F.sum(around[i] * around[j]) for i, j in pairs)).alias("products"),
            F.array(*map(F.min, columns[:-1])).alias("low"),
            F.array(*map(F.max, columns[:-1])).alias("high"),
        )
        n, sums, products, low, high = 0, 0.0, np.zeros((len(names), len(names))), np.inf, -np.inf
        upper = tuple(np.array(pairs).T)
        for r in sorted(monthly.collect(), key=lambda r: r["eval_month"]):  # one row per month
            if n:
                fit = _unique_fit(n, sums, products, low < high)
                shift = np.array([means[c] for c in columns])
                if fit is not None:
                    fit[0] += shift[-1] - shift[:-1] @ fit[1:]
                fits.append((r["eval_month"], n, None if fit is None else float(fit[0]), None if fit is None else fit[1:].tolist(), r["sums"][-1] / r["n"] + means[columns[-1]]))
            more = np.zeros_like(products)
            more[upper] = more[upper[::-1]] = r["products"]
            n, sums, products = n + r["n"], sums + np.array(r["sums"]), products + more
            low, high = np.minimum(low, r["low"]), np.maximum(high, r["high"])
    joined = data.join(spark.createDataFrame(fits, ROLLING_SCHEMA), "eval_month")
    predicted = sum((F.col("beta")[i] * F.col(c) for i, c in enumerate(columns[:-1])), F.col("intercept"))
    scored = joined.select("eval_month", "n_train", (F.col(columns[-1]) - predicted).alias("e"), (F.col(columns[-1]) - F.col("mean_label")).alias("d"))
    stats = scored.groupBy("eval_month", "n_train").agg(
        F.count(F.lit(1)).alias("n_eval"), F.sum(F.col("e") ** 2).alias("ssr"), F.sum(F.col("d") ** 2).alias("sst"),
        F.min("d").alias("low"), F.max("d").alias("high"), F.avg(F.abs("e")).alias("mae"), F.avg(F.col("e") ** 2).alias("mse"),
    )
    r2 = F.when(F.col("low") != F.col("high"), 1 - F.col("ssr") / F.col("sst"))
    return stats.select("eval_month", "n_train", "n_eval", r2.alias("r2"), "mae", "mse", F.sqrt("mse").alias("rmse"))


def efficient_plans(plans: DataFrame) -> DataFrame:
    """Adds is_efficient: false if another plan predicts no less revenue at no more CAC and is better in one of them.

    ``plans`` has one row per plan. Plans are compared with the lowest CAC at each higher revenue, not pair by pair.
    """
    lowest = plans.groupBy("predicted_revenue").agg(F.min("predicted_cac").alias("lowest"))
    higher = Window.orderBy(F.col("predicted_revenue").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = lowest.withColumn("above", F.min("lowest").over(higher))
    efficient = (F.col("predicted_cac") == F.col("lowest")) & F.coalesce(F.col("above") > F.col("predicted_cac"), F.lit(True))
    return plans.join(bounds, "predicted_revenue").select(*plans.columns, F.coalesce(efficient, F.lit(True)).alias("is_efficient"))
