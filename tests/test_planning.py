"""Models by month equal separate fits, later rows leak into nothing, and plans are compared fairly."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from adpulse.operators import models as M
from adpulse.plans import forecast as FC
from adpulse.plans import modeling as MO
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore
from tests.compare import close


def test_each_month_equals_a_separate_fit(spark):
    rng = np.random.default_rng(4)
    day = dt.date(2025, 1, 20)
    rows = []
    for t in range(150):
        a, b = rng.normal(1e5, 300), rng.normal(3, 1)
        d = day + dt.timedelta(t)
        rows.append((d, float(a), float(b), float(d.month > 3), 5.0, float(0.2 * a - 40 * b + rng.normal(0, 50))))
    df = spark.createDataFrame(rows, "date date, a double, b double, c double, z double, y double")
    features = ["a", "b", "c", "z"]
    got = {r.eval_month: r for r in M.rolling_evaluation(df, features, "y", F.col("date")).collect()}
    assert sorted(got) == [dt.date(2025, m, 1) for m in range(2, 7)]
    for month, r in got.items():
        before, now = df.filter(F.col("date") < month), df.filter(F.trunc("date", "month") == F.lit(month))
        want = M.evaluate_model(M.fit_ols(before, features, "y"), now, "y").first()
        assert all(close(r[c], want[c], rel=1e-7) for c in ("n_train", "n_eval", "r2", "mae", "mse", "rmse")), month
    earlier = M.rolling_evaluation(df.filter("date < '2025-05-01'"), features, "y", F.col("date")).collect()
    assert len(earlier) == 3 and all(close(x, y, rel=1e-12) for r in earlier for x, y in zip(r, got[r.eval_month]))


def test_undetermined_fits_have_no_figures(spark):
    rows = [(dt.date(2025, m, d), float(d), 2.0 * d + (m > 2), float(d)) for m in (1, 2, 3, 4) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "date date, a double, b double, y double")
    got = {r.eval_month.month: r for r in M.rolling_evaluation(df, ["a", "b"], "y", F.col("date")).collect()}
    assert [got[m].r2 is None and got[m].rmse is None for m in (2, 3, 4)] == [True, True, False]
    assert (got[2].n_train, got[2].n_eval) == (4, 4)
    assert M.rolling_evaluation(df.limit(0), ["a", "b"], "y", F.col("date")).collect() == []


def test_later_conversions_leak_into_no_sales_feature(spark, sf0001):
    raw = RawTables(spark, sf0001)
    dims = spark.createDataFrame([(101, "LinkedIn Ads"), (102, "Google Ads ")], "campaign_id long, channel string")
    start = dt.date(2025, 10, 1)
    rows = spark.createDataFrame([((start - dt.date(1970, 1, 1)).days + i, 101 + i % 2) for i in range(10)], "split_date long, campaign_id long")
    cut = start + dt.timedelta(7)  # the last of the earliest 80%
    changed = raw.conv.withColumn("revenue", F.when(F.col("conversion_date") > cut, 1e6).otherwise(F.col("revenue")))
    late = changed.filter(F.col("conversion_date") > cut)
    tables = [sorted(map(tuple, MO.with_sales_profile(rows, c, dims).collect())) for c in (raw.conv, changed.unionByName(late))]
    assert tables[0] == tables[1] and all(None not in r for r in tables[0])
    earlier = raw.conv.filter(F.col("conversion_date") < cut - dt.timedelta(60))
    assert sorted(map(tuple, MO.with_sales_profile(rows, earlier, dims).collect())) != tables[0]


def test_revenue_rows_with_nulls_go_before_the_split(spark):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(i), None if i < 5 else float(i), float(i)) for i in range(15)]
    df = spark.createDataFrame(rows, f"date date, {M.REVENUE_FEATURES[0]} double, total_revenue double")
    df = df.withColumns({f: F.lit(1.0) for f in M.REVENUE_FEATURES[1:]})
    fitted = MO.fit(MO.REVENUE, df)
    assert (fitted.model.n_train, fitted.holdout.count()) == (8, 2)
    cac = df.select(F.unix_date("date").alias("split_date"), F.col("total_revenue").alias("cac"), *(F.col(M.REVENUE_FEATURES[0]).alias(f) for f in M.CAC_FEATURES))
    fitted = MO.fit(MO.CAC, cac)
    assert (fitted.model.n_train, fitted.holdout.count()) == (7, 3)


def test_efficient_plans_equal_pairwise_comparison(spark):
    rng = random.Random(8)
    rows = [(i, float(rng.randrange(6)), float(rng.randrange(6))) for i in range(40)]
    better = lambda p, q: q[1] >= p[1] and q[2] <= p[2] and q[1:] != p[1:]
    got = {r.plan_id: r.is_efficient for r in M.efficient_plans(spark.createDataFrame(rows, "plan_id long, predicted_revenue double, predicted_cac double")).collect()}
    assert got == {p[0]: not any(better(p, q) for q in rows) for p in rows}


def test_a_failed_forecast_keeps_the_previous_one(spark, sf0001, tmp_path, monkeypatch):
    store, raw = TableStore(spark, str(tmp_path)), RawTables(spark, sf0001)
    totals = FC.run_forecast(spark, raw, store).collect()
    before = FC.published_forecast(store)
    assert any(r.is_efficient for r in totals) and len(before) == 5
    monkeypatch.setattr(FC, "plan_totals", lambda *_: 1 / 0)
    try:
        FC.run_forecast(spark, raw, store)
    except ZeroDivisionError:
        pass
    assert FC.published_forecast(store) == before
    daily = store.read("plan_forecast", before["plan_forecast"]).groupBy("plan_id").agg(F.sum("predicted_revenue").alias("r")).collect()
    assert all(close({r.plan_id: r.r for r in daily}[t.plan_id], t.predicted_revenue) for t in totals)
