"""Models recover planted coefficients, match NumPy least squares, and split by time."""

import datetime as dt

import numpy as np

from adpulse.operators import models as M


def test_planted_coefficients_and_constant_feature(spark):
    rows = [(float(i % 17), float(i % 5), 0.0, 3.0 + 2 * (i % 17) - (i % 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, z double, y double, t long")
    model = M.fit_ols(df, ["a", "b", "z"], "y")
    assert abs(model.intercept - 3) < 1e-9
    assert abs(model.coefficients["a"] - 2) < 1e-9 and abs(model.coefficients["b"] + 1) < 1e-9
    assert model.coefficients["z"] == 0.0
    ev = M.evaluate_model(model, df, "y").first()
    assert abs(ev.r2 - 1) < 1e-12 and ev.mae < 1e-9
    ex = {r.feature: r for r in M.explain_model(model, df).collect()}
    assert ex["z"].attribution == 0.0 and ex["a"].rank == 1


def test_matches_numpy_lstsq_on_noisy_data(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * [1.0, 100.0, 5.0]
    y = 1.5 + x @ [0.3, -0.02, 4.0] + rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, y double")
    model = M.fit_ols(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(300), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    got = [model.intercept] + [model.coefficients[f] for f in "abc"]
    assert np.allclose(got, beta, rtol=1e-8, atol=1e-8)


def test_collinear_features_take_minimum_norm(spark):
    rows = [(float(i), float(2 * i), 1.0 + 3.0 * i) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = M.fit_ols(df, ["a", "b"], "y")
    assert abs(model.coefficients["a"] - 0.6) < 1e-8 and abs(model.coefficients["b"] - 1.2) < 1e-8


def test_sequential_split_examples(spark):
    ten = spark.createDataFrame([(d, 1.0) for d in range(10)], "split_date long, v double")
    s = M.sequential_split(ten).orderBy("split_date").collect()
    assert [r.is_train for r in s] == [True] * 8 + [False] * 2
    counts = [3, 3, 1, 2, 1]
    five = spark.createDataFrame([(d, 1.0) for d, n in enumerate(counts) for _ in range(n)], "split_date long, v double")
    s = M.sequential_split(five).orderBy("split_date").collect()
    assert [r.is_train for r in s] == [True, True, True, False, False]
    train, hold = M.split_rows(five, "split_date")
    assert train.count() == 7 and hold.count() == 3


def test_plan_features_adstock_per_plan(spark):
    plan = spark.createDataFrame(
        [(1, dt.date(2026, 5, 21), "LinkedIn Ads", 100.0, 10), (1, dt.date(2026, 5, 22), "LinkedIn Ads", None, None),
         (2, dt.date(2026, 5, 21), "LinkedIn Ads", 0.0, None), (1, dt.date(2026, 5, 21), "Email", None, None)],
        "plan_id long, plan_date date, channel string, planned_spend double, planned_impressions long",
    )
    rows = {(r.plan_id, r.plan_date): r for r in M.plan_features(plan).collect()}
    assert rows[(1, dt.date(2026, 5, 22))].adstock_spend_linkedin == 70.0
    assert rows[(2, dt.date(2026, 5, 21))].adstock_spend_linkedin == 0.0
    assert rows[(1, dt.date(2026, 5, 21))].spend_email == 0.0


def test_units_of_measure_do_not_change_the_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2)) * [3.0, 2.0] + [50.0, 6.0]
    y = x @ [2.0, -5.0] + rng.normal(size=200)
    fits = []
    for unit in (1.0, 1e9):
        rows = [(float(a * unit), float(b), float(v)) for (a, b), v in zip(x, y)]
        fits.append(M.fit_ols(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y"))
    assert np.isclose(fits[0].coefficients["a"], fits[1].coefficients["a"] * 1e9, rtol=1e-6)
    assert np.isclose(fits[0].coefficients["b"], fits[1].coefficients["b"], rtol=1e-6)
