"""The mix model recovers planted parameters, and no finer search finds a better split of a plan."""

import datetime as dt

import numpy as np
import pytest

from adpulse.operators import mix_model as MM

SCHEMA = "date date, spend_linkedin double, spend_google double, total_revenue double"


def planted(days, curves, effects, intercept, seed=1):
    """Made-up daily spend, and revenue that follows the model exactly; half saturations are amounts."""
    rng = np.random.default_rng(seed)
    spends = rng.gamma(1.5, 800, (2, days)) * (rng.random((2, days)) < 0.8)
    revenue = np.full(days, float(intercept))
    for x, (decay, shape, half), effect in zip(spends, curves, effects):
        a = 0.0
        for t in range(days):
            a = x[t] + decay * a
            revenue[t] += effect * a**shape / (a**shape + half**shape)
    start = dt.date(2025, 1, 1)
    return [(start + dt.timedelta(t), float(spends[0, t]), float(spends[1, t]), float(revenue[t])) for t in range(days)]


@pytest.mark.parametrize("curves, effects", [([(0.7, 2.0, 3000), (0.4, 1.2, 1500)], (9000, 4000)), ([(0.9, 0.8, 9000), (0.0, 3.0, 900)], (2000, 8000))])
def test_recovers_a_model_without_noise(spark, curves, effects):
    model = MM.fit_mix_model(spark.createDataFrame(planted(400, curves, effects, 500), SCHEMA))
    assert model.r2_train > 0.9999 and model.r2_holdout > 0.999
    if curves[0][0] < 0.9:  # the second case has curves that differ little from others within the range of its spend
        assert all(np.allclose(row[1:5], (*curve, effect), rtol=0.1, atol=0.03) for row, curve, effect in zip(model.rows, curves, effects))


def test_channel_without_spend_and_empty_series(spark):
    rows = [(d, x, None, y) for d, x, _, y in planted(100, [(0.5, 1, 1000), (0, 1, 1)], (5000, 0), 10)]
    model = MM.fit_mix_model(spark.createDataFrame([*rows, (None, 1.0, 1.0, 1e9)], SCHEMA))
    assert model.rows[1][:5] == ("Google Ads", None, None, None, 0.0) and model.r2_train > 0.999
    assert MM.fit_mix_model(spark.createDataFrame([], SCHEMA)).rows[0] == ("LinkedIn Ads", None, None, None, 0.0, None)


def test_best_split_equals_a_fine_grid(spark):
    day = dt.date(2026, 6, 1)
    rng = np.random.default_rng(2)
    rows = [(p, day + dt.timedelta(t), c, float(x)) for p, scale in enumerate((30, 900, 20000)) for t, pair in enumerate(rng.random((40, 2)) * scale) for c, x in zip(MM.CHANNELS, pair)]
    rows += [(9, day, "LinkedIn Ads", 50.0), (9, day, "Google Ads", None), (9, day, "Events", 7.0), (10, day, "Google Ads", 0.0)]
    plan = spark.createDataFrame(rows, "plan_id long, plan_date date, channel string, planned_spend double")
    curves = {"LinkedIn Ads": (0.8, 3.0, 5000.0, 9000.0), "Google Ads": (0.3, 2.5, 900.0, 5000.0)}
    got = {(r.plan_id, r.channel): r for r in MM.reallocate_spend(plan, spark.createDataFrame([(c, *v, 0.0) for c, v in curves.items()], MM.PARAMETERS)).collect()}

    def revenue(channel, amounts):
        decay, shape, half, effect = curves[channel]
        a, total = 0.0, 0.0
        for x in amounts:
            a = x + decay * a
            total += effect * a**shape / (a**shape + half**shape)
        return total

    for p in range(3):
        daily = {c: np.array([r[3] for r in rows if r[0] == p and r[2] == c]) for c in MM.CHANNELS}
        money = sum(x.sum() for x in daily.values())
        a, b = (got[p, c] for c in MM.CHANNELS)
        splits = [sum(revenue(c, x * (s * money / x.sum())) for (c, x), s in zip(daily.items(), (k / 2000, 1 - k / 2000))) for k in range(2001)]
        assert a.recommended_revenue + b.recommended_revenue >= max(splits) * 0.9999
        assert a.recommended_revenue + b.recommended_revenue >= a.planned_revenue + b.planned_revenue
        assert np.isclose(a.recommended_spend + b.recommended_spend, money)
        for r in (a, b):
            x = daily[r.channel]
            assert np.isclose(r.planned_revenue, revenue(r.channel, x)) and np.isclose(r.recommended_revenue, revenue(r.channel, x * (r.recommended_spend / x.sum())))
    assert got[9, "LinkedIn Ads"].recommended_spend == 50 and got[9, "Google Ads"].recommended_spend == 0
    assert (10, "LinkedIn Ads") not in got and got[10, "Google Ads"].recommended_revenue == 0
