"""Attribution by removal, stages, payback and known-on-the-day features, against plain Python over small random data."""

import datetime as dt
import itertools
import random

import numpy as np

from adpulse.operators import attribution as A
from adpulse.operators import cohorts as C
from adpulse.sources.schemas import CONVERSION_RAW
from tests.compare import close

DAY = dt.date(2025, 1, 1)
STAGES = ["MQL", "Demo Request", "Trial Sign-up", "Closed Won"]
CHANNELS = {1: " Email", 2: "Google Ads", 3: "email", 4: None}


def campaigns(spark):
    return spark.createDataFrame(list(CHANNELS.items()), "campaign_id long, channel string")


def label(campaign):
    return CHANNELS.get(campaign) and CHANNELS[campaign].strip().lower()


def events(spark, seed, n=400, users=60, days=200):
    rng = random.Random(seed)
    rows = [(i, DAY + dt.timedelta(rng.randrange(days)), rng.choice([1, 2, 3, 4, 5]), f"u{rng.randrange(users)}", rng.choice([*STAGES, "MQL", None]), rng.choice([None, 10.0, 99.5]), dt.datetime(2026, 1, 1)) for i in range(n)]
    return rows, spark.createDataFrame(rows, CONVERSION_RAW)


def by_user(rows):
    key = lambda r: r[3]
    return {u: sorted(g, key=lambda r: (r[1], r[0])) for u, g in itertools.groupby(sorted(rows, key=key), key)}


def test_removal_effects_equal_long_walks(spark):
    rows, df = events(spark, 1)
    moves, revenue, wins = {}, 0.0, 0
    for touches in by_user(rows).values():
        state = "start"
        for i, r in enumerate(touches):
            steps = [(state, label(r[2]))]
            state = label(r[2])
            if r[4] == "Closed Won":
                steps.append((state, "won"))
                state, revenue, wins = "start", revenue + (r[5] or 0), wins + 1
            elif i == len(touches) - 1:
                steps.append((state, "lost"))
            for s in steps:
                moves[s] = moves.get(s, 0) + 1

    def chance(removed="none"):
        """Follows all walks from the start, step by step, until next to nothing is still under way."""
        at, won = {"start": 1.0}, 0.0
        for _ in range(400):
            after = {}
            for s, p in at.items():
                total = sum(n for (a, _), n in moves.items() if a == s)
                for (a, b), n in moves.items():
                    if a == s and b == "won":
                        won += p * n / total
                    elif a == s and b not in ("lost", removed):
                        after[b] = after.get(b, 0) + p * n / total
            at = after
        return won

    effects = {c: 1 - chance(c) / chance() for c in {label(r[2]) for r in rows}}
    got = {r.channel: r for r in A.removal_effect_attribution(df, campaigns(spark)).collect()}
    assert got.keys() == effects.keys()
    for c, effect in effects.items():
        share = effect / sum(effects.values())
        assert np.allclose((got[c].removal_effect, got[c].credited_revenue, got[c].credited_wins), (effect, share * revenue, share * wins))
    lost = A.removal_effect_attribution(df.filter("conversion_type = 'MQL'"), campaigns(spark)).collect()
    assert lost and all(r.removal_effect is None and r.credited_revenue == r.credited_wins == 0 for r in lost)
    assert A.removal_effect_attribution(df.limit(0), campaigns(spark)).collect() == []


def test_stages_equal_a_plain_count(spark):
    rows, df = events(spark, 2)
    want = {}
    for touches in by_user(rows).values():
        for i, stage in enumerate(STAGES):
            entered = min((r[1] for r in touches if r[4] == stage), default=None)
            if entered:
                later = [r[1] for r in touches if r[4] in STAGES[i + 1 :] and r[1] >= entered]
                won = any(r[4] == "Closed Won" and r[1] >= entered for r in touches)
                want.setdefault((label(touches[0][2]), stage), []).append((won, (min(later) - entered).days if later else None))
    got = {(r.acquisition_channel, r.stage): tuple(r)[2:] for r in C.funnel_progression(df, campaigns(spark)).collect()}
    assert got.keys() == want.keys()
    for k, users in want.items():
        days = [d for _, d in users if d is not None]
        assert got[k][:3] == (len(users), len(days), sum(w for w, _ in users)) and close(got[k][3], np.mean(days) if days else None)


def test_payback_equals_a_plain_sum(spark):
    rows, df = events(spark, 3)
    rng = random.Random(3)
    spend = [(DAY + dt.timedelta(d), c, rng.choice([None, 0.0, 40.25, 3.1])) for d in range(0, 220, 3) for c in (1, 2, 3)]
    perf = spark.createDataFrame(spend, "date date, campaign_id long, spend double")
    month, ages = lambda d: d.replace(day=1), lambda a, b: (b.year - a.year) * 12 + b.month - a.month
    cohorts = {}
    for d, c, x in spend:
        cohorts.setdefault((month(d), label(c)), [0, 0, 0, []])[0] += round((x or 0) * 100)
    for touches in by_user(rows).values():
        first = touches[0]
        wins = [(ages(first[1], r[1]), round((r[5] or 0) * 100)) for r in touches if r[4] == "Closed Won"]
        cohort = cohorts.setdefault((month(first[1]), label(first[2])), [0, 0, 0, []])
        cohort[1], cohort[2], cohort[3] = cohort[1] + 1, cohort[2] + bool(wins), cohort[3] + wins
    got = {(r.acquisition_cohort_month, r.acquisition_channel): r for r in C.acquisition_payback(df, perf, campaigns(spark)).collect()}
    assert got.keys() == {k for k, (s, n, _, _) in cohorts.items() if s or n}
    for k, r in got.items():
        cost, users, winners, wins = cohorts[k]
        earned = sum(x for _, x in wins)
        paid = [a for a, _ in sorted(wins) if sum(x for b, x in wins if b <= a) >= cost]
        assert (r.spend, r.acquired_users, r.won_customers, r.won_revenue) == (cost / 100, users, winners, earned / 100)
        assert r.payback_months == (min(paid, default=None) if cost else None)
        assert close(r.cac, cost / 100 / winners if winners and cost else None, abs_tol=0.00501) and close(r.revenue_per_spend, earned / cost if cost else None, abs_tol=0.00501)


def test_sales_profile(spark):
    rows, df = events(spark, 4)
    want = {}
    for touches in by_user(rows).values():
        wins = [r for r in touches if r[4] == "Closed Won"]
        want.setdefault(label(touches[0][2]), []).append(((wins[0][1] - touches[0][1]).days if wins else None, [r[5] for r in wins if r[5] is not None]))
    for r in C.channel_sales_profile(df, campaigns(spark)).collect():
        users = want[r.acquisition_channel]
        days = [d for d, _ in users if d is not None]
        assert close(r.win_rate, len(days) / len(users)) and close(r.days_to_close, np.mean(days)) and close(r.deal_size, np.mean([x for _, deals in users for x in deals]))
