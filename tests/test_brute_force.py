"""Queries without SQL statements checked against plain-Python brute force on the odd-rows data."""

import datetime as dt
import hashlib
from collections import defaultdict

from adpulse import jobs
from adpulse.operators import attribution as A
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore
from adpulse.plans import restatements as RS
from adpulse.operators import performance as P
from tests.compare import close


def _brute_linear_and_position(rows):
    by_user = defaultdict(list)
    for r in rows:
        if r.user_id is not None and r.conversion_date is not None and r.campaign_id is not None:
            by_user[r.user_id].append(r)
    lin, pos = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0.0, 0.0])
    for touches in by_user.values():
        touches.sort(key=lambda r: (r.conversion_date, r.conversion_id))
        for j, w in enumerate(touches, start=1):
            if w.conversion_type != "Closed Won":
                continue
            rev = w.revenue or 0.0
            for i, t in enumerate(touches[:j], start=1):
                lin[t.campaign_id][0] += rev / j
                lin[t.campaign_id][1] += 1 / j
                if j == 1:
                    wt = 1.0
                elif j == 2:
                    wt = 0.5
                else:
                    wt = 0.4 if i in (1, j) else 0.2 / (j - 2)
                pos[t.campaign_id][0] += wt * rev
                pos[t.campaign_id][1] += wt
    return lin, pos


def test_multi_touch_attribution_matches_pairs(spark, odd):
    current = A.dedupe_conversions(RawTables(spark, odd).conv)
    lin, pos = _brute_linear_and_position(current.collect())
    for got, want in ((A.linear_attribution(current), lin), (A.position_attribution(current), pos)):
        rows = {r.campaign_id: (r.credited_revenue, r.credited_wins) for r in got.collect()}
        assert set(rows) == set(want)
        for k, (rev, wins) in want.items():
            assert close(rows[k][0], rev, rel=1e-7, abs_tol=1e-6) and close(rows[k][1], wins, rel=1e-7, abs_tol=1e-9)


def test_mrr_snapshot_matches_month_by_month(spark, odd):
    crm = [r for r in RawTables(spark, odd).crm.collect() if r.user_id is not None and r.status_change_date is not None]
    months = sorted({d.replace(day=1) for d in (r.status_change_date for r in crm)})
    first, last = months[0], months[-1]
    want = defaultdict(lambda: [0, 0])
    m = first
    while m <= last:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        latest = {}
        for r in crm:
            if r.status_change_date < nxt:
                key = (r.status_change_date, r.loaded_at, r.customer_status, -1 if r.monthly_recurring_revenue is None else r.monthly_recurring_revenue)
                if r.user_id not in latest or key > latest[r.user_id][0]:
                    latest[r.user_id] = (key, r)
        for _, r in latest.values():
            want[(m, r.customer_status)][0] += 1
            want[(m, r.customer_status)][1] += r.monthly_recurring_revenue or 0
        m = nxt
    got = {(r.month, r.customer_status): [r.customers, r.total_mrr] for r in jobs.mrr_by_status_month(spark, odd).collect()}
    assert got == dict(want)


def test_restatement_merge_any_grouping(spark, odd):
    perf = RawTables(spark, odd).perf
    store = TableStore.default(spark)
    by_quarter = RS.upsert_restatements(spark, perf, store, "merge_quarter", period="quarter")
    by_year = RS.upsert_restatements(spark, perf, store, "merge_year", period="year")
    again = RS.upsert_restatements(spark, perf, store, "merge_year", period="year")
    a, b, c = (sorted(map(tuple, d.collect()), key=str) for d in (by_quarter, by_year, again))
    assert a == b == c
    keys = perf.filter("date is not null").select("date", "campaign_id").distinct().count()
    assert len(a) == keys


def test_incremental_refresh_equals_full_rebuild(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = TableStore.default(spark)
    until = dt.datetime(2026, 1, 15)
    inc = RS.refresh_incrementally(spark, raw.perf, raw.conv, store, "incremental_mart", until=until)
    full = P.marketing_performance(raw.perf.filter(f"loaded_at <= '{until}'"), raw.conv.filter(f"loaded_at <= '{until}'"))
    a, b = (sorted(map(tuple, d.collect()), key=str) for d in (inc, full))
    assert len(a) == len(b) and all(all(close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_generators_follow_keyed_draws(spark):
    from adpulse.sources import generate as G
    df = G.generate_conversions(spark, n=50, seed=7)
    assert df.count() == 50 and df.select("conversion_id").distinct().count() == 50

    def u(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2**52

    r = df.filter("conversion_id = 17").first()
    assert r.campaign_id == 101 + int(5 * u("7:campaign:17"))
    assert r.user_id == f"USR-{100000 + int(900000 * u('7:user:17'))}"
    assert df.repartition(7).exceptAll(df).count() == 0
    perf = G.generate_performance(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 31), seed=7)
    assert perf.count() == 31 * 5
    assert perf.filter("campaign_id in (103, 104) and spend is not null").count() == 0
    budgets = G.generate_budgets(spark, dt.date(2025, 1, 1), dt.date(2025, 12, 1), seed=7)
    assert budgets.count() == 60
    assert budgets.filter("campaign_id = 105 and month(budget_month) not in (3, 6, 9, 11) and monthly_allocated_budget != 0").count() == 0


def test_approximate_counts_within_bounds(spark, odd):
    exact = {(r.acquisition_cohort_month, r.acquisition_campaign_id): r.total_cohort_users for r in jobs.cohort_sizes(spark, odd).collect()}
    approx = {(r.acquisition_cohort_month, r.acquisition_campaign_id): r.approx_cohort_users for r in jobs.approx_cohort_sizes(spark, odd).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.1 * n


def test_landing_quarantines_and_dedupes(spark, odd):
    landed = jobs.ingest_conversions(spark, odd)
    raw = RawTables(spark, odd).conv
    valid = raw.filter("conversion_id is not null and conversion_date is not null and (revenue is null or revenue >= 0)")
    assert landed.count() == valid.distinct().count()
    budgets = jobs.ingest_budgets(spark, odd)
    assert budgets.groupBy("budget_month", "campaign_id").count().filter("count > 1").count() == 0


def test_refresh_and_checks_pass(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.refresh_marts(spark, sf0001).collect()}
    assert counts["fct_marketing_performance"] == RawTables(spark, sf0001).perf.count()
    checks = jobs.mart_checks(spark, sf0001).collect()
    assert all(r.passed for r in checks) and len(checks) == 5
