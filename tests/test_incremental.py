"""Incremental loads lose nothing, and writers of one table don't disturb each other."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from adpulse.operators import attribution as A
from adpulse.operators import performance as P
from adpulse.plans import restatements as RS
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore
from tests.compare import close


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(a, b):
    return len(a) == len(b) and all(all(close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_cutoffs_within_one_quarter_and_an_earlier_one(spark, sf0001):
    raw, store = RawTables(spark, sf0001), TableStore.default(spark)
    for until in (dt.datetime(2026, 1, 15), dt.datetime(2026, 2, 20), dt.datetime(2025, 12, 1)):
        part = [df.filter(F.col("loaded_at") <= F.lit(until)) for df in (raw.perf, raw.conv)]
        got = RS.refresh_incrementally(spark, raw.perf, raw.conv, store, "mart_by_cutoff", until=until)
        assert same(rows(got), rows(P.marketing_performance(*part))), until


def test_a_small_load_needs_only_the_months_around_it(spark):
    """Campaign 2 pauses from January to June, so its window reaches over months without rows; campaign 3 has no dates."""
    when = lambda d: dt.datetime.combine(d, dt.time(6)) + dt.timedelta(days=1)
    days = [dt.date(2024, 10, 1) + dt.timedelta(days=i) for i in range(330)]
    spent = [(d, 1, when(d)) for d in days] + [(d, 2, when(d)) for d in days[92:96] + days[262:]] + [(None, 3, when(days[9]))]
    late = [(dt.date(2025, 1, 20), 2, when(days[-1]) + dt.timedelta(hours=1)), (days[-1], 1, when(days[-1]) + dt.timedelta(hours=1))]
    schema = "date date, campaign_id long, channel string, source_medium string, impressions long, clicks long, spend double, sessions long, loaded_at timestamp"
    perf = spark.createDataFrame([(d, c, "LinkedIn", "x", 100, 10, float(i % 13), 5, at) for i, (d, c, at) in enumerate(spent + late)], schema)
    wins = [(i, d, 1, f"u{i}", "Closed Won", 10.0, when(d)) for i, d in enumerate(days)] + [(999, dt.date(2025, 4, 2), 1, "u", "MQL", None, when(days[-1]))]
    conv = spark.createDataFrame(wins, "conversion_id long, conversion_date date, campaign_id long, user_id string, conversion_type string, revenue double, loaded_at timestamp")
    store, name = TableStore.default(spark), "mart_of_small_loads"
    RS.refresh_incrementally(spark, perf, conv, store, name, until=when(days[-2]))
    before = {r.month: r.folder for r in store.read(name).collect()}
    # Of history, only the months that the load touches and their neighbours are still there.
    near = lambda date: F.date_format(date, "yyyy-MM").isin("2024-12", "2025-01", *(f"2025-0{m}" for m in range(3, 9)))
    got = RS.refresh_incrementally(spark, perf.filter(near("date")), conv.filter(near("conversion_date")), store, name, check_history=False)
    assert same(rows(got), rows(P.marketing_performance(perf, conv)))
    after = {r.month: r.folder for r in store.read(name).collect()}
    assert {m for m in after if after[m] != before.get(m)} == {"2025-01", "2025-04", "2025-06", "2025-08"}


def test_one_scan_tells_the_loads_their_months_and_digests(spark):
    at = [dt.datetime(2025, 3, 30), dt.datetime(2025, 4, 2), dt.datetime(2025, 4, 2), dt.datetime(2025, 5, 9)]
    dates = [dt.date(2025, 3, 29), dt.date(2025, 3, 1), None, dt.date(2025, 5, 8)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(zip(dates, at))], "id long, date date, loaded_at timestamp")
    start = {"upto": None, "rows": [[0, 0]]}
    first, second = RS.loads([(df, "date")], start, "quarter", None, True)
    assert (first.months, second.months) == ({"2025-03"}, {"2025-03", "2025-05", "0000-00"})
    assert first.high < second.low < second.high
    assert RS.advance(RS.advance(start, first), second)["rows"] == RS.digest([df], second.high)
    # Rows of the last instant are taken again when history is not checked, but count only once.
    done = {"upto": second.low, "rows": RS.digest([df], second.low)}
    (again,) = RS.loads([(df, "date")], done, "quarter", None, False)
    assert again.low == second.low and again.months == second.months
    assert RS.advance(done, again)["rows"] == RS.digest([df], second.high)


def test_spend_is_averaged_before_rows_grow_by_the_funnel(spark, sf0001):
    raw = RawTables(spark, sf0001)
    plan = P.marketing_performance(raw.perf, raw.conv)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Window [")


def test_merge_continues_within_a_quarter_and_notices_changed_history(spark, sf0001):
    perf, store = RawTables(spark, sf0001).perf, TableStore.default(spark)
    early = perf.filter("loaded_at <= '2026-01-15'")
    for source in (early, perf, perf.filter("campaign_id <> 102")):
        assert rows(RS.upsert_restatements(spark, source, store, "merge_in_steps")) == rows(RS.merge_restatements(None, source))


def test_concurrent_writers_keep_every_commit(spark):
    store = TableStore.default(spark)
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda i: store.write(spark.range(i), "written_at_once", tag=str(i)), range(12)))
    assert {r.version for r in store.commits("written_at_once").collect()} == set(versions)
    assert store.read("written_at_once", versions[7]).count() == 7


def test_a_win_is_shared_by_the_users_of_an_account(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    touches = [(1, day(1).date(), 10, "USR-1", "MQL", None), (2, day(2).date(), 20, " USR-2?utm=x", "Closed Won", 100.0), (3, day(1).date(), 30, "USR-3", "MQL", None)]
    conv = spark.createDataFrame([(*r, day(9)) for r in touches], "conversion_id long, conversion_date date, campaign_id long, user_id string, conversion_type string, revenue double, loaded_at timestamp")
    accounts = spark.createDataFrame([("USR-1", 5), ("USR-2", 5)], "user_id string, account_id long")
    got = {r.campaign_id: (r.account_credited_revenue, r.user_credited_revenue) for r in A.account_attribution(conv, accounts).collect()}
    assert got == {10: (50.0, 0.0), 20: (50.0, 100.0)}
