"""The daily run publishes all tables or none, takes up stopped runs, and counts every row once."""

import pytest
from pyspark.sql import functions as F

from adpulse.operators import attribution as A
from adpulse.operators import performance as P
from adpulse.plans import daily_refresh as DR
from adpulse.plans import refresh as R
from adpulse.plans.restatements import merge_restatements
from adpulse.sources.ingest import land, rules
from adpulse.sources.raw import RawTables
from adpulse.sources.schemas import RAW_TABLES
from adpulse.sources.store import TableStore


class Stopped(Exception):
    pass


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(df):
    return {r.table_name: (r.row_count, r.money_total) for r in df.collect()}


def shown(store):
    return rows(DR.totals(DR.published(store)))


def test_totals_come_from_current_rows(spark, sf0001, store):
    got = rows(DR.run_daily_refresh(spark, sf0001, store))
    raw = RawTables(spark, sf0001)
    perf = merge_restatements(None, land(raw.perf, rules("marketing_perf_raw")).landed)
    conv = A.dedupe_conversions(land(raw.conv, rules("conversion_raw")).landed)
    fact = P.marketing_performance(perf, conv)
    spend = fact.agg(F.sum(F.col("analytical_spend").cast("decimal(18,2)")).cast("double")).first()[0]
    assert got[R.PERFORMANCE] == (perf.count(), spend) and got[R.DIMENSION][1] is None and len(got) == 6
    assert rows(DR.run_daily_refresh(spark, sf0001, store)) == got == shown(store)


def test_a_stop_leaves_the_old_set_and_is_taken_up(spark, sf0001, odd, store, monkeypatch):
    before = rows(DR.run_daily_refresh(spark, odd, store))
    write, stops = TableStore.write, ["current_conversions", R.COHORTS, DR.RELEASES]

    def stopping(self, df, name, *args, **kwargs):
        if name in stops:
            stops.remove(name)
            raise Stopped(name)
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    while True:
        try:
            after = rows(DR.run_daily_refresh(spark, sf0001, store))
            break
        except Stopped:
            assert shown(store) == before
    assert not stops
    assert store.commits(R.PERFORMANCE).count() == 2  # one for each run, however often it was stopped
    monkeypatch.undo()
    assert after == shown(store) != before
    assert rows(DR.run_daily_refresh(spark, sf0001, store)) == after


def test_a_failed_check_publishes_nothing(spark, odd, sf0001, store, monkeypatch):
    before = rows(DR.run_daily_refresh(spark, odd, store))
    build = R.S.campaign_dimension
    with monkeypatch.context() as m:
        m.setattr(R.S, "campaign_dimension", lambda perf: build(perf).union(build(perf)))
        with pytest.raises(R.MartCheckFailed):
            DR.run_daily_refresh(spark, sf0001, store)
    assert shown(store) == before
    assert rows(DR.run_daily_refresh(spark, sf0001, store)) != before


def test_picking_current_rows_sorts_them_once(spark):
    perf = spark.createDataFrame([], RAW_TABLES["marketing_perf_raw"])
    conv = spark.createDataFrame([], RAW_TABLES["conversion_raw"])
    for current in (merge_restatements(None, perf), A.dedupe_conversions(conv)):
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_landing_filters_by_plain_conditions(spark):
    for name in ("marketing_perf_raw", "conversion_raw", "crm_events_raw"):
        landed = land(spark.createDataFrame([], RAW_TABLES[name]), rules(name)).landed
        assert "lambda" not in landed._jdf.queryExecution().optimizedPlan().toString()
