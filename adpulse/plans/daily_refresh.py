"""The scheduled daily run: land the feeds, rebuild the marts from current rows, check them, and publish them together.

Each step writes one table, tagged with the run. A run that was stopped is found in the journal and taken up again: steps that
had been committed are skipped, so it goes on from the rows that it had landed. Readers go by the latest release, one small
table that names the version of every published table. It is written last and at once, so a run that stops or fails a check
leaves them on the previous set.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numeric import money
from adpulse.operators.attribution import dedupe_conversions
from adpulse.operators.customers import latest_customer_status
from adpulse.plans import refresh as R
from adpulse.plans.restatements import merge_restatements
from adpulse.sources.ingest import land, land_budgets, rules
from adpulse.sources.raw import read_checked
from adpulse.sources.store import TableStore, new_version

FEEDS = ["marketing_perf_raw", "conversion_raw", "crm_events_raw", "campaign_budgets_dim"]
CUSTOMERS = "dim_customers"
#: Published tables, each with the amount that its total adds up.
PUBLISHED = {
    R.DIMENSION: None,
    R.PERFORMANCE: "analytical_spend",
    R.PACING: "daily_actual_spend",
    R.MIX: "total_revenue",
    R.COHORTS: "gross_period_revenue",
    CUSTOMERS: "monthly_recurring_revenue",
}
RELEASES, JOURNAL = "releases", "refresh_journal"
STARTED, ENDED, REJECTED = "started", "published", "rejected"


def daily_store(spark: SparkSession) -> TableStore:
    """Where daily runs keep their tables, apart from those that single jobs write."""
    default = TableStore.default(spark)
    return TableStore(spark, f"{default.root}_daily")


def record(store: TableStore, source_dir: str, run_id: str, state: str) -> None:
    entry = store.spark.createDataFrame([(source_dir, run_id, state)], "source_dir string, run_id string, state string")
    store.write(entry.coalesce(1), JOURNAL, tag=f"{state}|{run_id}|{source_dir}")


def open_run(store: TableStore, source_dir: str) -> str:
    """The run of this source that was started last and not ended, or else a new one."""
    log = store.commits(JOURNAL)
    last = log and log.filter(F.col("tag").endswith(f"|{source_dir}")).agg(F.max_by("tag", "version")).first()[0]
    if last:
        state, run_id, _ = last.split("|", 2)
        if state == STARTED:
            return run_id
    run_id = new_version()
    record(store, source_dir, run_id, STARTED)
    return run_id


def published(store: TableStore) -> dict[str, DataFrame]:
    """The tables of the latest release, by name; none before the first."""
    if not store.exists(RELEASES):
        return {}
    return {r["table_name"]: store.read(r["table_name"], r["version"]) for r in store.read(RELEASES).collect()}


def current_rows(spark: SparkSession, source_dir: str, step: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> SimpleNamespace:
    """Lands the four feeds and reduces performance and conversions to the latest version of each row."""
    landed = {}
    for name in FEEDS:
        feed = read_checked(spark, source_dir, name)
        landing = land_budgets(feed) if name == "campaign_budgets_dim" else land(feed, rules(name))
        step(f"quarantine_{name}", lambda: landing.quarantine)
        landed[name] = step(f"landed_{name}", lambda: landing.landed)
    return SimpleNamespace(
        perf=step("current_performance", lambda: merge_restatements(None, landed["marketing_perf_raw"])),
        conv=step("current_conversions", lambda: dedupe_conversions(landed["conversion_raw"])),
        crm=landed["crm_events_raw"],
        budgets=landed["campaign_budgets_dim"],
    )


def totals(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count and money_total (to the cent) of each published table."""
    parts = []
    for name, amount in PUBLISHED.items():
        total = F.lit(None).cast("double") if amount is None else F.coalesce(F.sum(money(amount)).cast("double"), F.lit(0.0))
        parts.append(tables[name].agg(F.count(F.lit(1)).alias("row_count"), total.alias("money_total")).select(F.lit(name).alias("table_name"), "row_count", "money_total"))
    return reduce(DataFrame.unionByName, parts)


def run_daily_refresh(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Runs all steps, or the rest of a stopped run, and returns the totals of what is published.

    Raises ``MartCheckFailed``, and publishes nothing, if a mart breaks one of its laws; the next run then starts anew.
    """
    run_id = open_run(store, source_dir)

    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store.read(name, store.latest(name, tag=run_id) or store.write(build(), name, tag=run_id))

    current = current_rows(spark, source_dir, step)
    versions = R.write_marts(current, store, run_id)
    step(CUSTOMERS, lambda: latest_customer_status(current.crm))
    versions[CUSTOMERS] = store.latest(CUSTOMERS, tag=run_id)
    try:
        R.mart_checks(spark, current, store, versions)
    except R.MartCheckFailed:
        record(store, source_dir, run_id, REJECTED)
        raise
    step(RELEASES, lambda: spark.createDataFrame(list(versions.items()), "table_name string, version string").coalesce(1))
    record(store, source_dir, run_id, ENDED)
    return totals({name: store.read(name, version) for name, version in versions.items()})


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_daily_refresh(spark, source_dir, daily_store(spark))
