"""Apply performance loads in arrival order: restatement merges and incremental mart refresh.

A load is the set of raw rows whose ``loaded_at`` falls in one period (a
calendar quarter by default, in UTC). Each load is one distributed Spark job;
the loop runs over load periods, never over rows. Tables are kept in parts by month, and
a load reads and writes only the months that it changes. Each committed version is tagged
with the last loaded_at that it holds, from where the next run goes on, and with a digest of its
source rows. Before a run goes on, it compares that digest with the source as it is now, which reads
all rows once, and builds the table anew if they have changed. Where loads are only ever
added, ``check_history=False`` leaves that out, and a small load costs no more than what it touches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import month_start, utc_date
from adpulse.operators import performance as P
from adpulse.sources.monthly import UNDATED, MonthlyTable, in_months, month_name
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore

PERF_COLUMNS = ["date", "campaign_id", "channel", "source_medium", "impressions", "clicks", "spend", "sessions", "loaded_at"]


def load_period(ts: Column, period: str = "quarter") -> Column:
    """First day (UTC) of the load period containing ``ts``."""
    return F.trunc(utc_date(ts), period)


class Load(NamedTuple):
    """The rows of one load period: their first and last loaded_at, their months, and what they add to the digest."""

    low: int
    high: int
    months: set[str]
    rows: list[list[int]]


def loads(sources: list[tuple[DataFrame, str]], done: dict, period: str, until: int | None, check_history: bool) -> list[Load]:
    """The loads after those that are ``done``, in order, found in one scan of each table.

    ``sources`` are tables with the name of their date column. Instants are in microseconds, both ends inclusive.
    """
    found: dict[dt.date, Load] = {}
    at, upto = F.unix_micros("loaded_at"), done["upto"]
    new = F.lit(True) if upto is None else at > upto
    for i, (df, date) in enumerate(sources):
        arrived = between(df, first_new(done, check_history), until)
        groups = arrived.groupBy(load_period(F.col("loaded_at"), period).alias("load"), month_start(F.col(date)).alias("month")).agg(
            F.min(at).alias("low"), F.max(at).alias("high"), F.count_if(new).alias("n"),
            hash_sum(F.when(new, F.xxhash64(*df.columns))).alias("hash"))
        for r in groups.filter(F.col("load").isNotNull()).withColumn("month", month_name(F.col("month"))).collect():
            known = found.get(r["load"], Load(r["low"], r["high"], set(), [[0, 0] for _ in sources]))
            known.months.add(r["month"])
            known.rows[i][0] += r["n"]
            known.rows[i][1] += int(r["hash"])
            found[r["load"]] = known._replace(low=min(r["low"], known.low), high=max(r["high"], known.high))
    return [found[p] for p in sorted(found)]


def between(df: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """Rows loaded between two instants (microseconds, inclusive); plain ranges, which reach the scan."""
    if since is not None:
        df = df.filter(F.col("loaded_at") >= F.timestamp_micros(F.lit(since)))
    return df if until is None else df.filter(F.col("loaded_at") <= F.timestamp_micros(F.lit(until)))


def hash_sum(hashes: Column) -> Column:
    return F.coalesce(F.sum(hashes.cast("decimal(38,0)")), F.lit(0))


def digest(frames: list[DataFrame], until: int) -> list[list[int]]:
    """Count and sum of hashes of each table's rows loaded up to an instant; both add up over loads."""
    return [[int(x) for x in between(df, None, until).agg(F.count("*"), hash_sum(F.xxhash64("*"))).first()] for df in frames]


def progress(store: TableStore, name: str, frames: list[DataFrame], until: int | None, check_history: bool) -> tuple[str | None, dict]:
    """The version to go on from, with the last loaded_at (upto) and the digest (rows) of what it holds.

    There is none if there is no table yet, when it is already past ``until``, or when the rows that it was built from
    have changed.
    """
    version = store.latest(name)
    if version:
        done = json.loads(store.tag(name, version))
        past = until is not None and done["upto"] > until
        if not past and not (check_history and digest(frames, done["upto"]) != done["rows"]):
            return version, done
    return None, {"upto": None, "rows": [[0, 0] for _ in frames]}


def advance(done: dict, load: Load) -> dict:
    """Progress after a load: its digest is added to that of the rows before."""
    return {"upto": load.high, "rows": [[n + m, g + h] for (n, g), (m, h) in zip(done["rows"], load.rows)]}


def first_new(done: dict, check_history: bool) -> int | None:
    """Where loads go on. Unless history was checked, more rows may have come with the last instant, so it is taken again."""
    return done["upto"] + 1 if done["upto"] is not None and check_history else done["upto"]


def latest_version_key() -> Column:
    """Pick order for one campaign-day: newest load, then greatest spend, clicks, impressions, sessions, labels."""
    return F.struct(*[F.col(c).alias(c) for c in
                      ["loaded_at", "spend", "clicks", "impressions", "sessions", "channel", "source_medium", "date",
                       "campaign_id"]])


def merge_restatements(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Upsert a load into the current table: one row per (date, campaign), the latest reported version.

    ``max`` over the pick key is associative, commutative and idempotent, so loads can
    be merged in any grouping and replayed without effect. Few rows share a key, so they are sorted once, after the
    shuffle, and not before it too.
    """
    rows = load.filter(F.col("date").isNotNull()).select(*PERF_COLUMNS)
    if current is not None:
        rows = current.select(*PERF_COLUMNS).unionByName(rows)
    picked = rows.repartition("date", "campaign_id").groupBy("date", "campaign_id").agg(F.max(latest_version_key()).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in PERF_COLUMNS])


def upsert_restatements(spark: SparkSession, perf: DataFrame, store: TableStore, name: str,
                        period: str = "quarter", check_history: bool = True) -> DataFrame:
    """Merge every load of ``perf`` into table ``name``, resuming from the last processed loaded_at."""
    table = MonthlyTable(store, name, perf.select(*PERF_COLUMNS).schema)
    version, done = progress(store, name, [perf], None, check_history)
    for load in loads([(perf, "date")], done, period, None, check_history):
        months = load.months - {UNDATED}
        done = advance(done, load)
        merged = merge_restatements(table.read(version, months), between(perf, load.low, load.high))
        version = table.replace(version, merged, month_name(F.col("date")), months, json.dumps(done))
    return table.read(version)


def months_to_rebuild(counts: DataFrame, touched: set[str], since: int) -> tuple[set[str], set[str]]:
    """Months whose mart rows change with a load, and those that hold the rows just before them.

    ``counts`` has the rows of each campaign and month (n) and when the latest of them was loaded (newest). A rolling
    window reaches over the six rows before, in whatever months these are.
    """
    order = Window.partitionBy("campaign_id").orderBy("month")
    sums = counts.withColumn("through", F.sum("n").over(order)).withColumn("before", F.col("through") - F.col("n"))
    late = F.when(F.col("newest") >= F.timestamp_micros(F.lit(since)), F.col("through"))
    behind = sums.withColumn("late", F.max(late).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    months = lambda df: {r["month"] for r in df.select("month").distinct().collect()}
    rebuilt = touched | months(behind.filter(F.col("before") - F.col("late") < P.ROLLING_ROWS - 1))
    start = F.when(F.col("month").isin(*rebuilt), F.col("before"))
    ahead = sums.withColumn("start", F.min(start).over(order.rowsBetween(1, Window.unboundedFollowing)))
    return rebuilt, months(ahead.filter(F.col("start") - F.col("through") < P.ROLLING_ROWS - 1)) - rebuilt


def refresh_incrementally(spark: SparkSession, perf: DataFrame, conv: DataFrame, store: TableStore, name: str,
                          until: dt.datetime | None = None, period: str = "quarter", check_history: bool = True) -> DataFrame:
    """Keep the performance mart equal to a full rebuild over rows loaded up to ``until``.

    Per load, the months of its performance and conversion rows are rebuilt, and those into which the rolling windows
    of its rows reach. A second table counts rows per campaign and month, which tells these months without reading them.
    """
    last = None if until is None else spark.range(1).select(F.unix_micros(F.lit(until).cast("timestamp"))).first()[0]
    mart = MonthlyTable(store, name, P.marketing_performance(perf, conv).schema)
    version, done = progress(store, name, [perf, conv], last, check_history)
    counted = done.get("counts")
    for load in loads([(perf, "date"), (conv, "conversion_date")], done, period, last, check_history):
        seen_perf, seen_conv, touched = between(perf, None, load.high), between(conv, None, load.high), load.months
        of_month = seen_perf.filter(in_months(F.col("date"), touched)).groupBy("campaign_id", month_start(F.col("date")).alias("month"))
        counts = of_month.agg(F.count("*").alias("n"), F.max("loaded_at").alias("newest")).withColumn("month", month_name(F.col("month")))
        if counted:
            counts = counts.unionByName(store.read(f"{name}_rows", counted).filter(~F.col("month").isin(*touched)))
        counted = store.write(counts, f"{name}_rows")
        rebuilt, before = months_to_rebuild(store.read(f"{name}_rows", counted), touched, load.low)
        fresh = P.marketing_performance(seen_perf.filter(in_months(F.col("date"), rebuilt | before)),
                                        seen_conv.filter(in_months(F.col("conversion_date"), rebuilt)))
        fresh = fresh.filter(in_months(F.col("date"), rebuilt))
        done = advance(done, load) | {"counts": counted}
        version = mart.replace(version, fresh, month_name(F.col("date")), rebuilt, json.dumps(done))
    return mart.read(version)


def _scoped(prefix: str, *parts: str) -> str:
    return f"{prefix}_{hashlib.sha1('|'.join(parts).encode()).hexdigest()[:10]}"


def upsert_performance_restatements_job(spark, source_dir):
    raw = RawTables(spark, source_dir)
    store = TableStore.default(spark)
    return upsert_restatements(spark, raw.perf, store, _scoped("perf_current_by_month", source_dir))


def incremental_performance_refresh_job(spark, source_dir):
    raw = RawTables(spark, source_dir)
    store = TableStore.default(spark)
    return refresh_incrementally(spark, raw.perf, raw.conv, store, _scoped("perf_mart_by_month", source_dir))
