"""Rebuild the campaign dimension and the four marts in a fixed order, then check them.

Every table is replaced whole through the table store, so readers see either
the previous or the new version. Each write is tagged with the run id; a
restarted run with the same id skips tables it already committed and
completes the rest, and the mix mart is always built from the performance
mart as written by this run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators import cohorts as C
from adpulse.operators import mix as MX
from adpulse.operators import pacing as PC
from adpulse.operators import performance as P
from adpulse.operators import staging as S
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore, new_version

DIMENSION = "dim_campaigns"
PERFORMANCE = "fct_marketing_performance"
PACING = "fct_marketing_budget_pacing"
MIX = "fct_marketing_mmm_features"
COHORTS = "fct_cohort_ltv_matrix"
REFRESH_ORDER = [DIMENSION, PERFORMANCE, PACING, MIX, COHORTS]

COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failing_rows", T.LongType(), False),
    T.StructField("passed", T.BooleanType(), False),
])


class MartCheckFailed(RuntimeError):
    """At least one mart violates a stated law."""


def _builders(raw: RawTables, store: TableStore, versions: dict[str, str]):
    return {
        DIMENSION: lambda: S.campaign_dimension(raw.perf),
        PERFORMANCE: lambda: P.marketing_performance(raw.perf, raw.conv),
        PACING: lambda: PC.budget_pacing(raw.perf, raw.budgets),
        MIX: lambda: MX.mmm_features(store.read(PERFORMANCE, versions[PERFORMANCE])),
        COHORTS: lambda: C.cohort_ltv_matrix(raw.conv, store.read(DIMENSION, versions[DIMENSION])),
    }


def write_marts(raw: RawTables, store: TableStore, run_id: str | None = None) -> dict[str, str]:
    """Write the five tables in order (skipping ones this run already committed); return their versions."""
    run_id = run_id or new_version()
    versions: dict[str, str] = {}
    builders = _builders(raw, store, versions)
    for name in REFRESH_ORDER:
        committed = store.latest(name, tag=run_id)
        versions[name] = committed or store.write(builders[name](), name, tag=run_id)
    return versions


def refresh_marts(spark: SparkSession, raw: RawTables, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Write the marts and return their row counts, read back."""
    versions = write_marts(raw, store, run_id)
    counts = [(name, store.read(name, versions[name]).count()) for name in REFRESH_ORDER]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))


def mart_checks(spark: SparkSession, raw: RawTables, store: TableStore, versions: dict[str, str], fail: bool = True) -> DataFrame:
    """Check the given versions of the marts against their laws; raise ``MartCheckFailed`` if any fails."""
    checks = [
        ("mart_rows", store.read(PERFORMANCE, versions[PERFORMANCE]).agg(F.count(F.lit(1)).alias("n"))),
        ("raw_rows", raw.perf.agg(F.count(F.lit(1)).alias("n"))),
        ("dimension_unique", _duplicates(store.read(DIMENSION, versions[DIMENSION]), ["campaign_id"])),
        ("pacing_unique", _duplicates(store.read(PACING, versions[PACING]), ["date", "campaign_id", "channel"])),
        ("mix_unique", _duplicates(store.read(MIX, versions[MIX]), ["date"])),
        ("age0_retention", store.read(COHORTS, versions[COHORTS]).filter(
            (F.col("cohort_age_month") == 0) & F.col("retention_rate_pct").isNotNull()
            & (F.col("retention_rate_pct") != 100.0)).agg(F.count(F.lit(1)).alias("n"))),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("failing_rows")) for name, df in checks]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = {r["check_name"]: int(r["failing_rows"]) for r in union.collect()}
    rows["performance_row_count"] = abs(rows.pop("mart_rows") - rows.pop("raw_rows"))
    names = ["performance_row_count", "dimension_unique", "pacing_unique", "mix_unique", "age0_retention"]
    result = [(name, rows[name], rows[name] == 0) for name in names]
    failed = [name for name, n, ok in result if not ok]
    if fail and failed:
        raise MartCheckFailed(f"mart checks failed: {failed}")
    return spark.createDataFrame(result, CHECK_SCHEMA)


def refresh_marts_job(spark, source_dir):
    return refresh_marts(spark, RawTables(spark, source_dir), TableStore.default(spark))


def mart_checks_job(spark, source_dir):
    raw = RawTables(spark, source_dir)
    store = TableStore.default(spark)
    return mart_checks(spark, raw, store, write_marts(raw, store))
