"""The scheduled forecast run: retrain both models on current rows, forecast every spend plan, and publish all of it together.

Models, their quality and the daily forecasts are written as new table versions first. Readers go by the latest forecast
release, which names one version of each, so a run that fails leaves them on the previous ones.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import models as M
from adpulse.operators.attribution import dedupe_conversions
from adpulse.plans import modeling as MO
from adpulse.plans.restatements import merge_restatements
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore

RELEASES = "forecast_releases"


def published_forecast(store: TableStore) -> dict[str, str]:
    """The version of each table of the latest forecast; none before the first."""
    return {r["table_name"]: r["version"] for r in store.read(RELEASES).collect()} if store.exists(RELEASES) else {}


def plan_totals(plan: DataFrame, daily: DataFrame) -> DataFrame:
    """Per plan: planned spend, predicted revenue, mean predicted CAC, and whether no other plan is better in both."""
    spend = plan.groupBy("plan_id").agg(F.sum(F.coalesce("planned_spend", F.lit(0.0)).cast("decimal(18,2)")).cast("double").alias("planned_spend"))
    predicted = daily.groupBy("plan_id").agg(F.sum("predicted_revenue").alias("predicted_revenue"), F.avg("predicted_cac").alias("predicted_cac"))
    return M.efficient_plans(spend.join(predicted, "plan_id"))


def run_forecast(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    rows = {"forecast_performance": merge_restatements(None, raw.perf), "forecast_conversions": dedupe_conversions(raw.conv)}
    perf, conv = (store.read(name, store.write(df, name)) for name, df in rows.items())
    sets = MO.training_sets(spark, SimpleNamespace(perf=perf, conv=conv), store)
    specs = (MO.REVENUE, MO.CAC)
    fitted = [MO.fit(spec, sets[spec.name]) for spec in specs]
    versions = {spec.name: MO.save_model(spark, store, spec, f.model) for spec, f in zip(specs, fitted)}
    quality = reduce(DataFrame.unionByName, [MO.evaluation(f, spec).select(F.lit(spec.name).alias("model"), "*") for spec, f in zip(specs, fitted)])
    versions["forecast_quality"] = store.write(quality, "forecast_quality")
    versions["plan_forecast"] = store.write(M.score_spend_plan(raw.plan, *(f.model for f in fitted)), "plan_forecast")
    totals = plan_totals(raw.plan, store.read("plan_forecast", versions["plan_forecast"]))
    versions["plan_totals"] = store.write(totals, "plan_totals")
    store.write(spark.createDataFrame(list(versions.items()), "table_name string, version string").coalesce(1), RELEASES)
    return store.read("plan_totals", versions["plan_totals"]).select("plan_id", "planned_spend", "predicted_revenue", "predicted_cac", "is_efficient")


def publish_plan_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_forecast(spark, RawTables(spark, source_dir), TableStore.default(spark))
