"""One job per named query: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the raw feeds as ``<table>.parquet``. Jobs that publish a
table write it to the session's table store (under ``spark.sql.warehouse.dir``)
and return the table as read back, so the returned frame is what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.operators import attribution as A
from adpulse.operators import cohorts as C
from adpulse.operators import customers as CU
from adpulse.operators import history as H
from adpulse.operators import mix as MX
from adpulse.operators import models as M
from adpulse.operators import pacing as PC
from adpulse.operators import performance as P
from adpulse.operators import profiles as PR
from adpulse.operators import quality as Q
from adpulse.operators import reporting as R
from adpulse.operators import staging as S
from adpulse.plans.daily_refresh import daily_refresh
from adpulse.plans.forecast import publish_plan_forecast
from adpulse.plans.modeling import (
    evaluate_cac_model, evaluate_revenue_model, explain_cac_model, explain_revenue_model, fit_marketing_mix,
    reallocate_spend_plan, rolling_model_evaluation, score_spend_plan, train_cac_model, train_crm_cac_model,
    train_revenue_model,
)
from adpulse.plans.refresh import mart_checks_job as mart_checks
from adpulse.plans.refresh import refresh_marts_job as refresh_marts
from adpulse.plans.restatements import incremental_performance_refresh_job as incremental_performance_refresh
from adpulse.plans.restatements import upsert_performance_restatements_job as upsert_performance_restatements
from adpulse.plans.restatements import merge_restatements
from adpulse.sources import generate as G
from adpulse.sources import ingest as I
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    store = TableStore.default(spark)
    version = store.write(df, name)
    return store.read(name, version)


# Cleaning and dimension

def stage_performance(spark, source_dir):
    return S.stage_performance(_raw(spark, source_dir).perf)


def stage_conversions(spark, source_dir):
    return S.stage_conversions(_raw(spark, source_dir).conv)


def stage_crm_events(spark, source_dir):
    return S.stage_crm_events(_raw(spark, source_dir).crm)


def classify_channels(spark, source_dir):
    perf = _raw(spark, source_dir).perf.select("date", "campaign_id", "channel", "loaded_at")
    return S.classify_channels(perf)


def campaign_dimension(spark, source_dir):
    return _publish(spark, S.campaign_dimension(_raw(spark, source_dir).perf), "dim_campaigns")


# Performance

def daily_funnel(spark, source_dir):
    return P.daily_funnel(_raw(spark, source_dir).conv)


def attribute_last_touch(spark, source_dir):
    raw = _raw(spark, source_dir)
    return P.attribute_last_touch(raw.perf, P.daily_funnel(raw.conv))


def reconcile_spend(spark, source_dir):
    df = P.reconcile_spend(_raw(spark, source_dir).perf)
    return df.select("date", "campaign_id", "loaded_at", "platform_reported_spend", "analytical_spend",
                     "click_dropoff_volume")


def engagement_metrics(spark, source_dir):
    raw = _raw(spark, source_dir)
    df = P.engagement_metrics(P.attribute_last_touch(raw.perf, P.daily_funnel(raw.conv)))
    return df.select("date", "campaign_id", "loaded_at", "click_through_rate", "cost_per_click", "conversion_rate")


def acquisition_costs(spark, source_dir):
    raw = _raw(spark, source_dir)
    df = P.acquisition_costs(P.attribute_last_touch(raw.perf, P.daily_funnel(raw.conv)))
    return df.select("date", "campaign_id", "loaded_at", "cost_per_mql", "cost_per_demo", "cac", "roas")


def rolling_spend(spark, source_dir):
    df = P.rolling_spend(_raw(spark, source_dir).perf)
    return df.select("date", "campaign_id", "loaded_at",
                     F.coalesce(F.col("spend"), F.lit(0.0)).alias("analytical_spend"), "rolling_7day_avg_spend")


def marketing_performance(spark, source_dir):
    raw = _raw(spark, source_dir)
    return _publish(spark, P.marketing_performance(raw.perf, raw.conv), "fct_marketing_performance")


def orphan_conversions(spark, source_dir):
    raw = _raw(spark, source_dir)
    return R.orphan_conversions(raw.conv, raw.perf)


def campaign_scorecard(spark, source_dir):
    raw = _raw(spark, source_dir)
    return R.campaign_scorecard(P.marketing_performance(raw.perf, raw.conv), S.campaign_dimension(raw.perf))


def channel_monthly_summary(spark, source_dir):
    raw = _raw(spark, source_dir)
    return R.channel_monthly_summary(P.marketing_performance(raw.perf, raw.conv))


# Pacing

def daily_spend(spark, source_dir):
    return PC.daily_spend(_raw(spark, source_dir).perf).select(
        "date", "budget_month", "campaign_id", "channel", "daily_actual_spend")


def month_to_date_spend(spark, source_dir):
    df = PC.month_to_date_spend(PC.daily_spend(_raw(spark, source_dir).perf))
    return df.select("date", "budget_month", "campaign_id", "channel", "daily_actual_spend", "cumulative_mtd_spend",
                     "day_of_month", "total_days_in_month")


def budget_variance(spark, source_dir):
    raw = _raw(spark, source_dir)
    df = PC.budget_variance(PC.month_to_date_spend(PC.daily_spend(raw.perf)), raw.budgets)
    return df.select("date", "budget_month", "campaign_id", "channel", "cumulative_mtd_spend",
                     "target_linear_mtd_spend", "monthly_allocated_budget", "monthly_budget_burn_pct",
                     "budget_variance_amount")


def pacing_status(spark, source_dir):
    raw = _raw(spark, source_dir)
    df = PC.pacing_status(PC.budget_variance(PC.month_to_date_spend(PC.daily_spend(raw.perf)), raw.budgets))
    return df.select("date", "campaign_id", "channel", "channel_spend_type", "pacing_status_alert")


def budget_pacing(spark, source_dir):
    raw = _raw(spark, source_dir)
    return _publish(spark, PC.budget_pacing(raw.perf, raw.budgets), "fct_marketing_budget_pacing")


def missing_budgets(spark, source_dir):
    raw = _raw(spark, source_dir)
    return PC.missing_budgets(raw.perf, raw.budgets)


def weekday_pacing(spark, source_dir):
    raw = _raw(spark, source_dir)
    return PC.weekday_pacing(raw.perf, raw.budgets)


# Marketing mix

def _fact(raw: RawTables) -> DataFrame:
    return P.marketing_performance(raw.perf, raw.conv)


def channel_pivot(spark, source_dir):
    return MX.channel_pivot(_fact(_raw(spark, source_dir)))


def adstock(spark, source_dir):
    df = MX.adstock(MX.channel_pivot(_fact(_raw(spark, source_dir))))
    return df.select("date", "spend_linkedin", "spend_google", "adstock_spend_linkedin", "adstock_spend_google")


def mmm_features(spark, source_dir):
    return _publish(spark, MX.mmm_features(_fact(_raw(spark, source_dir))), "fct_marketing_mmm_features")


def long_adstock(spark, source_dir):
    return MX.long_adstock(MX.channel_pivot(_fact(_raw(spark, source_dir))))


def hill_saturation(spark, source_dir):
    return MX.hill_saturation(MX.mmm_features(_fact(_raw(spark, source_dir))))


# Cohorts

def user_acquisition(spark, source_dir):
    return C.user_acquisition(_raw(spark, source_dir).conv)


def cohort_lifecycle(spark, source_dir):
    conv = _raw(spark, source_dir).conv
    return C.cohort_lifecycle(conv, C.user_acquisition(conv))


def cohort_sizes(spark, source_dir):
    return C.cohort_sizes(C.user_acquisition(_raw(spark, source_dir).conv))


def _activity(conv: DataFrame) -> DataFrame:
    return C.cohort_activity(C.cohort_lifecycle(conv, C.user_acquisition(conv)))


def cohort_activity(spark, source_dir):
    df = _activity(_raw(spark, source_dir).conv)
    return df.select(*C.COHORT_KEYS, "cohort_age_month", "active_users_in_period", "gross_period_revenue",
                     "period_closed_won_revenue", "period_closed_won_count")


def cohort_retention(spark, source_dir):
    conv = _raw(spark, source_dir).conv
    df = C.cohort_retention(_activity(conv), C.cohort_sizes(C.user_acquisition(conv)))
    return df.select(*C.COHORT_KEYS, "cohort_age_month", "total_cohort_users", "active_users_in_period",
                     "retention_rate_pct")


def cohort_ltv(spark, source_dir):
    conv = _raw(spark, source_dir).conv
    df = C.cohort_ltv(C.cohort_retention(_activity(conv), C.cohort_sizes(C.user_acquisition(conv))))
    return df.select(*C.COHORT_KEYS, "cohort_age_month", "cumulative_cohort_revenue", "cumulative_per_user_ltv",
                     "cumulative_closed_won_ltv_per_user")


def cohort_ltv_matrix(spark, source_dir):
    raw = _raw(spark, source_dir)
    df = C.cohort_ltv_matrix(raw.conv, S.campaign_dimension(raw.perf))
    return _publish(spark, df, "fct_cohort_ltv_matrix")


def approx_cohort_sizes(spark, source_dir):
    return C.approx_cohort_sizes(C.user_acquisition(_raw(spark, source_dir).conv))


def time_to_close(spark, source_dir):
    return C.time_to_close(_raw(spark, source_dir).conv)


def channel_win_rate(spark, source_dir):
    raw = _raw(spark, source_dir)
    return C.channel_win_rate(raw.conv, S.campaign_dimension(raw.perf))


def channel_ltv_as_acquired(spark, source_dir):
    raw = _raw(spark, source_dir)
    return C.channel_ltv_as_acquired(raw.conv, H.campaign_history(raw.perf))


def closing_curve(spark, source_dir):
    raw = _raw(spark, source_dir)
    return C.closing_curve(A.dedupe_conversions(raw.conv), S.campaign_dimension(raw.perf))


def funnel_progression(spark, source_dir):
    raw = _raw(spark, source_dir)
    return C.funnel_progression(A.dedupe_conversions(raw.conv), S.campaign_dimension(raw.perf))


def acquisition_payback(spark, source_dir):
    raw = _raw(spark, source_dir)
    return C.acquisition_payback(A.dedupe_conversions(raw.conv), merge_restatements(None, raw.perf), S.campaign_dimension(raw.perf))


# Customers

def latest_customer_status(spark, source_dir):
    return CU.latest_customer_status(_raw(spark, source_dir).crm)


def mrr_by_status_month(spark, source_dir):
    return CU.mrr_by_status_month(_raw(spark, source_dir).crm)


def customer_profiles(spark, source_dir):
    raw = _raw(spark, source_dir)
    ids = _publish(spark, PR.user_id_map(raw.conv, raw.crm), "user_id_map")
    return PR.customer_profiles(ids, A.dedupe_conversions(raw.conv), raw.crm, raw.user_accounts)


def mrr_movements(spark, source_dir):
    return CU.mrr_movements(_raw(spark, source_dir).crm)


def customer_health_by_channel(spark, source_dir):
    raw = _raw(spark, source_dir)
    return CU.customer_health_by_channel(CU.latest_customer_status(raw.crm), C.user_acquisition(raw.conv),
                                         S.campaign_dimension(raw.perf))


# Attribution

def dedupe_conversions(spark, source_dir):
    return _publish(spark, A.dedupe_conversions(_raw(spark, source_dir).conv), "conversions_current")


def linear_attribution(spark, source_dir):
    return A.linear_attribution(A.dedupe_conversions(_raw(spark, source_dir).conv))


def position_attribution(spark, source_dir):
    return A.position_attribution(A.dedupe_conversions(_raw(spark, source_dir).conv))


def attribution_comparison(spark, source_dir):
    raw = _raw(spark, source_dir)
    return A.attribution_comparison(A.dedupe_conversions(raw.conv), S.campaign_dimension(raw.perf))


def account_attribution(spark, source_dir):
    return A.account_attribution(A.dedupe_conversions(_raw(spark, source_dir).conv), _raw(spark, source_dir).user_accounts)


def removal_effect_attribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return A.removal_effect_attribution(A.dedupe_conversions(raw.conv), S.campaign_dimension(raw.perf))


def spend_lookback_attribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return A.spend_lookback_attribution(merge_restatements(None, raw.perf), A.dedupe_conversions(raw.conv))


# Reporting and quality

def approx_deal_size_quantiles(spark, source_dir):
    raw = _raw(spark, source_dir)
    return R.approx_deal_size_quantiles(raw.conv, S.campaign_dimension(raw.perf))


def approx_campaign_reach(spark, source_dir):
    return R.approx_campaign_reach(_raw(spark, source_dir).conv)


def null_profile(spark, source_dir):
    raw = _raw(spark, source_dir)
    names = ["marketing_perf_raw", "conversion_raw", "crm_events_raw", "campaign_budgets_dim", "spend_plan"]
    return Q.null_profile({n: getattr(raw, n) for n in names})


def late_arrivals(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.late_arrivals({
        "marketing_perf_raw": (raw.perf, "date"),
        "conversion_raw": (raw.conv, "conversion_date"),
        "crm_events_raw": (raw.crm, "status_change_date"),
    })


def label_audit(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.label_audit({
        "marketing_perf_raw.channel": (raw.perf, "channel", L.KNOWN_CHANNELS),
        "conversion_raw.conversion_type": (raw.conv, "conversion_type", L.FUNNEL_STAGES),
        "crm_events_raw.customer_status": (raw.crm, "customer_status", L.KNOWN_STATUSES),
    })


def campaign_history(spark, source_dir):
    return H.campaign_history(_raw(spark, source_dir).perf)


# Models

def _mix(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    fact = _fact(raw)
    return fact, MX.mmm_features(fact)


def revenue_training_set(spark, source_dir):
    _, mmm = _mix(_raw(spark, source_dir))
    return M.revenue_training_set(mmm)


def cac_training_set(spark, source_dir):
    fact, mmm = _mix(_raw(spark, source_dir))
    return M.cac_training_set(fact, mmm)


def sequential_split(spark, source_dir):
    return M.sequential_split(cac_training_set(spark, source_dir), "split_date")



# Generators: names and types follow the given table, sizes and spans are the generators' own

def _like(df: DataFrame, table: DataFrame) -> DataFrame:
    types = dict(table.dtypes)
    return df.select(*[F.col(c).cast(types.get(c, t)).alias(c) for c, t in df.dtypes])


def generate_performance(spark, source_dir):
    return _publish(spark, _like(G.generate_performance(spark), _raw(spark, source_dir).perf), "marketing_perf_raw")


def generate_conversions(spark, source_dir):
    return _publish(spark, _like(G.generate_conversions(spark), _raw(spark, source_dir).conv), "conversion_raw")


def generate_crm_events(spark, source_dir):
    return _publish(spark, _like(G.generate_crm_events(spark), _raw(spark, source_dir).crm), "crm_events_raw")


def generate_budgets(spark, source_dir):
    return _publish(spark, _like(G.generate_budgets(spark), _raw(spark, source_dir).budgets), "campaign_budgets_dim")


# Landing

def ingest_performance(spark, source_dir):
    return I.ingest(spark, source_dir, "marketing_perf_raw", TableStore.default(spark))


def ingest_conversions(spark, source_dir):
    return I.ingest(spark, source_dir, "conversion_raw", TableStore.default(spark))


def ingest_crm_events(spark, source_dir):
    return I.ingest(spark, source_dir, "crm_events_raw", TableStore.default(spark))


def ingest_budgets(spark, source_dir):
    return I.ingest(spark, source_dir, "campaign_budgets_dim", TableStore.default(spark), target="campaign_budgets_dim")


def events_milestone_pacing(spark, source_dir):
    raw = _raw(spark, source_dir)
    return PC.events_milestone_pacing(raw.perf, raw.budgets, raw.event_milestones)
