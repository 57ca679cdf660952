"""Train, save, evaluate, explain and apply the revenue and CAC models.

Each training set is written once to the table store and read back, so the
several passes a fit makes (split, means, cross-products, evaluation) read a
small stored table instead of recomputing the marts. A fitted model is saved
as a table of terms, coefficients and training means; scoring jobs load it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import labels as L
from adpulse.operators import cohorts as C
from adpulse.operators import mix as MX
from adpulse.operators import mix_model as MM
from adpulse.operators import models as M
from adpulse.operators import performance as P
from adpulse.operators import staging as S
from adpulse.sources.raw import RawTables
from adpulse.sources.store import TableStore

MODEL_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("coefficient", T.DoubleType(), True),
    T.StructField("train_mean", T.DoubleType(), True),
    T.StructField("n_train", T.LongType(), True),
])


@dataclass
class ModelSpec:
    name: str
    features: list[str]
    label: str
    order_col: str
    complete_first: bool = False  # whether rows with NULLs are left out before the split by time


REVENUE = ModelSpec("revenue_model", M.REVENUE_FEATURES, M.REVENUE_LABEL, "date", complete_first=True)
CAC = ModelSpec("cac_model", M.CAC_FEATURES, M.CAC_LABEL, "split_date")
CRM_CAC = ModelSpec("crm_cac_model", [*M.CAC_FEATURES, *M.SALES_FEATURES], M.CAC_LABEL, "split_date")
#: What the training sets need of the performance mart.
TRAINING_COLUMNS = ["date", "campaign_id", "channel", "spend", "impressions", "attributed_revenue", "is_paid_channel", "cac"]


@dataclass
class Fitted:
    model: M.LinearModel
    train: DataFrame
    holdout: DataFrame


def stored_performance(raw: RawTables, store: TableStore) -> DataFrame:
    """The columns of the performance mart that models need, computed once and read back several times."""
    return store.read("training_performance", store.write(P.marketing_performance(raw.perf, raw.conv).select(TRAINING_COLUMNS), "training_performance"))


def training_sets(spark: SparkSession, raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    """Build both training sets from the marts and store them; returns the stored frames."""
    fact = stored_performance(raw, store)
    mmm = MX.mmm_features(fact)
    out = {}
    for spec, df in ((REVENUE, M.revenue_training_set(mmm)), (CAC, M.cac_training_set(fact, mmm))):
        version = store.write(df, f"{spec.name}_training")
        out[spec.name] = store.read(f"{spec.name}_training", version)
    return out


def training_set(spark: SparkSession, raw: RawTables, store: TableStore, spec: ModelSpec) -> DataFrame:
    fact = stored_performance(raw, store)
    mmm = MX.mmm_features(fact)
    df = M.revenue_training_set(mmm) if spec is REVENUE else M.cac_training_set(fact, mmm)
    version = store.write(df, f"{spec.name}_training")
    return store.read(f"{spec.name}_training", version)


def fit(spec: ModelSpec, rows: DataFrame, eval_fraction: float = 0.2) -> Fitted:
    """Split by time and leave out rows with NULLs, in the order that the model asks for."""
    if spec.complete_first:
        rows = M.complete_rows(rows, spec.features, spec.label)
    train, holdout = (M.complete_rows(part, spec.features, spec.label) for part in M.split_rows(rows, spec.order_col, eval_fraction))
    return Fitted(M.fit_ols(train, spec.features, spec.label), train, holdout)


def save_model(spark: SparkSession, store: TableStore, spec: ModelSpec, model: M.LinearModel) -> str:
    rows = [("intercept", model.intercept, None, model.n_train)] + [
        (f, model.coefficients[f], float(model.means[f]), model.n_train) for f in spec.features
    ]
    return store.write(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), spec.name)


def load_model(store: TableStore, spec: ModelSpec, version: str | None = None) -> M.LinearModel:
    """The model of one version, by default the latest."""
    rows = store.read(spec.name, version).collect()
    coefs = [(r["term"], r["coefficient"]) for r in rows]
    means = {r["term"]: r["train_mean"] for r in rows if r["term"] != "intercept"}
    n_train = rows[0]["n_train"] if rows else 0
    return M.model_from_rows(coefs, spec.features, means, n_train)


def train(spark: SparkSession, source_dir: str, spec: ModelSpec) -> Fitted:
    """Fit ``spec`` on the earliest rows of its training set and save the model."""
    store = TableStore.default(spark)
    fitted = fit(spec, training_set(spark, RawTables(spark, source_dir), store, spec))
    save_model(spark, store, spec, fitted.model)
    return fitted


def coefficients(spark: SparkSession, fitted: Fitted) -> DataFrame:
    return fitted.model.to_frame(spark)


def evaluation(fitted: Fitted, spec: ModelSpec) -> DataFrame:
    return M.evaluate_model(fitted.model, fitted.holdout, spec.label)


def explanation(fitted: Fitted) -> DataFrame:
    return M.explain_model(fitted.model, fitted.holdout)


def score_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train both models on the marts, save them, then score the spend plan with the saved models."""
    store = TableStore.default(spark)
    raw = RawTables(spark, source_dir)
    sets = training_sets(spark, raw, store)
    models = [load_model(store, spec, save_model(spark, store, spec, fit(spec, sets[spec.name]).model)) for spec in (REVENUE, CAC)]
    return M.score_spend_plan(raw.plan, *models)


def train_revenue_model(spark, source_dir):
    return coefficients(spark, train(spark, source_dir, REVENUE))


def train_cac_model(spark, source_dir):
    return coefficients(spark, train(spark, source_dir, CAC))


def evaluate_revenue_model(spark, source_dir):
    return evaluation(train(spark, source_dir, REVENUE), REVENUE)


def evaluate_cac_model(spark, source_dir):
    return evaluation(train(spark, source_dir, CAC), CAC)


def explain_revenue_model(spark, source_dir):
    return explanation(train(spark, source_dir, REVENUE))


def explain_cac_model(spark, source_dir):
    return explanation(train(spark, source_dir, CAC))


def score_spend_plan(spark, source_dir):
    return score_plan(spark, source_dir)


def fitted_mix(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Fits the marketing-mix model, saves its parameters and, beside them, how well it explains both sides of the split."""
    model = MM.fit_mix_model(MX.mmm_features(P.marketing_performance(raw.perf, raw.conv)))
    fit_of = spark.createDataFrame([(model.r2_train, model.r2_holdout)], "r2_train double, r2_holdout double")
    store.write(fit_of.coalesce(1), "marketing_mix_evaluation")
    return store.read("marketing_mix_model", store.write(model.to_frame(spark).coalesce(1), "marketing_mix_model"))


def fit_marketing_mix(spark, source_dir):
    return fitted_mix(spark, RawTables(spark, source_dir), TableStore.default(spark))


def reallocate_spend_plan(spark, source_dir):
    raw = RawTables(spark, source_dir)
    return MM.reallocate_spend(raw.plan, fitted_mix(spark, raw, TableStore.default(spark)))


def with_sales_profile(rows: DataFrame, conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Adds to CAC training rows what was known on the last training day of how their campaign's channel sells."""
    last = M.sequential_split(rows, CAC.order_col).filter("is_train").agg(F.max(CAC.order_col)).first()[0]
    known = conv.filter(F.unix_date("conversion_date") <= F.lit(last))
    channels = campaigns.select("campaign_id", L.normalize_label(F.col("channel")).alias("acquisition_channel"))
    profile = channels.join(C.channel_sales_profile(known, campaigns), "acquisition_channel").select("campaign_id", *M.SALES_FEATURES)
    return rows.join(profile, "campaign_id", "left")


def train_crm_cac_model(spark, source_dir):
    """Fits the CAC model with sales features, saves it, and reports how it does beside the plain one on the same held-out days."""
    raw, store = RawTables(spark, source_dir), TableStore.default(spark)
    fact = stored_performance(raw, store)
    rows = store.read("crm_cac_rows", store.write(M.cac_training_set(fact, MX.mmm_features(fact), keep=("campaign_id",)), "crm_cac_rows"))
    profiled = with_sales_profile(rows, raw.conv, S.campaign_dimension(raw.perf))
    profiled = store.read("crm_cac_training", store.write(profiled, "crm_cac_training"))
    fitted = {spec.name: (spec, fit(spec, profiled)) for spec in (CRM_CAC, CAC)}
    reports = [evaluation(f, spec).select(F.lit(name).alias("model"), "*") for name, (spec, f) in fitted.items()]
    store.write(reports[0].unionByName(reports[1]), "crm_cac_evaluation")
    model = fitted[CRM_CAC.name][1].model
    save_model(spark, store, CRM_CAC, model)
    return model.to_frame(spark)


def rolling_model_evaluation(spark, source_dir):
    """Both regressions, month by month, each time trained on what came before."""
    store = TableStore.default(spark)
    sets = training_sets(spark, RawTables(spark, source_dir), store)
    dates = {REVENUE.name: F.col("date"), CAC.name: F.date_from_unix_date(F.col("split_date").cast("int"))}
    parts = []
    for name, spec in (("revenue", REVENUE), ("cac", CAC)):
        rows = M.complete_rows(sets[spec.name], spec.features, spec.label)
        parts.append(M.rolling_evaluation(rows, spec.features, spec.label, dates[spec.name]).select(F.lit(name).alias("model"), "*"))
    return parts[0].unionByName(parts[1])
