"""Acquisition cohorts: first touch per user, cohort ages, retention and lifetime value.

Only the per-user step and the lifecycle join see event-sized data. The
per-user pick is a partial aggregate (one row per user per map task leaves
each task), and the cohort windows run on (cohort, campaign, age) rows,
whose count is bounded by the calendar and the campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.dates import month_start, months_between_starts
from adpulse.functions.numeric import exact_ratio, money, r2, ratio

COHORT_KEYS = ["acquisition_cohort_month", "acquisition_campaign_id"]

LTV_MATRIX_COLUMNS = [
    "acquisition_cohort_month", "acquisition_channel", "cohort_age_month", "total_cohort_users",
    "active_users_in_period", "retention_rate_pct", "gross_period_revenue", "period_closed_won_revenue",
    "period_closed_won_count", "cumulative_cohort_revenue", "cumulative_per_user_ltv",
    "cumulative_closed_won_ltv_per_user",
]


def identified_events(conv: DataFrame) -> DataFrame:
    """Conversion rows that can be placed in a cohort: user and date both known."""
    return conv.filter(F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull())


def _first_event_key():
    """Sort key of a user's first event: date, id (NULL last), campaign (NULL last), stage (NULL last)."""
    return F.struct(
        F.col("conversion_date").alias("d"),
        F.col("conversion_id").isNull().alias("id_null"),
        F.col("conversion_id").alias("id"),
        F.col("campaign_id").isNull().alias("campaign_null"),
        F.col("campaign_id").alias("campaign"),
        F.col("conversion_type").isNull().alias("type_null"),
        F.col("conversion_type").alias("type"),
    )


def user_summary(conv: DataFrame) -> DataFrame:
    """One row per user: first event, first win date, wins and won revenue (NULL as 0).

    Every field is a partial aggregate, so a user holding a large share of the rows
    still sends one row per map task into the shuffle. Unused fields are pruned
    by the optimizer.
    """
    won = F.col("conversion_type") == L.CLOSED_WON
    agg = identified_events(conv).groupBy("user_id").agg(
        F.min(_first_event_key()).alias("first"),
        F.min(F.when(won, F.col("conversion_date"))).alias("first_win_date"),
        F.count_if(won).alias("closed_won_count"),
        F.sum(F.when(won, money(F.coalesce(F.col("revenue"), F.lit(0.0))))).alias("won_revenue_exact"),
        F.count_if(won & F.col("revenue").isNotNull()).alias("valued_wins"),
    )
    return agg.select(
        "user_id",
        F.col("first.d").alias("acquisition_date"),
        month_start(F.col("first.d")).alias("acquisition_cohort_month"),
        F.col("first.campaign").alias("acquisition_campaign_id"),
        F.col("first.type").alias("acquisition_conversion_type"),
        "first_win_date",
        "closed_won_count",
        "won_revenue_exact",
        "valued_wins",
    )


def user_acquisition(conv: DataFrame) -> DataFrame:
    """Each user's first conversion: date, cohort month, campaign and stage."""
    return user_summary(conv).select(
        "user_id", "acquisition_date", "acquisition_cohort_month", "acquisition_campaign_id",
        "acquisition_conversion_type",
    )


def cohort_lifecycle(conv: DataFrame, acq: DataFrame) -> DataFrame:
    """Every identified event tagged with its user's cohort and the cohort age in months.

    A shuffle join on user id; AQE splits an oversized user partition on the
    event side if one user carries a large share of the events.
    """
    events = identified_events(conv).select(
        "conversion_id", "conversion_date", "user_id", "conversion_type",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    tagged = events.join(
        acq.select("user_id", "acquisition_cohort_month", "acquisition_campaign_id", "acquisition_conversion_type"),
        "user_id", "inner",
    )
    return tagged.withColumn(
        "cohort_age_month", months_between_starts(F.col("conversion_date"), F.col("acquisition_cohort_month"))
    ).select(
        "conversion_id", "conversion_date", "user_id", "conversion_type", "revenue",
        "acquisition_cohort_month", "acquisition_campaign_id", "acquisition_conversion_type", "cohort_age_month",
    )


def cohort_sizes(acq: DataFrame) -> DataFrame:
    """Acquired users per cohort month and acquiring campaign (acq has one row per user)."""
    return acq.groupBy(*COHORT_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("total_cohort_users"))


def cohort_activity(lifecycle: DataFrame) -> DataFrame:
    """Active users, all revenue, won revenue and wins per cohort, campaign and age.

    Two plain aggregates instead of a distinct count: first per (cohort, campaign, age,
    user), which partial aggregation shrinks before the shuffle, then per (cohort,
    campaign, age), where each user row counts once. ``*_exact`` columns keep the
    decimal sums for the running totals.
    """
    won = F.col("conversion_type") == L.CLOSED_WON
    keys = [*COHORT_KEYS, "cohort_age_month"]
    per_user = lifecycle.groupBy(*keys, "user_id").agg(
        F.sum(money("revenue")).alias("gross"),
        F.sum(F.when(won, money("revenue"))).alias("won"),
        F.count_if(won).alias("wins"),
    )
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users_in_period"),
        F.sum("gross").alias("gross_exact"),
        F.coalesce(F.sum("won"), F.lit(0).cast("decimal(38,2)")).alias("won_exact"),
        F.sum("wins").cast("bigint").alias("period_closed_won_count"),
    ).withColumns({
        "gross_period_revenue": F.col("gross_exact").cast("double"),
        "period_closed_won_revenue": F.col("won_exact").cast("double"),
    })


def cohort_retention(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Active users as a share of the original cohort; a NULL campaign matches no size."""
    joined = activity.join(sizes, COHORT_KEYS, "left")
    return joined.withColumn(
        "retention_rate_pct", r2(ratio("active_users_in_period", "total_cohort_users") * 100)
    )


def cohort_ltv(retention: DataFrame) -> DataFrame:
    """Running revenue by age and its value per original cohort user, all and won revenue."""
    w = (
        Window.partitionBy(*COHORT_KEYS).orderBy("cohort_age_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_gross = F.sum("gross_exact").over(w).cast("double")
    run_won = F.sum("won_exact").over(w).cast("double")
    return retention.withColumns({
        "cumulative_cohort_revenue": r2(run_gross),
        "cumulative_per_user_ltv": r2(ratio(run_gross, "total_cohort_users")),
        "cumulative_closed_won_ltv_per_user": r2(ratio(run_won, "total_cohort_users")),
    })


def cohort_ltv_matrix(conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The 12-column cohort mart keyed by cohort month, acquiring channel and age."""
    acq = user_acquisition(conv)
    activity = cohort_activity(cohort_lifecycle(conv, acq))
    df = cohort_ltv(cohort_retention(activity, cohort_sizes(acq)))
    dim = campaigns.select(F.col("campaign_id").alias("acquisition_campaign_id"), F.col("channel").alias("acquisition_channel"))
    df = df.join(dim, "acquisition_campaign_id", "left")
    return df.withColumns({
        "gross_period_revenue": r2("gross_period_revenue"),
        "period_closed_won_revenue": r2("period_closed_won_revenue"),
    }).select(*LTV_MATRIX_COLUMNS)


def approx_cohort_sizes(acq: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate acquired users per cohort from mergeable HLL sketches.

    Small groups are counted exactly by the sketch's list mode; large ones stay within
    about 1% at the default precision.
    """
    return acq.groupBy(*COHORT_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("approx_cohort_users")
    )


def time_to_close(conv: DataFrame) -> DataFrame:
    """Per acquiring campaign: acquired users, won users, mean and longest days to first win."""
    users = user_summary(conv).withColumn(
        "days_to_close", F.datediff("first_win_date", "acquisition_date").cast("bigint")
    )
    return users.groupBy("acquisition_campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("acquired_users"),
        F.count("first_win_date").cast("bigint").alias("won_users"),
        F.avg("days_to_close").alias("avg_days_to_close"),
        F.max("days_to_close").alias("max_days_to_close"),
    )


def channel_win_rate(conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Share of acquired users reaching Closed Won per acquiring channel and cohort month.

    Users are counted per campaign before the channel is looked up, so a large campaign joins as a few rows.
    """
    counts = user_summary(conv).groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("acquired_users"),
        F.count("first_win_date").alias("won_users"),
        F.sum("won_revenue_exact").alias("won_revenue_exact"),
    )
    dim = campaigns.select(F.col("campaign_id").alias("acquisition_campaign_id"), F.col("channel").alias("acquisition_channel"))
    out = counts.join(dim, "acquisition_campaign_id", "left").groupBy("acquisition_channel", "acquisition_cohort_month").agg(
        F.sum("acquired_users").cast("bigint").alias("acquired_users"),
        F.sum("won_users").cast("bigint").alias("won_users"),
        F.coalesce(F.sum("won_revenue_exact"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("won_revenue"),
    )
    return out.select(
        "acquisition_channel", "acquisition_cohort_month", "acquired_users", "won_users",
        r2(ratio("won_users", "acquired_users") * 100).alias("win_rate_pct"), "won_revenue",
    )


def channel_when_acquired(acq: DataFrame, history: DataFrame) -> DataFrame:
    """Adds acquisition_channel: the acquiring campaign's latest known channel, normalised, on the acquisition date."""
    days = acq.select("acquisition_campaign_id", "acquisition_date").distinct()
    labels = history.filter(F.col("channel").isNotNull()).select(
        F.col("campaign_id").alias("acquisition_campaign_id"), "version", "channel", "valid_from")
    known = days.join(labels, "acquisition_campaign_id").filter(F.col("valid_from") <= F.col("acquisition_date"))
    known = known.groupBy("acquisition_campaign_id", "acquisition_date").agg(F.max_by("channel", "version").alias("channel"))
    found = acq.join(known, ["acquisition_campaign_id", "acquisition_date"], "left")
    return found.withColumn("acquisition_channel", L.normalize_label(F.col("channel"))).drop("channel")


def channel_ltv_as_acquired(conv: DataFrame, history: DataFrame) -> DataFrame:
    """Retention and lifetime value by cohort month and the channel that the campaign had when it acquired the user.

    Later relabelling of a campaign moves no user. An unknown channel is a cohort of its own. Every user is active at age
    0, so the active users of that age are the cohort's size.
    """
    acq = channel_when_acquired(user_acquisition(conv), history)
    # The cohort functions group by month and one more key; here that key is the channel.
    by_channel = acq.withColumn("acquisition_campaign_id", F.col("acquisition_channel"))
    activity = cohort_activity(cohort_lifecycle(conv, by_channel))
    size = F.max(F.when(F.col("cohort_age_month") == 0, F.col("active_users_in_period"))).over(Window.partitionBy(*COHORT_KEYS))
    df = cohort_ltv(activity.withColumn("total_cohort_users", size))
    return df.select(
        "acquisition_cohort_month",
        F.col("acquisition_campaign_id").alias("acquisition_channel"),
        "cohort_age_month",
        "total_cohort_users",
        F.col("active_users_in_period").alias("active_users"),
        r2(ratio("active_users_in_period", "total_cohort_users") * 100).alias("retention_rate_pct"),
        F.col("gross_period_revenue").alias("period_revenue"),
        F.col("cumulative_per_user_ltv").alias("cumulative_ltv"),
        F.col("cumulative_closed_won_ltv_per_user").alias("cumulative_closed_won_ltv"),
    )


def with_acquisition_channel(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Adds acquisition_channel, the normalised channel of acquisition_campaign_id; NULL if unknown."""
    labels = campaigns.select(F.col("campaign_id").alias("acquisition_campaign_id"), L.normalize_label(F.col("channel")).alias("acquisition_channel"))
    return rows.join(labels, "acquisition_campaign_id", "left")


def closing_curve(conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The share of acquired users who close within each number of days, per channel, by the Kaplan-Meier estimate.

    Users without a win are observed until the latest conversion of all and then leave, instead of counting as lost. Users are
    counted per campaign and day before the channel is looked up; the running figures see one row per channel and day.
    """
    last = identified_events(conv).agg(F.max("conversion_date")).first()[0]
    days = F.datediff(F.coalesce("first_win_date", F.lit(last).cast("date")), "acquisition_date").cast("bigint")
    counts = user_summary(conv).groupBy("acquisition_campaign_id", days.alias("days_since_acquisition")).agg(F.count(F.lit(1)).alias("leaving"), F.count("first_win_date").alias("closed"))
    daily = with_acquisition_channel(counts, campaigns).groupBy("acquisition_channel", "days_since_acquisition").agg(F.sum("leaving").alias("leaving"), F.sum("closed").alias("closed"))
    order = Window.partitionBy("acquisition_channel").orderBy("days_since_acquisition")
    risk = daily.withColumn("at_risk", F.sum("leaving").over(order.rowsBetween(0, Window.unboundedFollowing))).filter("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return risk.select("acquisition_channel", "days_since_acquisition", "at_risk", "closed", (1 - still_open).alias("closed_share"))


def funnel_progression(conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many users of each channel enter a funnel stage, move on from it and finally win, and how long the step takes.

    Each user becomes one row with the first date, and every date, of each stage, so stages are compared within the row.
    """
    stages = L.FUNNEL_STAGES
    dates = lambda stage: F.collect_set(F.when(F.col("conversion_type") == stage, F.col("conversion_date")))
    users = identified_events(conv).groupBy("user_id").agg(F.min(_first_event_key()).alias("first"), *(dates(s).alias(f"s{i}") for i, s in enumerate(stages)))

    def step(i: int):
        entered = F.array_min(f"s{i}")
        later = F.filter(F.flatten(F.array(*(F.col(f"s{j}") for j in range(i + 1, len(stages))))), lambda d: d >= entered) if i + 1 < len(stages) else F.array().cast("array<date>")
        won = F.exists(f"s{len(stages) - 1}", lambda d: d >= entered)
        return F.struct(F.lit(i).alias("nth"), F.lit(stages[i]).alias("stage"), entered.alias("entered"), F.array_min(later).alias("moved"), won.alias("won"))

    steps = users.select(F.col("first.campaign").alias("acquisition_campaign_id"), F.explode(F.array(*map(step, range(len(stages))))).alias("s")).filter(F.col("s.entered").isNotNull())
    counts = steps.groupBy("acquisition_campaign_id", "s.stage").agg(
        F.count(F.lit(1)).alias("entered_users"),
        F.count("s.moved").alias("progressed_users"),
        F.count_if("s.won").alias("won_users"),
        F.sum(F.datediff("s.moved", "s.entered")).alias("days"),
    )
    out = with_acquisition_channel(counts, campaigns).groupBy("acquisition_channel", "stage").agg(*(F.sum(c).alias(c) for c in ("entered_users", "progressed_users", "won_users", "days")))
    return out.select("acquisition_channel", "stage", "entered_users", "progressed_users", "won_users", ratio("days", "progressed_users").alias("avg_days_to_next"))


def acquisition_payback(conv: DataFrame, perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """What each channel's customers of an acquisition month cost and have earned, and when they had paid back the spend.

    ``perf`` has one row per campaign-day. Payback is the first cohort age by whose end won revenue has reached the spend.
    Revenue is summed per cohort, campaign and age before the channel is looked up.
    """
    keys = ["acquisition_cohort_month", "acquisition_channel"]
    users = user_summary(conv).groupBy(*COHORT_KEYS).agg(F.count(F.lit(1)).alias("acquired_users"), F.count("first_win_date").alias("won_customers"))
    spent = perf.groupBy(month_start(F.col("date")).alias("acquisition_cohort_month"), F.col("campaign_id").alias("acquisition_campaign_id")).agg(F.sum(money("spend")).alias("spend"))
    parts = with_acquisition_channel(users.unionByName(spent, allowMissingColumns=True), campaigns)
    cohorts = parts.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("spend", "acquired_users", "won_customers")))
    cohorts = cohorts.filter("acquired_users > 0 or spend > 0")

    wins = conv.filter(F.col("conversion_type") == L.CLOSED_WON)
    by_age = cohort_lifecycle(wins, user_acquisition(conv)).groupBy(*COHORT_KEYS, "cohort_age_month").agg(F.sum(money("revenue")).alias("won"))
    by_age = with_acquisition_channel(by_age, campaigns).groupBy(*keys, "cohort_age_month").agg(F.sum("won").alias("won"))
    upto = Window.partitionBy(*keys).orderBy("cohort_age_month").rowsBetween(Window.unboundedPreceding, 0)
    earned = by_age.withColumn("so_far", F.sum("won").over(upto)).groupBy(*keys).agg(F.sum("won").alias("won_revenue"), F.array_sort(F.collect_list(F.struct("cohort_age_month", "so_far"))).alias("ages"))
    same = (cohorts["acquisition_cohort_month"] == earned["acquisition_cohort_month"]) & cohorts["acquisition_channel"].eqNullSafe(earned["acquisition_channel"])
    df = cohorts.join(earned.select(*(F.col(k) for k in earned.columns)), same, "left").select(*(cohorts[c] for c in cohorts.columns), "won_revenue", "ages")
    spend, revenue = F.col("spend").cast("decimal(20,2)"), F.coalesce("won_revenue", F.lit(0)).cast("decimal(20,2)")
    paid = F.get(F.filter("ages", lambda a: a["so_far"] >= F.col("spend")), F.lit(0))["cohort_age_month"]
    costs = F.col("spend") > 0
    return df.select(
        *keys, spend.cast("double").alias("spend"), "acquired_users", "won_customers", revenue.cast("double").alias("won_revenue"),
        F.when(costs, exact_ratio(spend, F.col("won_customers").cast("decimal(18,0)"), 2)).alias("cac"),
        F.when(costs, exact_ratio(revenue, spend, 2)).alias("revenue_per_spend"),
        F.when(costs, paid).alias("payback_months"),
    )


def channel_sales_profile(conv: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per acquisition channel: win_rate (share of users who win), days_to_close (their mean) and deal_size (mean revenue of a win)."""
    days = F.sum(F.datediff("first_win_date", "acquisition_date")).alias("days")
    counts = user_summary(conv).groupBy("acquisition_campaign_id").agg(F.count(F.lit(1)).alias("users"), F.count("first_win_date").alias("winners"), days, *(F.sum(c).alias(c) for c in ("won_revenue_exact", "valued_wins")))
    sums = with_acquisition_channel(counts, campaigns).groupBy("acquisition_channel").agg(*(F.sum(c).alias(c) for c in counts.columns[1:]))
    return sums.select("acquisition_channel", ratio("winners", "users").alias("win_rate"), ratio("days", "winners").alias("days_to_close"), ratio("won_revenue_exact", "valued_wins").alias("deal_size"))
