"""Multi-touch revenue attribution over each user's ordered touches.

A win at position n of a user's touches credits the n touches up to it.
Emitting every (win, touch) pair is quadratic in a user's history; instead each
touch's credit is a sum over the wins at or after it, which is the user's
total of a per-win term minus a running total. Both are streaming window
aggregates over the user's rows in (date, id) order, so the work is linear.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.numeric import exact_ratio, money


#: States of a journey that are no channel.
START, WON, LOST = ">start", ">won", ">lost"


def dedupe_conversions(conv: DataFrame) -> DataFrame:
    """The current version of each conversion: its latest-loaded row.

    Ties on loaded_at go to the greatest revenue, then type, date, campaign and user
    (NULL lowest), which is the order of ``max`` over a struct. Few rows share an id, so they are sorted once, after the
    shuffle, and not before it too.
    """
    latest = conv.filter(F.col("conversion_id").isNotNull()).repartition("conversion_id").groupBy("conversion_id").agg(
        F.max(F.struct(
            F.col("loaded_at").alias("loaded_at"),
            F.col("revenue").alias("revenue"),
            F.col("conversion_type").alias("conversion_type"),
            F.col("conversion_date").alias("conversion_date"),
            F.col("campaign_id").alias("campaign_id"),
            F.col("user_id").alias("user_id"),
        )).alias("r")
    )
    return latest.select(
        "conversion_id", "r.conversion_date", "r.campaign_id", "r.user_id", "r.conversion_type", "r.revenue",
        "r.loaded_at",
    )


def touches(current: DataFrame) -> DataFrame:
    """Attributable touches: current conversions with user, date and campaign all known.

    Adds ``position`` (1-based, in (date, id) order per user), ``is_win`` and
    ``win_revenue`` (revenue of a win, NULL as 0; 0 for other touches).
    """
    df = current.filter(
        F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull() & F.col("campaign_id").isNotNull()
    )
    order = Window.partitionBy("user_id").orderBy("conversion_date", "conversion_id")
    won = F.coalesce(F.col("conversion_type") == L.CLOSED_WON, F.lit(False))
    return df.select(
        "user_id", "conversion_id", "conversion_date", "campaign_id",
        F.row_number().over(order).cast("bigint").alias("position"),
        won.alias("is_win"),
        F.when(won, F.coalesce(F.col("revenue"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("win_revenue"),
    )


def _suffix_sums(df: DataFrame, terms: dict[str, F.Column], inclusive: bool) -> DataFrame:
    """Per user, sum of each term over this row and later rows (or only later rows)."""
    everything = Window.partitionBy("user_id")
    upto = Window.partitionBy("user_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    for name, term in terms.items():
        total = F.sum(term).over(everything)
        before = F.sum(term).over(upto) - (term if inclusive else F.lit(0.0))
        cols[name] = total - before
    return df.withColumns(cols)


def linear_credit(t: DataFrame) -> DataFrame:
    """Per touch: revenue and win shares under equal splits over each later win's touches."""
    n = F.col("position").cast("double")
    rev_term = F.when(F.col("is_win"), F.col("win_revenue") / n).otherwise(F.lit(0.0))
    win_term = F.when(F.col("is_win"), F.lit(1.0) / n).otherwise(F.lit(0.0))
    return _suffix_sums(t, {"credited_revenue": rev_term, "credited_wins": win_term}, inclusive=True)


def position_credit(t: DataFrame) -> DataFrame:
    """Per touch: U-shaped shares, 40% first, 40% last (the win), 20% over the middle touches.

    With n touches for a win: n = 1 gives the win all of it; n = 2 gives 0.5 each.
    A touch at position i receives its own win's last-touch share, the first-touch
    shares of every later win if i = 1, and middle shares 0.2 / (n - 2) of every
    later win otherwise.
    """
    n = F.col("position")
    win = F.col("is_win")
    own = F.when(n == 1, F.lit(1.0)).when(n == 2, F.lit(0.5)).otherwise(F.lit(0.4))
    first_share = F.when(n == 2, F.lit(0.5)).when(n >= 3, F.lit(0.4)).otherwise(F.lit(0.0))
    middle_share = F.when(n >= 3, F.lit(0.2) / (n - 2).cast("double")).otherwise(F.lit(0.0))
    terms = {
        "first_rev": F.when(win, first_share * F.col("win_revenue")).otherwise(F.lit(0.0)),
        "first_win": F.when(win, first_share).otherwise(F.lit(0.0)),
        "mid_rev": F.when(win, middle_share * F.col("win_revenue")).otherwise(F.lit(0.0)),
        "mid_win": F.when(win, middle_share).otherwise(F.lit(0.0)),
    }
    df = _suffix_sums(t, terms, inclusive=False)
    first = n == 1
    return df.withColumns({
        "credited_revenue": F.when(win, own * F.col("win_revenue")).otherwise(F.lit(0.0))
        + F.when(first, F.col("first_rev")).otherwise(F.col("mid_rev")),
        "credited_wins": F.when(win, own).otherwise(F.lit(0.0))
        + F.when(first, F.col("first_win")).otherwise(F.col("mid_win")),
    })


def _by_campaign(credit: DataFrame) -> DataFrame:
    """Sum shares per campaign; only touches that received credit make a campaign appear."""
    return credit.filter((F.col("credited_wins") > 0) | (F.col("credited_revenue") != 0)).groupBy("campaign_id").agg(
        F.sum("credited_revenue").alias("credited_revenue"),
        F.sum("credited_wins").alias("credited_wins"),
    )


def linear_attribution(current: DataFrame) -> DataFrame:
    return _by_campaign(linear_credit(touches(current)))


def position_attribution(current: DataFrame) -> DataFrame:
    return _by_campaign(position_credit(touches(current)))


def attribution_comparison(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Last-touch, linear and U-shaped revenue per campaign with its channel."""
    t = touches(current)
    last = t.filter(F.col("is_win")).groupBy("campaign_id").agg(
        F.sum(money("win_revenue")).cast("double").alias("last_touch_revenue")
    )
    lin = _by_campaign(linear_credit(t)).select("campaign_id", F.col("credited_revenue").alias("linear_revenue"))
    pos = _by_campaign(position_credit(t)).select("campaign_id", F.col("credited_revenue").alias("position_revenue"))
    df = last.join(lin, "campaign_id", "full").join(pos, "campaign_id", "full")
    df = df.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
    df = df.fillna(0.0, subset=["last_touch_revenue", "linear_revenue", "position_revenue"])
    return df.select(
        "campaign_id", "channel", "last_touch_revenue", "linear_revenue", "position_revenue",
        (F.col("linear_revenue") - F.col("last_touch_revenue")).alias("linear_minus_last_touch"),
    )


def account_attribution(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Linear attribution with touches grouped by company account instead of by user.

    ``accounts`` names the account of each user. A win credits every touch of the
    account up to it, so earlier touches by colleagues share the deal; a user without
    account stands alone. The linear credit per user comes along for comparison.
    """
    keyed = current.withColumn("_user", L.resolved_user_id(F.col("user_id")))
    owners = accounts.groupBy(L.resolved_user_id(F.col("user_id")).alias("_user")).agg(F.min("account_id").alias("account_id"))
    keyed = keyed.join(owners, "_user", "left")
    by_account = keyed.withColumn("user_id", F.coalesce(F.concat(F.lit("account "), F.col("account_id").cast("string")), F.col("_user"))).drop("_user", "account_id")
    acct = _by_campaign(linear_credit(touches(by_account))).select(
        "campaign_id", F.col("credited_revenue").alias("account_credited_revenue"),
        F.col("credited_wins").alias("account_credited_wins"),
    )
    user = linear_attribution(current).select(
        "campaign_id", F.col("credited_revenue").alias("user_credited_revenue"),
        F.col("credited_wins").alias("user_credited_wins"),
    )
    accounts = touches(by_account).groupBy("campaign_id").agg(
        F.countDistinct("user_id").cast("bigint").alias("accounts_touched")
    )
    out = acct.join(user, "campaign_id", "full").join(accounts, "campaign_id", "left")
    return out.fillna(0.0, subset=["account_credited_revenue", "account_credited_wins", "user_credited_revenue",
                                   "user_credited_wins"])


def channel_moves(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How often users move between states on their way to a win: origin, target, moves, wins and revenue (of moves to WON).

    States are channels (their normalised label after '=', or '' if unknown) and START, WON and LOST. A win ends a journey, and
    a user's next touch starts another one. There is one row for each pair of states, however many users there are.
    """
    channel = F.coalesce(F.concat(F.lit("="), L.normalize_label(F.col("channel"))), F.lit(""))
    labels = campaigns.filter(F.col("campaign_id").isNotNull()).select("campaign_id", channel.alias("state"))
    t = touches(current).join(labels, "campaign_id", "left").withColumn("state", F.coalesce("state", F.lit("")))
    order = Window.partitionBy("user_id").orderBy("position")
    begins = F.coalesce(F.lag("is_win").over(order), F.lit(True))
    ends = F.when(F.col("is_win"), F.lit(WON)).when(F.lead("position").over(order).isNull(), F.lit(LOST))
    moved = t.select("state", "win_revenue", F.when(begins, F.lit(START)).otherwise(F.lag("state").over(order)).alias("before"), ends.alias("end"))
    arrival = F.struct(F.col("before").alias("origin"), F.col("state").alias("target"), F.lit(0.0).alias("revenue"))
    ending = F.struct(F.col("state").alias("origin"), F.col("end").alias("target"), F.col("win_revenue").alias("revenue"))
    moves = moved.select(F.explode(F.array(arrival, ending)).alias("m")).select("m.*").filter(F.col("target").isNotNull())
    return moves.groupBy("origin", "target").agg(F.count(F.lit(1)).alias("moves"), F.sum(money("revenue")).cast("double").alias("revenue"))


def chance_of_win(moves: np.ndarray, removed: int | None = None) -> float:
    """The probability of a win from START; moves[i, j] counts moves from state i to j, of which the last two are LOST and WON.

    START is state 0. With a state removed, every move into it leads to LOST instead.
    """
    share = moves / np.maximum(moves.sum(axis=1, keepdims=True), 1)
    between, won = share[:, :-2].copy(), share[:, -1]
    if removed is not None:
        between[:, removed] = 0.0
    return float(np.linalg.solve(np.eye(len(between)) - between, won)[0])


def removal_effect_attribution(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Credits each channel by the share of wins that would be lost without it, by a Markov chain over all journeys."""
    spark = current.sparkSession
    rows = channel_moves(current, campaigns).collect()  # at most one row for each pair of channels
    states = [START, *sorted({r["target"] for r in rows} - {WON, LOST}), LOST, WON]
    at = {s: i for i, s in enumerate(states)}
    moves = np.zeros((len(states) - 2, len(states)))
    for r in rows:
        moves[at[r["origin"]], at[r["target"]]] = r["moves"]
    revenue, wins = (sum(r[c] for r in rows if r["target"] == WON) for c in ("revenue", "moves"))
    channels = states[1:-2]
    effects = [1 - chance_of_win(moves, i) / chance_of_win(moves) if wins else None for i in range(1, len(channels) + 1)]
    total = sum(effects) if wins else 1.0
    credit = [(c[1:] if c else None, e, (e or 0.0) / total * revenue, (e or 0.0) / total * wins) for c, e in zip(channels, effects)]
    return spark.createDataFrame(credit, "channel string, removal_effect double, credited_revenue double, credited_wins double")


def spend_lookback_attribution(perf: DataFrame, current: DataFrame, lookback_days: int = 56) -> DataFrame:
    """Credits each conversion to its campaign's latest day with spend, at most ``lookback_days`` earlier.

    ``perf`` has one row per campaign-day. Conversions are counted per campaign-day before they meet the spend days, so the
    window over a campaign holds two rows per calendar day at most, and no join is needed. Conversions without such a day are
    reported per campaign in a row without spend.
    """
    won = F.coalesce(F.col("conversion_type") == L.CLOSED_WON, F.lit(False))
    amount = F.sum(F.when(won, money(F.coalesce("revenue", F.lit(0.0)))).otherwise(F.lit(0).cast("decimal(18,2)")))
    dated = current.filter(F.col("conversion_date").isNotNull() & F.col("campaign_id").isNotNull())
    counted = dated.groupBy("campaign_id", F.col("conversion_date").alias("day")).agg(F.count(F.lit(1)).alias("conversions"), F.count_if(won).alias("closed_won_count"), amount.alias("revenue"))
    paid = perf.filter(F.col("spend") > 0).select("campaign_id", F.col("date").alias("day"), F.col("date").alias("spend_date"), "spend")
    upto = Window.partitionBy("campaign_id").orderBy("day", F.col("spend_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("spend_date", ignorenulls=True).over(upto)
    met = paid.unionByName(counted, allowMissingColumns=True).withColumn("latest", latest)
    credited = met.withColumn("spend_date", F.when(F.datediff("day", "latest") <= lookback_days, F.col("latest")))
    out = credited.groupBy("campaign_id", "spend_date").agg(F.max("spend").alias("spend"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("conversions", "closed_won_count", "revenue")))
    return out.select(
        "campaign_id", "spend_date", "spend", "conversions", "closed_won_count", F.col("revenue").cast("double").alias("revenue"),
        exact_ratio(money("spend"), F.col("closed_won_count").cast("decimal(18,0)"), 2).alias("cac"),
        exact_ratio(F.col("revenue").cast("decimal(20,2)"), money("spend"), 4).alias("roas"),
    )
