"""A fitted marketing-mix model: carry-over, saturation and revenue effect of LinkedIn and Google spend.

Daily revenue is an intercept plus, for each channel, effect * a^shape / (a^shape + half_saturation^shape), where `a` is the
day's spend plus decay times the day before's `a`. For given decays and curves the rest is a linear least-squares problem with
effects of at least 0, so only six numbers are searched. Spark spreads a coarse grid of starts over the executors; each
task improves the best of its own, and the best of all wins. The series has one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANNELS = {"LinkedIn Ads": "spend_linkedin", "Google Ads": "spend_google"}
#: Bounds of decay, shape and half saturation, the last as a share of the channel's largest `a`.
LOW, HIGH = np.array([0.0, 0.5, 0.1]), np.array([0.95, 3.0, 1.0])
PARAMETERS = "channel string, decay double, shape double, half_saturation double, effect double, intercept double"


def carry_over(spend: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """`a` of every day (days x decays) for each decay."""
    out = np.empty((len(spend), len(decay)))
    last = np.zeros(len(decay))
    for t, x in enumerate(spend):
        out[t] = last = x + decay * last
    return out


def saturate(a: np.ndarray, shape: np.ndarray | float, half: np.ndarray | float) -> np.ndarray:
    """a^shape / (a^shape + half^shape), and 0 for a = 0."""
    with np.errstate(divide="ignore", over="ignore"):
        return 1 / (1 + (half / a) ** shape)


def responses(spend: np.ndarray, curves: np.ndarray) -> np.ndarray:
    """The saturated series (days x curves) of each (decay, shape, share of the largest a)."""
    a = carry_over(spend, curves[:, 0])
    top = a.max(axis=0)
    return saturate(a, curves[:, 1], np.where(top > 0, curves[:, 2] * top, 1.0))


def best_effects(first: np.ndarray, second: np.ndarray, revenue: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much of the squared revenue, and with which two effects, each pair of columns explains; all series are centred."""
    aa, bb, ab = (first**2).sum(axis=0), (second**2).sum(axis=0), (first * second).sum(axis=0)
    aa, bb, ab, ay, by = np.broadcast_arrays(aa, bb, ab, revenue @ first, revenue @ second)
    with np.errstate(divide="ignore", invalid="ignore"):
        det = aa * bb - ab**2
        both = np.where(det > 1e-12 * aa * bb, [(bb * ay - ab * by) / det, (aa * by - ab * ay) / det], -1.0)
        alone = np.where([aa > 0, bb > 0], np.maximum(0, [ay / aa, by / bb]), 0.0)
    gains = np.array([np.where((both >= 0).all(axis=0), both[0] * ay + both[1] * by, -1.0), alone[0] * ay, alone[1] * by])
    pick = gains.argmax(axis=0)
    return gains.max(axis=0), np.choose(pick, [both[0], alone[0], 0 * ay]), np.choose(pick, [both[1], 0 * ay, alone[1]])


def centred(x: np.ndarray) -> np.ndarray:
    return x - x.mean(axis=0)


def improve(start: np.ndarray, spends: np.ndarray, revenue: np.ndarray, steps: int = 120) -> tuple[float, np.ndarray]:
    """Moves one or two of the six numbers at a time while that explains more, in ever smaller steps."""
    low, high = np.tile(LOW, 2), np.tile(HIGH, 2)
    signs = np.array([(a, b) for a in (-1, 1) for b in (-1, 1)])
    moves = [s * np.eye(6)[i] for i in range(6) for s in (-1, 1)]
    moves += [s @ np.eye(6)[[i, j]] for i in range(6) for j in range(i) for s in signs]
    moves, size = np.array([np.zeros(6), *moves]), 0.1
    at = start
    for _ in range(steps):
        near = np.clip(at + size * moves * (high - low), low, high)
        gain = best_effects(*(centred(responses(x, near[:, k : k + 3])) for x, k in zip(spends, (0, 3))), revenue)[0]
        best = int(gain.argmax())
        if gain[best] > gain[0] * (1 + 1e-12):
            at = near[best]
        else:
            size /= 2
    return float(gain[0]), at


def grid() -> np.ndarray:
    """Coarse curves of one channel."""
    steps = [np.linspace(a, b, n) for a, b, n in zip(LOW, HIGH, (11, 6, 5))]
    return np.stack(np.meshgrid(*steps, indexing="ij"), axis=-1).reshape(-1, 3)


@dataclass
class MixModel:
    """Parameters by channel, as in PARAMETERS, and the share of revenue's variance explained on both sides of the split."""

    rows: list[tuple]
    r2_train: float | None
    r2_holdout: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, PARAMETERS)


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float | None:
    spread = (centred(actual) ** 2).sum() if len(actual) else 0.0
    return float(1 - ((actual - predicted) ** 2).sum() / spread) if spread > 0 else None


def fit_mix_model(mmm: DataFrame, train_share: float = 0.8, starts: int = 3) -> MixModel:
    """Fits on the earliest rows of the daily mix features; the latest ones only measure it.

    A missing spend counts as 0. A channel without spend in the fitted rows has effect 0 and null parameters. Without rows
    everything is null or 0.
    """
    spark = mmm.sparkSession
    series = mmm.filter(F.col("date").isNotNull()).orderBy("date").select(*(F.coalesce(F.col(c), F.lit(0.0)) for c in (*CHANNELS.values(), "total_revenue")))
    days = np.array([tuple(r) for r in series.collect()], float).reshape(-1, 3)  # one row per calendar day
    n = len(days) * int(round(train_share * 100)) // 100
    spends, revenue = days[:, :2].T, np.nan_to_num(days[:, 2])
    if not n:
        return MixModel([(c, None, None, None, 0.0, None) for c in CHANNELS], None, None)
    mean = revenue[:n].mean()
    curves, target, fitted = grid(), revenue[:n] - mean, spends[:, :n]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        second = centred(responses(fitted[1], curves))
        for batch in batches:
            found = []
            for i in batch["id"]:
                gain = best_effects(centred(responses(fitted[0], curves[i : i + 1])), second, target)[0]
                found.append((gain.max(), i, int(gain.argmax())))
            for _, i, j in sorted(found, reverse=True)[:starts]:
                gain, at = improve(np.concatenate([curves[i], curves[j]]), fitted, target)
                yield pd.DataFrame({"gain": [gain], "at": [at.tolist()]})

    tasks = spark.range(len(curves)).repartition(16, "id")
    best = tasks.mapInPandas(search, "gain double, at array<double>").agg(F.max(F.struct("gain", "at")).alias("b")).first()["b"]
    at = np.array(best["at"]).reshape(2, 1, 3)
    shaped = [responses(x, curve) for x, curve in zip(fitted, at)]
    _, *effects = best_effects(*map(centred, shaped), target)
    intercept = float(mean - sum(float(e[0]) * s.mean() for e, s in zip(effects, shaped)))
    rows, predicted = [], np.full(len(days), intercept)
    for channel, x, curve, effect in zip(CHANNELS, spends, at[:, 0], effects):
        a = carry_over(x, curve[:1])[:, 0]
        if not a[:n].any():
            rows.append((channel, None, None, None, 0.0, intercept))
            continue
        half = float(curve[2] * a[:n].max())
        rows.append((channel, float(curve[0]), float(curve[1]), half, float(effect[0]), intercept))
        predicted += effect[0] * saturate(a, curve[1], half)
    return MixModel(rows, r_squared(revenue[:n], predicted[:n]), r_squared(revenue[n:], predicted[n:]))


def best_split(spends: np.ndarray, model: list[tuple | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a plan's daily spend (2 channels x days): best spend, and revenue as planned and at best, of each channel.

    Revenue need not be concave, so the whole range of splits is tried first, then the neighbourhood of the best ones.
    """
    planned = spends.sum(axis=1)
    total = planned.sum()

    def revenue(share: np.ndarray) -> np.ndarray:
        """Of both channels (2 x splits), when the first one gets that share of the money."""
        out = np.zeros((2, len(share)))
        for c, (part, x) in enumerate(zip((share, 1 - share), spends)):
            if model[c] and planned[c] > 0:
                decay, shape, half, effect = model[c]
                a = carry_over(x, np.array([decay])) * (part * total / planned[c])
                out[c] = effect * saturate(a, shape, half).sum(axis=0)
        return out

    now = np.array([planned[0] / total if total > 0 else 0.0])
    if total <= 0 or (planned <= 0).any():
        return planned, revenue(now)[:, 0], revenue(now)[:, 0]
    share = np.concatenate([now, np.linspace(0, 1, 1001), np.geomspace(1e-7, 0.01, 200), 1 - np.geomspace(1e-7, 0.01, 200)])
    width = 1e-3
    for _ in range(6):
        best = share[np.argsort(-revenue(share).sum(axis=0), kind="stable")[:20]]
        share = np.concatenate([now, best, np.clip(best[:, None] + width * np.linspace(-1, 1, 21), 0, 1).reshape(-1)])
        width /= 10
    at = share[revenue(share).sum(axis=0).argmax()]
    return np.array([at * total, total - at * total]), revenue(now)[:, 0], revenue(np.array([at]))[:, 0]


def reallocate_spend(plan: DataFrame, parameters: DataFrame) -> DataFrame:
    """The division of each plan's LinkedIn and Google money that earns the most by the model, one row per plan and channel.

    Each channel's daily amounts are multiplied by one factor, so a channel without planned spend stays without. `plan` has one
    row per plan, day and channel; missing amounts count as 0. A plan is a bounded number of days, so one task handles it.
    """
    fitted = {r["channel"]: (r["decay"], r["shape"], r["half_saturation"], r["effect"]) for r in parameters.collect()}  # two rows
    names = list(CHANNELS)
    model = [fitted[c] if c in fitted and fitted[c][0] is not None else None for c in names]

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        daily = rows.pivot_table(index="plan_date", columns="channel", values="spend", aggfunc="sum").reindex(columns=names).fillna(0.0)
        best, before, after = best_split(daily.sort_index().to_numpy().T, model)
        out = pd.DataFrame({"plan_id": rows["plan_id"].iloc[0], "channel": names, "planned_spend": daily.sum().to_numpy(), "recommended_spend": best, "planned_revenue": before, "recommended_revenue": after})
        return out[out["channel"].isin(set(rows["channel"]))]

    rows = plan.filter(F.col("channel").isin(names)).select("plan_id", "plan_date", "channel", F.coalesce("planned_spend", F.lit(0.0)).alias("spend"))
    return rows.groupBy("plan_id").applyInPandas(divide, "plan_id long, channel string, planned_spend double, recommended_spend double, planned_revenue double, recommended_revenue double")
