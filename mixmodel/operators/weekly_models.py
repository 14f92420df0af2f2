"""Models solved from one segment's weeks in a single executor step.

The weekly panel has one row per segment and week of the analysed period, so a
segment is a small table however many order lines lie behind it. ``solve_weeks``
hands that table to a task as a matrix (column 0 is the target, NaN stands for
null); selection, refits, folds and forecasts then need no further Spark stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions import linalg
from mixmodel.functions.linalg import Fit, SegmentMoments
from mixmodel.session import ship_package


def solve_weeks(rows: DataFrame, keys: Sequence[str], columns: Sequence[str | Column], task: Callable,
                schema: str, order: str = "week") -> DataFrame:
    """Rows of ``task(segment, weeks, values)`` per segment, with its keys in front.

    ``segment`` is the tuple of keys, ``weeks`` the segment's weeks in order and
    ``values`` one matrix row per week. The task returns dicts for ``schema``.
    """
    ship_package(rows.sparkSession)
    keys = list(keys)
    names = keys + [f.strip().split(" ")[0] for f in schema.split(", ")]

    def apply(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(order)
        segment = tuple(held[k].iloc[0] for k in keys)
        values = np.array(held["_values"].tolist(), dtype=float)
        records = [dict(zip(keys, segment)) | r for r in task(segment, held[order].tolist(), values)]
        return pd.DataFrame.from_records(records, columns=names)

    numbers = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns]
    types = dict(rows.dtypes)
    return rows.select(*keys, order, F.array(*numbers).alias("_values")).groupBy(*keys).applyInPandas(
        apply, ", ".join(f"`{k}` {types[k]}" for k in keys) + ", " + schema)


def known(values: np.ndarray, terms: Sequence[int]) -> np.ndarray:
    """Rows without a missing value in the target and ``terms``."""
    return ~np.isnan(values[:, [0, *terms]]).any(axis=1)


def usable(values: np.ndarray, terms: Sequence[int]) -> list[int]:
    """Terms with a value in some row; the others are left out of a segment's model."""
    return [j for j in terms if not np.isnan(values[:, j]).all()]


def fit_rows(values: np.ndarray, terms: list[int]) -> Fit:
    """Least squares on complete rows; aliased terms are left out of the fit's terms."""
    moments = SegmentMoments.from_rows(values)
    return moments.fit(moments.alias_scan(terms)[0])


def predict(fit: Fit, values: np.ndarray) -> np.ndarray:
    return fit.intercept + values[:, fit.terms] @ fit.beta


def scale(values: np.ndarray) -> np.ndarray:
    """The target as it is, the predictors z-scored."""
    return np.column_stack([values[:, 0], linalg.z_scores(values[:, 1:])[0]])


def deal_folds(draw: np.ndarray) -> np.ndarray:
    """Folds from 1, of sizes that differ by at most one, for weeks in random order ``draw``."""
    return np.argsort(np.argsort(draw)) % config.CV_FOLDS + 1


def mean_squares(values: np.ndarray, terms: list[int], fold: np.ndarray) -> dict[int, tuple[int, float]]:
    """Per fold the rows predicted by a fit on the other folds and their sum of squared errors.
    Rows with a missing value enter neither."""
    complete = known(values, terms)
    out = {}
    for k in np.unique(fold).tolist():
        own, rest = values[complete & (fold == k)], values[complete & (fold != k)]
        error = own[:, 0] - predict(fit_rows(rest, terms), own) if len(own) and len(rest) else np.empty(0)
        out[int(k)] = len(error), float(error @ error)
    return out


MODEL_SCHEMA = (
    "term string, estimate double, std_error double, p_value double, vif double, elasticity double, "
    "elasticity_raw double, n_train long, train_r2 double, train_adj_r2 double, test_r2 double, "
    "cv_mse double, n_candidates int, n_after_aic int, status string")


def select_model(names: Sequence[str], values: np.ndarray, is_train: np.ndarray, draw: np.ndarray,
                 scaled: bool) -> list[dict]:
    """Select, fit, score and explain one segment's model.

    ``draw`` orders the weeks at random for the folds. Predictors are z-scored
    first if ``scaled``. Selection runs on the training weeks complete in all
    candidates, everything after it on the weeks complete in the chosen terms.
    ``status`` is ``saturated`` where there are as many terms as weeks, so that
    the search had to start without predictors, else ``searched``.
    """
    raw, sd = values[:, 1:], np.ones(len(names))
    if scaled:
        z, sd = linalg.z_scores(raw)
        values = np.column_stack([values[:, 0], z])
    train = values[is_train]
    candidates = usable(train, range(1, len(names) + 1))
    moments = SegmentMoments.from_rows(train[known(train, candidates)])
    if not moments.n:
        return []
    accepted, _ = moments.alias_scan(candidates)
    _, after_aic, saturated = linalg.search(moments, accepted)
    _, chosen = linalg.backward_eliminate(moments, after_aic)

    complete = known(values, chosen)
    fitted, held_out = values[is_train & complete], values[~is_train & complete]
    moments = SegmentMoments.from_rows(fitted)
    accepted, aliased = moments.alias_scan(chosen)
    fit = moments.fit(accepted)
    test_r2 = None
    if len(held_out) > 1:
        pair = np.stack([held_out[:, 0], predict(fit, held_out)])
        if (np.ptp(pair, axis=1) > 0).all():
            test_r2 = float(np.corrcoef(pair)[0, 1] ** 2)
    folds = mean_squares(fitted, chosen, deal_folds(draw[is_train & complete])).values()
    n = sum(n for n, _ in folds)
    vif = dict(zip(accepted, moments.vif(accepted)))
    model = {"n_train": fit.n, "train_r2": fit.r2, "train_adj_r2": fit.adj_r2, "test_r2": test_r2,
             "cv_mse": sum(s for _, s in folds) / n if n else None, "n_candidates": len(candidates),
             "n_after_aic": len(after_aic), "status": "saturated" if saturated else "searched"}
    rows = linalg.coefficient_table(fit, ["", *names], chosen, aliased)
    revenue = fitted[:, 0].mean()
    for row, j in zip(rows, [0, *chosen]):
        row.update(model, vif=vif.get(j))
        if j and row["estimate"] is not None:
            row["elasticity"] = row["elasticity_raw"] = row["estimate"]
            if scaled:
                row["elasticity"] *= fitted[:, j].mean() / revenue
                row["elasticity_raw"] *= raw[is_train & complete, j - 1].mean() / sd[j - 1] / revenue
    return rows


def contributions(names: Sequence[str], weeks: list[int], values: np.ndarray) -> list[dict]:
    """What each z-scored predictor adds to each week's target, with the intercept and the rest.

    The parts of a week add up to its target. A missing value makes its own part
    and the rest missing; an aliased term adds nothing.
    """
    values = scale(values)
    terms = usable(values, range(1, len(names) + 1))
    complete = known(values, terms)
    if not complete.any():
        return []
    fit = fit_rows(values[complete], terms)
    slope = dict(zip(fit.terms, fit.beta))
    parts = {config.INTERCEPT: np.full(len(weeks), fit.intercept)}
    parts |= {names[j - 1]: values[:, j] * slope.get(j, 0.0) for j in terms}
    parts["unexplained"] = values[:, 0] - sum(parts.values())
    return [{"week": week, "term": term, "contribution": None if np.isnan(x) else float(x)}
            for term, part in parts.items() for week, x in zip(weeks, part)]


def penalised_fit(names: Sequence[str], values: np.ndarray, penalties: Sequence[float]) -> list[dict]:
    """All z-scored predictors at once under the penalty that predicts left-out weeks best.

    Leaving a week out needs no refit: its error is the residual over one minus
    its leverage.
    """
    z, sd = linalg.z_scores(values[:, 1:])
    scaled = np.column_stack([values[:, 0], z])
    terms = usable(scaled, range(1, len(names) + 1))
    complete = known(scaled, terms)
    rows = scaled[complete]
    if len(rows) < 2 or not terms:
        return []
    centred = rows - rows.mean(axis=0)
    y, x = centred[:, 0], centred[:, terms]
    tried = []
    for penalty in penalties:
        hat = np.linalg.solve(x.T @ x + penalty * np.eye(len(terms)), x.T)
        leverage = 1 / len(rows) + np.einsum("ij,ji->i", x, hat)
        error = float(np.sqrt(np.mean(((y - x @ (hat @ y)) / (1 - leverage)) ** 2)))
        tried.append((float(penalty), error, hat @ y))
    least = min(error for _, error, _ in tried)
    penalty, error, slopes = max((t for t in tried if t[1] <= least * (1 + 1e-9)), key=lambda t: t[0])
    revenue = rows[:, 0].mean()
    means = values[complete].mean(axis=0)
    return [{"term": names[j - 1], "estimate": float(b), "penalty": penalty, "loo_rmse": error,
             "elasticity": float(b / sd[j - 1] * means[j] / revenue) if revenue else None}
            for j, b in zip(terms, slopes)]


def split_budget(names: Sequence[str], values: np.ndarray, channels: Sequence[str]) -> list[dict]:
    """Present mean spend per channel, and the same budget in proportion to the channels' positive
    elasticities, which earns most if elasticities are constant."""
    terms = usable(values, range(1, len(names) + 1))
    rows = values[known(values, terms)]
    if not len(rows):
        return []
    fit = fit_rows(rows, terms)
    slope, mean = dict(zip(fit.terms, fit.beta)), rows.mean(axis=0)
    spend = {j: float(mean[j]) for j in terms if names[j - 1] in channels}
    elasticity = {j: float(slope[j] * s / mean[0]) if j in slope and mean[0] else None for j, s in spend.items()}
    gain = {j: max(e or 0.0, 0.0) for j, e in elasticity.items()}
    total = sum(gain.values())
    return [{"channel": names[j - 1], "elasticity": elasticity[j], "current_spend": s,
             "favoured_spend": sum(spend.values()) * gain[j] / total if total else None}
            for j, s in spend.items()]


def rolling_forecasts(weeks: list[int], values: np.ndarray, first: int) -> list[dict]:
    """Each week from the ``first`` on (counted from 1), forecast from the weeks before it alone.
    Column 1 holds the last week's target, which is also the naive forecast."""
    terms = list(range(1, values.shape[1]))
    out = []
    for i in range(first - 1, len(weeks)):
        past = values[:i][known(values[:i], terms)]
        forecast = predict(fit_rows(past, terms), values[i:i + 1])[0] if len(past) else np.nan
        out.append({"week": weeks[i], "fitted_weeks": len(past), "actual": float(values[i, 0]),
                    "forecast": None if np.isnan(forecast) else float(forecast),
                    "naive_forecast": None if np.isnan(values[i, 1]) else float(values[i, 1])})
    return out
