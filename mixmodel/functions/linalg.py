"""Least squares from one segment's moments.

A segment arrives as its row count ``n``, column means and the matrix of
centred cross-products ``C`` (column 0 is the target). Every fit, refit,
selection step and variance inflation factor of that segment is solved from
these p x p numbers, so hundreds of refits cost no pass over the rows.

Aliasing follows column order: a predictor whose residual, after the
intercept and the earlier accepted predictors, is below ``tol`` of its raw
squared norm is aliased and gets no coefficient.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from mixmodel import config
from mixmodel.functions.distributions import f_upper_p, t_two_sided_p


def unpack_upper(values, m: int) -> np.ndarray:
    """Rebuild a symmetric m x m matrix from its row-major upper triangle."""
    c = np.zeros((m, m))
    iu = np.triu_indices(m)
    c[iu] = np.asarray(values, dtype=float)
    return c + np.triu(c, 1).T


@dataclass
class Fit:
    terms: list[int]                 # accepted predictor indices (into the moment columns)
    beta: np.ndarray                 # slopes, aligned with terms
    intercept: float
    rss: float
    n: int
    tss: float
    xtx_inv: np.ndarray              # inverse centred cross-products of the terms
    means: np.ndarray = field(repr=False)

    @property
    def rank(self) -> int:
        return len(self.terms) + 1

    @property
    def df(self) -> int:
        return self.n - self.rank

    @property
    def sigma2(self) -> float | None:
        return self.rss / self.df if self.df > 0 else None

    @property
    def aic(self) -> float:
        if self.rss <= 0:
            return -math.inf
        return self.n * math.log(self.rss / self.n) + 2 * self.rank

    @property
    def r2(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r2(self) -> float | None:
        r2 = self.r2
        if r2 is None or self.df <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.df

    def std_errors(self) -> tuple[float | None, list[float | None]]:
        s2 = self.sigma2
        if s2 is None:
            return None, [None] * len(self.terms)
        xm = self.means[self.terms]
        se0 = math.sqrt(max(s2 * (1.0 / self.n + float(xm @ self.xtx_inv @ xm)), 0.0))
        return se0, [math.sqrt(max(s2 * self.xtx_inv[i, i], 0.0)) for i in range(len(self.terms))]

    def f_test(self) -> tuple[float | None, float | None]:
        k, s2 = self.rank - 1, self.sigma2
        if k <= 0 or s2 is None or s2 <= 0:
            return None, None
        f = ((self.tss - self.rss) / k) / s2
        return f, f_upper_p(f, k, self.df)


class SegmentMoments:
    """Moments of one segment: ``n``, ``means`` and centred cross-products."""

    def __init__(self, n: int, means, comoments, m: int):
        self.n = int(n)
        self.means = np.asarray(means, dtype=float)
        self.c = unpack_upper(comoments, m) if self.n > 1 else np.zeros((m, m))

    @staticmethod
    def from_rows(values: np.ndarray) -> SegmentMoments:
        """Moments of complete rows, one column per moment column."""
        out = SegmentMoments.__new__(SegmentMoments)
        out.n, width = values.shape
        out.means = values.mean(axis=0) if out.n else np.zeros(width)
        centred = values - out.means
        out.c = centred.T @ centred
        # Equal values have no spread, whatever rounding their mean leaves.
        same = (values == values[:1]).all(axis=0)
        out.c[same, :] = out.c[:, same] = 0.0
        return out

    @staticmethod
    def combine(parts: list[SegmentMoments]) -> SegmentMoments:
        """Pool disjoint row sets (parallel update of means and co-moments)."""
        parts = [p for p in parts if p.n > 0]
        out = SegmentMoments.__new__(SegmentMoments)
        n = sum(p.n for p in parts)
        means = sum(p.n * p.means for p in parts) / n
        c = np.zeros_like(parts[0].c)
        for p in parts:
            d = p.means - means
            c += p.c + p.n * np.outer(d, d)
        out.n, out.means, out.c = n, means, c
        return out

    # -- aliasing ---------------------------------------------------------
    def alias_scan(self, order: list[int], tol: float = config.ALIAS_TOLERANCE):
        """Walk predictors in order; return accepted indices and, for each
        aliased one, its weights on the intercept and earlier accepted ones."""
        accepted: list[int] = []
        aliased: dict[int, tuple[float, dict[int, float]]] = {}
        for j in order:
            raw = self.c[j, j] + self.n * self.means[j] ** 2
            if accepted:
                a = accepted
                caa = self.c[np.ix_(a, a)]
                caj = self.c[a, j]
                w = _solve_spd(caa, caj)
                resid = self.c[j, j] - float(caj @ w)
            else:
                w = np.zeros(0)
                resid = self.c[j, j]
            if raw <= 0 or resid <= tol * raw:
                w0 = self.means[j] - (float(w @ self.means[accepted]) if accepted else 0.0)
                aliased[j] = (w0, {k: float(wk) for k, wk in zip(accepted, w)})
            else:
                accepted.append(j)
        return accepted, aliased

    # -- fitting ----------------------------------------------------------
    def fit(self, terms: list[int], target: int = 0) -> Fit:
        terms = list(terms)
        tss = float(self.c[target, target])
        if terms:
            caa = self.c[np.ix_(terms, terms)]
            inv = _inverse_spd(caa)
            beta = inv @ self.c[terms, target]
            rss = tss - float(beta @ self.c[terms, target])
            intercept = self.means[target] - float(beta @ self.means[terms])
        else:
            inv = np.zeros((0, 0))
            beta = np.zeros(0)
            rss = tss
            intercept = float(self.means[target])
        # With as many coefficients as rows the fit interpolates: its residuals
        # are exactly zero, whatever rounding the subtraction above leaves.
        rss = 0.0 if self.n <= len(terms) + 1 else max(rss, 0.0)
        return Fit(terms, beta, float(intercept), rss, self.n, tss, inv, self.means)

    def vif(self, terms: list[int]) -> list[float | None]:
        """1 / (1 - R2_j) for each term regressed on the others."""
        if len(terms) < 2:
            return [None] * len(terms)
        caa = self.c[np.ix_(terms, terms)]
        d = np.sqrt(np.diag(caa))
        corr = caa / np.outer(d, d)
        inv = _inverse_spd(corr)
        return [float(v) for v in np.diag(inv)]


def _scaled(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.sqrt(np.clip(np.diag(a), 1e-300, None))
    return a / np.outer(d, d), d


def _inverse_spd(a: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive-definite matrix, solved on its
    correlation scale for conditioning."""
    if a.size == 0:
        return np.zeros((0, 0))
    s, d = _scaled(a)
    try:
        inv = np.linalg.inv(s)
    except np.linalg.LinAlgError:
        inv = np.linalg.pinv(s)
    return inv / np.outer(d, d)


def _solve_spd(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    s, d = _scaled(a)
    try:
        x = np.linalg.solve(s, b / d)
    except np.linalg.LinAlgError:
        x = np.linalg.lstsq(s, b / d, rcond=None)[0]
    return x / d


def z_scores(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns scaled by their mean and n - 1 deviation (NaN: missing), and the deviations.
    A constant column, or one with fewer than two values, is NaN throughout."""
    known = ~np.isnan(values)
    n = known.sum(axis=0)
    mean = np.where(known, values, 0).sum(axis=0) / np.maximum(n, 1)
    centred = values - mean
    sd = np.sqrt((np.where(known, centred, 0) ** 2).sum(axis=0) / np.maximum(n - 1, 1))
    low, high = np.where(known, values, np.inf).min(axis=0), np.where(known, values, -np.inf).max(axis=0)
    sd[(n < 2) | (low == high)] = np.nan
    return centred / sd, sd


def coefficient_table(fit: Fit, names: list[str], order: list[int],
                      aliased: dict[int, tuple]) -> list[dict]:
    """Rows for the intercept and every predictor in ``order``: estimate,
    standard error, t value, p-value; aliased terms carry nulls."""
    se0, ses = fit.std_errors()
    df = fit.df
    rows = [_coef_row(config.INTERCEPT, 0, fit.intercept, se0, df)]
    pos = {j: i for i, j in enumerate(fit.terms)}
    for k, j in enumerate(order, start=1):
        if j in pos:
            i = pos[j]
            rows.append(_coef_row(names[j], k, float(fit.beta[i]), ses[i], df))
        else:
            rows.append({"term": names[j], "term_order": k, "estimate": None,
                         "std_error": None, "t_value": None, "p_value": None})
    return rows


def _coef_row(term: str, order: int, est: float, se: float | None, df: int) -> dict:
    t = est / se if se not in (None, 0.0) else None
    p = t_two_sided_p(t, df) if t is not None and df > 0 else None
    return {"term": term, "term_order": order, "estimate": est,
            "std_error": se if df > 0 else None, "t_value": t, "p_value": p}


def stepwise(mom: SegmentMoments, start: list[int], target: int = 0,
             most: int | None = None) -> tuple[list[dict], list[int]]:
    """Greedy both-direction search by AIC from ``start`` (aliased terms
    already removed). Each step applies the single drop of a current term or
    re-add of a dropped one with the lowest AIC; ties go to the earlier
    candidate, drops before adds; stops when nothing lowers AIC.

    With ``most``, the search begins without predictors and never holds more
    than that: for segments whose full model would fit every week exactly."""
    current, dropped = (list(start), []) if most is None else ([], list(start))
    best = mom.fit(current, target).aic
    steps = [{"action": "start", "term": None, "aic": best, "n_terms": len(current)}]
    rank = {j: i for i, j in enumerate(start)}
    while True:
        choice = None
        for j in current:
            cand = [k for k in current if k != j]
            a = mom.fit(cand, target).aic
            if choice is None or a < choice[0]:
                choice = (a, "drop", j, cand)
        for j in sorted(dropped, key=rank.get) if most is None or len(current) < most else ():
            cand = sorted(current + [j], key=rank.get)
            a = mom.fit(cand, target).aic
            if choice is None or a < choice[0]:
                choice = (a, "add", j, cand)
        if choice is None or not choice[0] < best:
            break
        best, action, j, current = choice
        if action == "drop":
            dropped.append(j)
        else:
            dropped.remove(j)
        steps.append({"action": action, "term": j, "aic": best, "n_terms": len(current)})
    return steps, current


def search(mom: SegmentMoments, accepted: list[int]) -> tuple[list[dict], list[int], bool]:
    """The AIC search's steps and result, and whether the segment is saturated: with as many
    coefficients as weeks the full model fits exactly and no drop could improve it, so the
    search starts without predictors there."""
    saturated = len(accepted) + 1 >= mom.n
    steps, chosen = stepwise(mom, accepted, most=mom.n // config.WEEKS_PER_TERM if saturated else None)
    return steps, chosen, saturated


def backward_eliminate(mom: SegmentMoments, start: list[int], target: int = 0,
                       p_max: float = config.P_MAX, vif_max: float = config.VIF_MAX):
    """Drop the largest p-value above ``p_max``, else the largest VIF above
    ``vif_max``, one term at a time; ties go to the later candidate."""
    current = list(start)
    steps = []
    while current:
        fit = mom.fit(current, target)
        _, ses = fit.std_errors()
        pvals = []
        for i, j in enumerate(current):
            se = ses[i]
            t = fit.beta[i] / se if se not in (None, 0.0) else None
            pvals.append(t_two_sided_p(t, fit.df) if t is not None and fit.df > 0 else None)
        pick = _largest_above(current, pvals, p_max)
        reason = "p_value"
        if pick is None:
            pick = _largest_above(current, mom.vif(current), vif_max)
            reason = "vif"
        if pick is None:
            break
        j, value = pick
        current = [k for k in current if k != j]
        steps.append({"term": j, "reason": reason, "value": value, "n_terms": len(current)})
    return steps, current


def _largest_above(terms: list[int], values: list, limit: float):
    best = None
    for j, v in zip(terms, values):
        if v is None or not v > limit:
            continue
        if best is None or v >= best[1]:
            best = (j, float(v))
    return best
