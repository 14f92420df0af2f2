"""Tail probabilities of Student's t and Fisher's F distributions.

Both reduce to the regularised incomplete beta function, evaluated by its
hypergeometric series on the side of its argument where that converges fast. Pure Python; it runs on executors
inside the grouped model jobs, a few hundred calls per segment.
"""

from __future__ import annotations

import math


def _beta_series(a: float, b: float, x: float) -> float:
    """Hypergeometric series F(a + b, 1; a + 1; x): 1 plus the running products of
    x (a + b + k) / (a + 1 + k). All terms are positive, so nothing cancels."""
    total = term = 1.0
    k = 0
    while term > 1e-17 * total:
        term *= x * (a + b + k) / (a + 1.0 + k)
        total += term
        k += 1
    return total


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_series(a, b, x) / a
    return 1.0 - front * _beta_series(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, df1: float, df2: float) -> float | None:
    """P(F >= f) for Fisher's F with (df1, df2) degrees of freedom."""
    if f is None or df1 is None or df2 is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc_regularized(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def t_quantile(prob: float, df: float) -> float | None:
    """The ``prob`` quantile of Student's t (``0.5 < prob < 1``), by
    bisection on the two-sided tail: the q with P(|T| >= q) = 2 (1 - prob)."""
    if df is None or df <= 0 or not 0.5 < prob < 1.0:
        return None
    tail = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        lo, hi = hi, hi * 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * hi:
            break
    return 0.5 * (lo + hi)
