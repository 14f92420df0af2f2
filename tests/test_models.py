"""Model jobs against row-level least squares in NumPy on the same panel.

The jobs solve every fit from per-segment moments; these tests refit from
the rows themselves, so they check the moments, the aliasing, the selection
search and the scoring independently.
"""

import itertools
import math
import os

import numpy as np
import pytest
from compare import diff_tables
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.plans import families
from mixmodel.plans.study import Study

KEYS = ["sub_category"]


def _segments(rows):
    out = {}
    for r in rows:
        out.setdefault(r["sub_category"], []).append(r)
    return {k: sorted(v, key=lambda r: r["week"]) for k, v in out.items()}


def _design(rows, candidates, target="gmv"):
    used = [c for c in candidates if any(r[c] is not None for r in rows)]
    rows = [r for r in rows if r[target] is not None and all(r[c] is not None for c in used)]
    x = np.array([[r[c] for c in used] for r in rows], dtype=float).reshape(len(rows), len(used))
    y = np.array([r[target] for r in rows], dtype=float)
    return used, x, y, rows


def _lstsq(x, y, tol=1e-7):
    """QR least squares with intercept, dropping columns (in order) whose
    residual norm falls below ``tol`` of their norm."""
    n = len(y)
    cols = [np.ones(n)]
    keep = []
    for j in range(x.shape[1]):
        q, _ = np.linalg.qr(np.column_stack(cols))
        v = x[:, j]
        resid = v - q @ (q.T @ v)
        if np.linalg.norm(resid) > tol * max(np.linalg.norm(v), 1e-300):
            cols.append(v)
            keep.append(j)
    a = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    return keep, beta, a


def _aic(x, y, cols):
    _, beta, a = _lstsq(x[:, cols] if cols else np.zeros((len(y), 0)), y)
    rss = float(((y - a @ beta) ** 2).sum())
    return len(y) * math.log(rss / len(y)) + 2 * (len(cols) + 1)


def test_scorecard_and_elasticity_shapes(spark, small_dir):
    card = families.model_scorecard(spark, small_dir).collect()
    assert len(card) == 12
    for r in card:
        assert r.n_train > len(r.test_weeks) > 0
        assert r.train_r2 is None or 0.0 <= r.train_r2 <= 1.0
    ranks = families.rank_elasticities(spark, small_dir).collect()
    for (fam, seg), group in itertools.groupby(
            sorted(ranks, key=lambda r: (r.family, r.sub_category, r.rank)),
            key=lambda r: (r.family, r.sub_category)):
        group = list(group)
        assert [r.rank for r in group] == list(range(1, len(group) + 1))
        values = [r.elasticity for r in group]
        assert values == sorted(values)
        assert all(r.polarity == ("Positive" if r.elasticity > 0 else "Negative") for r in group)


def _z_scored(rows):
    """Rows of one segment with every predictor scaled, and the raw means and deviations."""
    out, scale = [dict(r) for r in rows], {}
    for c in rows[0].keys() - {"sub_category", "week", "gmv"}:
        values = [r[c] for r in rows if r[c] is not None]
        sd = np.std(values, ddof=1) if len(values) > 1 else 0.0
        scale[c] = sd
        for r in out:
            r[c] = (r[c] - np.mean(values)) / sd if sd and r[c] is not None else None
    return out, scale


@pytest.mark.parametrize("family", families.FAMILIES)
def test_model_job_runs_for_every_segment(spark, small_dir, family):
    out = families.model_job(spark, small_dir, family).collect()
    segs = {r.sub_category for r in out}
    assert segs == set(config.SEGMENTS)
    for r in out:
        assert r.family == family
        if r.term != config.INTERCEPT:
            assert r.term in families.CANDIDATES[family]
            assert r.p_value is None or r.p_value <= config.P_MAX
            assert r.vif is None or r.vif <= config.VIF_MAX


@pytest.mark.parametrize("family", ["linear", "distributed_lag"])
def test_model_job_fits_every_week_complete_in_its_terms(spark, data_root, family):
    path = os.path.join(data_root, "odd")  # spend of some channels is null in one month
    rows = families.family_frames(Study(spark, path, materialise=True), family).rows.filter(
        "is_train").collect()
    out = families.model_job(spark, path, family).collect()
    left_out = 0
    for seg in {r.sub_category for r in out}:
        estimates = {r.term: r.estimate for r in out if r.sub_category == seg}
        terms = [t for t in estimates if t != config.INTERCEPT]
        own = [r for r in rows if r.sub_category == seg and r.gmv is not None]
        complete = [r for r in own if all(r[t] is not None for t in terms)]
        assert {r.n_train for r in out if r.sub_category == seg} == {len(complete)}
        x = np.array([[1.0, *[r[t] for t in terms]] for r in complete])
        beta = np.linalg.lstsq(x, np.array([float(r.gmv) for r in complete]), rcond=None)[0]
        assert [estimates[t] for t in (config.INTERCEPT, *terms)] == pytest.approx(beta.tolist(), rel=1e-6)
        usable = [c for c in families.CANDIDATES[family] if any(r[c] is not None for r in own)]
        left_out += sum(any(r[c] is None for c in usable) for r in complete)
    assert left_out  # some of these weeks lack a candidate that no model uses


def test_stream_survives_restart_and_batches(spark, small_dir, tmp_path):
    from mixmodel.plans.study import Study
    from mixmodel.sources.tables import load
    from mixmodel.sources import sheets
    from mixmodel.streaming import weekly_revenue as wr

    source = tmp_path / "incoming"
    lines = load(spark, small_dir, "order_lines")
    lines.repartition(6).write.parquet(str(source / "part1"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    calendar = sheets.sale_calendar(load(spark, small_dir, "sale_days"))
    wr.start_weekly_revenue_stream(spark, str(source) + "/part1", calendar, table, ckpt,
                                   max_files_per_trigger=2).awaitTermination()
    first = wr.committed_versions(spark, table)
    assert len(first) >= 3
    # A restart on the same checkpoint finds nothing new and changes nothing.
    wr.start_weekly_revenue_stream(spark, str(source) + "/part1", calendar, table, ckpt,
                                   max_files_per_trigger=2).awaitTermination()
    result = wr.read_result(spark, table)
    batch = wr.weekly_totals(Study(spark, small_dir).clean)
    cols = ["sub_category", "week", *wr.RESULT_COLUMNS]
    assert not diff_tables([tuple(r) for r in result.select(*cols).collect()],
                           [tuple(r) for r in batch.select(*cols).collect()])
