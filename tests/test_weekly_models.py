"""Weekly model jobs against direct fits in NumPy on the same panel, and their laws."""

import numpy as np
import pytest

from mixmodel import config
from mixmodel.operators import weekly_models
from mixmodel.plans import families, weekly_models as jobs
from mixmodel.plans.study import Study


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    """The lag panel's weeks per sub-category."""
    out = {}
    for r in sorted(Study(spark, data_dir).lag_panel.collect(), key=lambda r: r.week):
        out.setdefault(r.sub_category, []).append(r.asDict())
    return out


def columns(weeks, names):
    return np.array([[np.nan if r[c] is None else r[c] for c in names] for r in weeks], dtype=float)


def scaled(x):
    return (x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0, ddof=1)


def refit(x, y):
    """Intercept and slopes; 0 for a column that depends on earlier ones."""
    keep = []
    for j in range(x.shape[1]):
        a = np.column_stack([np.ones(len(y)), x[:, keep]])
        rest = x[:, j] - a @ np.linalg.lstsq(a, x[:, j], rcond=None)[0]
        if np.linalg.norm(rest) > 1e-5 * np.linalg.norm(x[:, j]):
            keep.append(j)
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x[:, keep]]), y, rcond=None)[0]
    slopes = np.zeros(x.shape[1])
    slopes[keep] = beta[1:]
    return beta[0], slopes


def test_contributions_add_up_and_follow_direct_fits(spark, data_dir, panel):
    found = {}
    for r in jobs.revenue_decomposition(spark, data_dir).collect():
        found.setdefault((r.family, r.sub_category), {})[r.week, r.term] = r.contribution
    assert set(found) == {(f, s) for f in jobs.EXPLAINED_FAMILIES for s in panel}
    for (family, segment), parts in found.items():
        weeks, names = panel[segment], families.FINAL_MODELS[family][segment]
        x, y = scaled(columns(weeks, names)), columns(weeks, ["gmv"])[:, 0]
        complete = ~np.isnan(x).any(axis=1)
        intercept, slopes = refit(x[complete], y[complete])
        rest = 0.0
        for r, row, ok in zip(weeks, x, complete):
            own = {t: v for (w, t), v in parts.items() if w == r["week"]}
            assert set(own) == {config.INTERCEPT, *names, "unexplained"}
            assert own[config.INTERCEPT] == pytest.approx(intercept, rel=1e-6)
            for c, slope, value in zip(names, slopes, row):
                assert own[c] == (None if np.isnan(value) else pytest.approx(slope * value, rel=1e-5, abs=1))
            if ok:
                assert sum(own.values()) == pytest.approx(r["gmv"])
                rest += own["unexplained"]
            else:
                assert own["unexplained"] is None
        assert rest == pytest.approx(0, abs=1e-6 * y.sum())


def test_fold_errors_are_those_of_refits(spark, data_dir, panel):
    rows = jobs.cross_validation_summary(spark, data_dir).collect()
    for family in families.LAG_FAMILIES:
        for segment, weeks in panel.items():
            folds = [r for r in rows if (r.family, r.sub_category) == (family, segment)]
            at = {r["week"]: i for i, r in enumerate(weeks)}
            x = scaled(columns(weeks, families.FINAL_MODELS[family][segment]))
            y = columns(weeks, ["gmv"])[:, 0]
            train = [at[w] for r in folds for w in r.fold_weeks]
            sizes = [len(r.fold_weeks) for r in folds]
            assert len(set(train)) == len(train) == len(weeks) * 4 // 5 and max(sizes) - min(sizes) <= 1
            complete = ~np.isnan(x).any(axis=1)
            for r in folds:
                own = [at[w] for w in r.fold_weeks if complete[at[w]]]
                rest = [i for i in train if complete[i] and i not in own]
                intercept, slopes = refit(x[rest], y[rest])
                squares = ((y[own] - intercept - x[own] @ slopes) ** 2).sum()
                assert (r.n, r.sum_squares) == (len(own), pytest.approx(squares, rel=1e-6))
                assert r.mean_square == pytest.approx(squares / len(own), rel=1e-6)
            pooled = sum(r.sum_squares for r in folds) / sum(r.n for r in folds)
            assert all(r.pooled_mean_square == pytest.approx(pooled) for r in folds)


def test_penalised_model_leaves_weeks_out(spark, data_dir, panel):
    found = {}
    for r in jobs.penalised_channel_model(spark, data_dir).collect():
        found.setdefault(r.sub_category, {})[r.term] = r
    for segment, weeks in panel.items():
        raw, y = columns(weeks, jobs.PENALISED_PREDICTORS), columns(weeks, ["gmv"])[:, 0]
        used = np.nanmax(raw, axis=0) > np.nanmin(raw, axis=0)
        raw = raw[:, used]
        x = scaled(raw)
        complete = ~np.isnan(x).any(axis=1)
        x, y, means = x[complete], y[complete], raw[complete].mean(axis=0)

        def ridge(x, y, penalty):
            a, b = x - x.mean(axis=0), y - y.mean()
            slopes = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ b)
            return y.mean() - x.mean(axis=0) @ slopes, slopes

        errors = {}
        for penalty in (0.1, 1, 10, 100, 1000):
            out = []
            for i in range(len(y)):
                intercept, slopes = ridge(np.delete(x, i, 0), np.delete(y, i), penalty)
                out.append(y[i] - intercept - x[i] @ slopes)
            errors[penalty] = np.sqrt(np.mean(np.square(out)))
        best = min(errors, key=errors.get)
        _, slopes = ridge(x, y, best)
        names = [c for c, u in zip(jobs.PENALISED_PREDICTORS, used) if u]
        assert set(found[segment]) == set(names)
        for c, slope, mean, sd in zip(names, slopes, means, np.nanstd(raw, axis=0, ddof=1)):
            r = found[segment][c]
            assert (r.penalty, r.loo_rmse) == (best, pytest.approx(errors[best]))
            assert r.estimate == pytest.approx(slope, rel=1e-6)
            assert r.elasticity == pytest.approx(slope / sd * mean / y.mean(), rel=1e-6)


def test_budget_goes_to_channels_that_pay(spark, data_dir, panel):
    found = {}
    for r in jobs.segment_budget_split(spark, data_dir).collect():
        found.setdefault(r.sub_category, {})[r.channel] = r
    for segment, weeks in panel.items():
        x, y = columns(weeks, jobs.BUDGET_PREDICTORS), columns(weeks, ["gmv"])[:, 0]
        x = x[:, ~np.isnan(x).all(axis=0)]
        complete = ~np.isnan(x).any(axis=1)
        mean = x[complete].mean(axis=0)
        _, slopes = refit(x[complete], y[complete])
        rows = [found[segment][c] for c in config.CHANNELS if c in found[segment]]
        assert [r.current_spend for r in rows] == pytest.approx(mean[1:].tolist())
        for r, slope, m in zip(rows, slopes[1:], mean[1:]):
            want = slope * m / y[complete].mean()
            assert r.elasticity == (pytest.approx(want, rel=1e-4, abs=1e-7) if slope else None)
            assert (r.favoured_spend > 0) == ((r.elasticity or 0) > 0)
        assert sum(r.favoured_spend for r in rows) == pytest.approx(sum(r.current_spend for r in rows))


def test_forecasts_know_only_earlier_weeks():
    rng = np.random.default_rng(4)
    y = rng.uniform(5, 9, 40)
    values = np.column_stack([y, [np.nan, *y[:-1]], rng.uniform(0, 1, (40, 2)) * 1e8])
    weeks = list(range(1, 41))
    found = weekly_models.rolling_forecasts(weeks, values, 27)
    assert [r["week"] for r in found] == weeks[26:]
    for r in found:
        i = r["week"] - 1
        intercept, slopes = refit(values[1:i, 1:], y[1:i])
        assert r["forecast"] == pytest.approx(intercept + values[i, 1:] @ slopes)
        assert (r["fitted_weeks"], r["actual"], r["naive_forecast"]) == (i - 1, y[i], y[i - 1])
    changed = values.copy()
    changed[35:] *= 3
    assert weekly_models.rolling_forecasts(weeks, changed, 27)[:8] == found[:8]


def test_backtest_covers_the_later_weeks(spark, data_dir, panel):
    found = jobs.revenue_forecast_backtest(spark, data_dir).collect()
    assert {(r.sub_category, r.week, r.actual) for r in found} == {
        (s, r["week"], r["gmv"]) for s, weeks in panel.items() for r in weeks[26:]}
    before = {(s, b["week"]): a["gmv"] for s, weeks in panel.items() for a, b in zip(weeks, weeks[1:])}
    assert all(r.naive_forecast == before[r.sub_category, r.week] and r.forecast is not None for r in found)


def test_saturated_segments_are_searched_and_told(spark, data_root):
    """The odd tables leave some sub-categories with as many terms as complete weeks."""
    rows = families.distributed_lag_model_job(spark, f"{data_root}/odd").collect()
    saturated = [r for r in rows if r.status == "saturated"]
    assert saturated and {r.status for r in rows} <= {"searched", "saturated"}
    assert all(r.n_after_aic <= r.n_train // config.WEEKS_PER_TERM and r.train_r2 < 1 for r in saturated)
    assert {r.status for r in families.linear_model_job(spark, f"{data_root}/odd").collect()} == {"searched"}


def family_values(family, weeks):
    """A final model's design for a segment: predictors and target."""
    names = families.FINAL_MODELS[family][weeks[0]["sub_category"]]
    x, y = columns(weeks, names), columns(weeks, ["gmv"])[:, 0]
    if family == "multiplicative":
        return names, np.log(np.where(x == 0, config.LOG_ZERO, x)), np.log(y)
    return names, scaled(x), y


def test_final_models_equal_direct_fits(spark, data_dir, panel):
    """Estimates, standard errors, fit on held-out weeks and elasticities."""
    fits, scores, effects = {}, {}, {}
    for r in families.final_model_fits(spark, data_dir).collect():
        fits.setdefault((r.family, r.sub_category), {})[r.term] = r
    for r in families.model_scorecard(spark, data_dir).collect():
        scores[r.family, r.sub_category] = r
    for r in families.elasticity(spark, data_dir).collect():
        effects[r.family, r.sub_category, r.term] = r
    assert set(fits) == set(scores) == {(f, s) for f in families.FAMILIES for s in panel}
    for (family, segment), terms in fits.items():
        weeks = panel[segment]
        names, x, y = family_values(family, weeks)
        at = {r["week"]: i for i, r in enumerate(weeks)}
        train = [at[w] for w in terms[config.INTERCEPT].train_weeks]
        intercept, slopes = refit(x[train], y[train])
        a = np.column_stack([np.ones(len(train)), x[train]])
        rest = y[train] - intercept - x[train] @ slopes
        errors = np.sqrt(np.diag(np.linalg.pinv(a.T @ a)) * (rest @ rest) / (len(train) - len(names) - 1))
        assert terms[config.INTERCEPT].estimate == pytest.approx(intercept, rel=1e-6)
        for c, slope, error in zip(names, slopes, errors[1:]):
            if slope:
                assert terms[c].estimate == pytest.approx(slope, rel=1e-6)
                assert terms[c].std_error == pytest.approx(error, rel=1e-6)
            else:
                assert terms[c].estimate is None
        score = scores[family, segment]
        about = y[train] - y[train].mean()
        assert score.train_r2 == pytest.approx(1 - rest @ rest / (about @ about))
        test = [at[w] for w in score.test_weeks]
        test = [i for i in test if not np.isnan(x[i]).any()]
        assert score.test_r2 == pytest.approx(np.corrcoef(y[test], x[test] @ slopes)[0, 1] ** 2, rel=1e-6)
        if family in families.LAG_FAMILIES:
            raw = columns(weeks, names)
            for j, (c, slope) in enumerate(zip(names, slopes)):
                effect = effects[family, segment, c]
                assert effect.elasticity == pytest.approx(
                    slope * x[train, j].mean() / y[train].mean(), rel=1e-6, abs=1e-12)
                assert effect.elasticity_raw == pytest.approx(
                    slope / np.nanstd(raw[:, j], ddof=1) * raw[train, j].mean() / y[train].mean(), rel=1e-6)
                assert effect.polarity == ("Positive" if effect.elasticity > 0 else "Negative")
