"""Jobs that explain, check and plan revenue with models of each sub-category's weeks.

Each reads the order lines once, builds the weekly or lag panel and solves every
segment in one grouped step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions.dates import continuous_week
from mixmodel.operators import timeseries, weekly_models
from mixmodel.operators.joins import size_checked_broadcast
from mixmodel.plans.families import FINAL_MODELS, KEYS, LAG_FAMILIES, SEGMENT, TARGET, split_and_drawn
from mixmodel.plans.study import Study

EXPLAINED_FAMILIES = ("linear", *LAG_FAMILIES)
PENALISED_PREDICTORS = (*config.ADSTOCK_COLUMNS, "product_mrp", "promotion_off", "nps")
BUDGET_PREDICTORS = ("gmv_lag1", *config.CHANNELS)
FIRST_FORECAST = 27


def _final_models(families: Sequence[str], solve: Callable) -> tuple[list[str], Callable]:
    """The predictors of the families' final models, and a task that runs ``solve(names, weeks,
    values, others)`` for each family's model of a segment, on that model's columns."""
    names = list(dict.fromkeys(c for f in families for terms in FINAL_MODELS[f].values() for c in terms))

    def task(segment, weeks, values):
        for family in families:
            own = FINAL_MODELS[family].get(segment[0], ())
            columns = [0, *[names.index(c) + 1 for c in own]]
            for row in solve(own, weeks, values[:, columns], values[:, len(names) + 1:]):
                yield {"family": family} | row

    return names, task


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each driver of the final models moved every week's revenue from the average week.

    The models are fitted on all weeks; a week's contributions add up to its revenue."""
    names, task = _final_models(
        EXPLAINED_FAMILIES, lambda own, weeks, values, _: weekly_models.contributions(own, weeks, values))
    out = weekly_models.solve_weeks(Study(spark, data_dir).lag_panel, KEYS, [TARGET, *names], task,
                                    "family string, week int, term string, contribution double")
    return out.select("family", SEGMENT, "week", "term", "contribution")


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold validation error of the final lag-panel models on their training weeks."""
    def solve(own, weeks, values, others):
        train, draw = others[:, 0] == 1, others[:, 1]
        scaled = weekly_models.scale(values)
        terms = weekly_models.usable(scaled, range(1, len(own) + 1))
        fold = weekly_models.deal_folds(draw[train])
        errors = weekly_models.mean_squares(scaled[train], terms, fold)
        total = sum(n for n, _ in errors.values())
        pooled = sum(s for _, s in errors.values()) / total if total else None
        held = [w for w, t in zip(weeks, train) if t]
        for k, (n, squares) in errors.items():
            yield {"fold": k, "fold_weeks": [w for w, f in zip(held, fold) if f == k], "n": n,
                   "sum_squares": squares if n else None, "mean_square": squares / n if n else None,
                   "pooled_mean_square": pooled}

    names, task = _final_models(LAG_FAMILIES, solve)
    out = weekly_models.solve_weeks(
        split_and_drawn(Study(spark, data_dir).lag_panel), KEYS, [TARGET, *names, "is_train", "draw"], task,
        "family string, fold int, fold_weeks array<int>, n long, sum_squares double, mean_square double, "
        "pooled_mean_square double")
    return out.select("family", SEGMENT, "fold", "fold_weeks", "n", "sum_squares", "mean_square",
                      "pooled_mean_square")


def penalised_channel_model(spark: SparkSession, data_dir: str,
                            penalties: Sequence[float] = (0.1, 1, 10, 100, 1000)) -> DataFrame:
    """What every media channel adds to revenue, estimated together although channels move together."""
    def task(segment, weeks, values):
        return weekly_models.penalised_fit(PENALISED_PREDICTORS, values, penalties)

    out = weekly_models.solve_weeks(
        Study(spark, data_dir).lag_panel, KEYS, [TARGET, *PENALISED_PREDICTORS], task,
        "term string, estimate double, elasticity double, penalty double, loo_rmse double")
    return out.select(SEGMENT, "term", "estimate", "elasticity", "penalty", "loo_rmse")


def segment_budget_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sub-category's media budget as its channels' elasticities favour it, beside the present one."""
    def task(segment, weeks, values):
        return weekly_models.split_budget(BUDGET_PREDICTORS, values, config.CHANNELS)

    return weekly_models.solve_weeks(
        Study(spark, data_dir).lag_panel, KEYS, [TARGET, *BUDGET_PREDICTORS], task,
        "channel string, elasticity double, current_spend double, favoured_spend double")


def revenue_forecast_backtest(spark: SparkSession, data_dir: str, first: int = FIRST_FORECAST) -> DataFrame:
    """Next week's revenue foretold from last week's, the planned spend and the sale calendar."""
    study = Study(spark, data_dir)
    sales = size_checked_broadcast(
        study.calendar.groupBy(continuous_week("sale_date").alias("week")).agg(F.count(F.lit(1)).alias("sale_days")),
        row_bound=study.sheet_rows("sale_days"))
    panel = timeseries.lag_columns(study.panel, KEYS, [TARGET]).join(sales, "week", "left")
    spend = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in config.CHANNELS), F.lit(0.0))

    def task(segment, weeks, values):
        return weekly_models.rolling_forecasts(weeks, values, first)

    return weekly_models.solve_weeks(
        panel, KEYS, [TARGET, f"{TARGET}_lag1", spend, F.coalesce("sale_days", F.lit(0))], task,
        "week int, fitted_weeks long, actual double, forecast double, naive_forecast double")
