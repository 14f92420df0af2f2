"""The four revenue-model families and their jobs.

Families share the weekly panel and differ in design:

- linear: revenue on the z-scored weekly panel;
- multiplicative: log revenue on the logged weekly panel (zeros replaced);
- koyck: revenue on the z-scored lag panel without lagged revenue;
- distributed_lag: the same with lagged revenue.

Every family splits each segment's weeks 80/20 by a seeded hash, fits on the
training weeks and scores the held-out weeks. The panels are checkpointed
once, so each job reads the order lines a single time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.operators import design, models, regression, weekly_models
from mixmodel.plans.study import Study

KEYS = list(config.SEGMENT_KEYS)
SEGMENT = KEYS[0]
TARGET = "gmv"
FAMILIES: tuple[str, ...] = ("linear", "multiplicative", "koyck", "distributed_lag")
LAG_FAMILIES: tuple[str, ...] = ("koyck", "distributed_lag")

LAG_PREDICTORS: tuple[str, ...] = tuple(
    c for c in config.LAG_PANEL_COLUMNS if c not in ("week", "gmv"))

# Candidate predictors searched by each family's model job.
CANDIDATES: dict[str, tuple[str, ...]] = {
    "linear": config.PANEL_PREDICTORS,
    "multiplicative": config.PANEL_PREDICTORS,
    "koyck": tuple(c for c in LAG_PREDICTORS if c != "gmv_lag1"),
    "distributed_lag": LAG_PREDICTORS,
}

# The study's final models: predictors per family and sub-category.
_LINEAR_TIERS = ("premium_product", "mass_product", "product_mrp")
FINAL_MODELS: dict[str, dict[str, tuple[str, ...]]] = {
    "linear": {
        "CameraAccessory": _LINEAR_TIERS,
        "GamingAccessory": ("mass_product", "aspiring_product", "promotion_off", "digital"),
        "HomeAudio": _LINEAR_TIERS,
    },
    "multiplicative": {
        "CameraAccessory": ("product_under_5000", "product_mrp", "promotion_off"),
        "GamingAccessory": ("product_under_5000", "sla", "promotion_off"),
        "HomeAudio": ("product_under_5000", "product_mrp", "promotion_off"),
    },
    "koyck": {
        "CameraAccessory": ("premium_product", "mass_product", "product_mrp",
                            "content_marketing", "sem", "radio_adstock", "other_adstock"),
        "GamingAccessory": ("mass_product", "aspiring_product"),
        "HomeAudio": ("premium_product", "mass_product", "product_mrp",
                      "product_procurement_sla", "promotion_off"),
    },
    "distributed_lag": {
        "CameraAccessory": _LINEAR_TIERS,
        "GamingAccessory": ("mass_product", "aspiring_product"),
        "HomeAudio": ("premium_product", "mass_product", "product_mrp", "promotion_off"),
    },
}


@dataclass
class FamilyFrames:
    family: str
    raw: DataFrame          # unscaled rows (keys, week, target, predictors)
    rows: DataFrame         # design rows with is_train
    predictors: tuple[str, ...]
    scaled: bool


def family_frames(study: Study, family: str,
                  predictors: tuple[str, ...] | None = None) -> FamilyFrames:
    """Design rows of one family with the seeded train/test split."""
    if family in LAG_FAMILIES:
        raw = study.lag_panel
        rows = design.standardize(raw, KEYS, LAG_PREDICTORS)
        scaled = True
    elif family == "linear":
        raw = study.panel
        rows = design.standardize(raw, KEYS)
        scaled = True
    elif family == "multiplicative":
        raw = study.panel
        rows = design.log_transform(raw, KEYS)
        scaled = False
    else:
        raise ValueError(f"unknown family {family!r}")
    rows = study.intermediates.keep(design.train_sample(rows, KEYS))
    return FamilyFrames(family, raw, rows, predictors or CANDIDATES[family], scaled)


def _allowed(spec: dict[str, tuple[str, ...]], predictors) -> dict[str, str]:
    """SQL condition per predictor: the segments whose final model uses it."""
    out = {}
    for c in predictors:
        names = [s for s, terms in spec.items() if c in terms]
        out[c] = (f"`{SEGMENT}` IN ({', '.join(repr(n) for n in names)})" if names else "false")
    return out


MODEL_KEYS = ["family", *KEYS]


def family_order(family: str) -> tuple[str, ...]:
    """A family's final-model predictors in first-use order over segments."""
    return tuple(dict.fromkeys(c for terms in FINAL_MODELS[family].values() for c in terms))


def merged_order(sequences) -> tuple[str, ...]:
    """One order of every name that keeps each sequence's own order (ties
    by first appearance). Aliasing walks predictors in order, so stacked
    models must see their predictors in the order they were specified."""
    names = list(dict.fromkeys(c for seq in sequences for c in seq))
    first = {c: i for i, c in enumerate(names)}
    after: dict[str, set] = {c: set() for c in names}
    waiting = dict.fromkeys(names, 0)
    for seq in sequences:
        for a, b in zip(seq, seq[1:]):
            if b not in after[a]:
                after[a].add(b)
                waiting[b] += 1
    ready = [c for c in names if waiting[c] == 0]
    out = []
    while ready:
        c = min(ready, key=first.get)
        ready.remove(c)
        out.append(c)
        for b in after[c]:
            waiting[b] -= 1
            if waiting[b] == 0:
                ready.append(b)
    if len(out) != len(names):
        raise ValueError("predictor orders of the stacked models disagree")
    return tuple(out)


@dataclass
class StackedFits:
    train: DataFrame                    # stacked training designs, keyed by MODEL_KEYS
    moments: DataFrame                  # one moment row per (family, segment)
    coefs: DataFrame                    # coefficient rows per (family, segment, term)
    order: tuple[str, ...]              # stacked predictor columns
    frames: dict[str, FamilyFrames]


def stacked_designs(study: Study, families: tuple[str, ...],
                    predictors: dict[str, tuple[str, ...]],
                    allowed: dict[str, dict[str, str]] | None = None
                    ) -> tuple[DataFrame, tuple[str, ...], dict[str, FamilyFrames]]:
    """Training designs of several families stacked into one frame.

    Each family's design (its own scaling, its own predictors, optionally
    restricted per segment by ``allowed``) is laid onto the merged predictor
    list -- absent columns as 0 and unused -- under a ``family`` key, so one
    moment aggregation and one solve serve every (family, segment) model.
    """
    allowed = allowed or {}
    frames = {f: family_frames(study, f) for f in families}
    order = merged_order([predictors[f] for f in families])
    parts = []
    for f in families:
        preds = predictors[f]
        train = regression.segment_design(
            frames[f].rows.filter("is_train"), KEYS, TARGET, preds, passthrough=("week",),
            allowed=allowed.get(f))
        pos = {c: i for i, c in enumerate(preds)}
        used = F.array(*[F.col("used")[pos[c]] if c in pos else F.lit(False) for c in order])
        parts.append(train.select(
            F.lit(f).alias("family"), *KEYS, "week", TARGET,
            *[F.col(c) if c in pos else F.lit(0.0).alias(c) for c in order],
            used.alias("used")))
    return study.intermediates.keep(_union(parts)), order, frames


def stacked_final_fits(study: Study, families: tuple[str, ...] = FAMILIES) -> StackedFits:
    """The final models of several families fitted in one pass."""
    keep = study.intermediates.keep
    orders = {f: family_order(f) for f in families}
    train, order, frames = stacked_designs(
        study, families, orders, {f: _allowed(FINAL_MODELS[f], orders[f]) for f in families})
    mom = keep(models.moments_for(train, MODEL_KEYS, TARGET, order))
    coefs = keep(models.fit_coefficients(train, MODEL_KEYS, TARGET, order, moments=mom))
    return StackedFits(train, mom, coefs, order, frames)


def stacked_test_rows(fits: StackedFits) -> DataFrame:
    """Held-out rows of every stacked family on the merged predictor list
    (columns a family lacks are null; its models never estimate them)."""
    parts = []
    for f, frames in fits.frames.items():
        test = frames.rows.filter(~F.col("is_train"))
        have = set(test.columns)
        parts.append(test.select(
            F.lit(f).alias("family"), *KEYS, "week", TARGET,
            *[F.col(c).cast("double") if c in have else F.lit(None).cast("double").alias(c)
              for c in fits.order]))
    return _union(parts)


def final_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error and p-value of every term of the twelve
    final models, with the training weeks each was fitted on."""
    study = Study(spark, data_dir, materialise=True)
    fits = stacked_final_fits(study)
    weeks = fits.train.groupBy(*MODEL_KEYS).agg(
        F.sort_array(F.collect_list("week")).alias("train_weeks"))
    out = fits.coefs.join(weeks, MODEL_KEYS).select(
        "family", *KEYS, "term", "estimate", "std_error", "p_value", "train_weeks")
    return study.intermediates.release(out)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training fit and hold-out accuracy of the twelve final models."""
    study = Study(spark, data_dir, materialise=True)
    fits = stacked_final_fits(study)
    stats = models.fit_statistics(fits.train, MODEL_KEYS, TARGET, fits.order,
                                  moments=fits.moments)
    test = stacked_test_rows(fits)
    scored = regression.predict(test, regression.coefficients_map(fits.coefs, MODEL_KEYS),
                                MODEL_KEYS, fits.order).withColumnRenamed(TARGET, "actual")
    ok = scored.filter(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    weeks = test.groupBy(*MODEL_KEYS).agg(
        F.sort_array(F.collect_list("week")).alias("test_weeks"))
    r2 = regression.correlation_r2(ok, MODEL_KEYS).select(*MODEL_KEYS,
                                                          F.col("r2").alias("test_r2"))
    out = stats.join(weeks, MODEL_KEYS, "left").join(r2, MODEL_KEYS, "left").select(
        "family", *KEYS, F.col("n").alias("n_train"), F.col("r2").alias("train_r2"),
        F.col("adj_r2").alias("train_adj_r2"), "test_weeks", "test_r2")
    return study.intermediates.release(out)


def elasticities(coefs: DataFrame, train: DataFrame, frames: FamilyFrames,
                 predictors: tuple) -> DataFrame:
    """Elasticity of each estimated term at the training means.

    ``elasticity`` is the estimate times the mean of the design column over
    the training rows, over mean training revenue; ``elasticity_raw`` undoes
    the scaling (estimate / sd times the unscaled mean), the figure to
    interpret. For the log-log family both equal the estimate.
    """
    terms = coefs.filter(F.col("term") != config.INTERCEPT).select(*KEYS, "term", "estimate")
    if not frames.scaled:
        return terms.select(*KEYS, "term", F.col("estimate").alias("elasticity"),
                            F.col("estimate").alias("elasticity_raw"))
    design_means = train.groupBy(*KEYS).agg(
        F.avg(TARGET).alias("mean_y"), *[F.avg(c).alias(c) for c in predictors])
    scaled = _unpivot(design_means, predictors, "mean_scaled", extra=["mean_y"])
    raw_train = frames.raw.join(train.select(*KEYS, "week"), KEYS + ["week"], "left_semi")
    raw = _unpivot(raw_train.groupBy(*KEYS).agg(*[F.avg(c).alias(c) for c in predictors]),
                   predictors, "mean_raw")
    sd = _unpivot(frames.raw.groupBy(*KEYS).agg(*[F.stddev_samp(c).alias(c) for c in predictors]),
                  predictors, "sd")
    joined = (terms.join(scaled, KEYS + ["term"], "left").join(raw, KEYS + ["term"], "left")
              .join(sd, KEYS + ["term"], "left"))
    return joined.select(
        *KEYS, "term",
        F.try_divide(F.col("estimate") * F.col("mean_scaled"), F.col("mean_y")).alias("elasticity"),
        F.try_divide(F.try_divide(F.col("estimate"), F.col("sd")) * F.col("mean_raw"),
                     F.col("mean_y")).alias("elasticity_raw"))


def polarity(e: str = "elasticity"):
    return F.when(F.col(e) > 0, F.lit("Positive")).otherwise(F.lit("Negative"))


def elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticities of the final lag-panel models, with their sign."""
    study = Study(spark, data_dir, materialise=True)
    fits = stacked_final_fits(study, LAG_FAMILIES)
    parts = []
    for family in LAG_FAMILIES:
        mine = F.col("family") == family
        e = elasticities(fits.coefs.filter(mine).drop("family"),
                         fits.train.filter(mine).drop("family"), fits.frames[family],
                         family_order(family))
        parts.append(e.select(F.lit(family).alias("family"), *KEYS, "term", "elasticity",
                              "elasticity_raw", polarity().alias("polarity")))
    return study.intermediates.release(_union(parts))


def rank_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final lag-panel model's terms from most negative to most
    positive elasticity."""
    e = elasticity(spark, data_dir)
    w = Window.partitionBy("family", *KEYS).orderBy(F.col("elasticity").asc_nulls_last(),
                                                    F.col("term"))
    return e.select("family", *KEYS, F.row_number().over(w).cast("int").alias("rank"), "term",
                    "elasticity", "polarity")


def split_and_drawn(panel: DataFrame) -> DataFrame:
    """The panel with its training weeks marked and ``draw``, the random order of
    weeks that deals out the folds."""
    draw = F.row_number().over(design.split_rank(KEYS, config.CV_SEED))
    return design.train_sample(panel, KEYS).withColumn("draw", draw)


def model_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Split, select, fit, score and explain one family's models.

    The plan reads the order lines once, builds the panel and solves each
    segment's weeks in one grouped step: the search by AIC, pruning, the final
    fit, its hold-out r2, its cross-validated mean squared error and its
    elasticities (``weekly_models.select_model``). One row per final term,
    model-level figures repeated on each row.
    """
    study = Study(spark, data_dir)
    panel = study.lag_panel if family in LAG_FAMILIES else study.panel
    scaled = family != "multiplicative"
    rows = split_and_drawn(panel if scaled else design.log_transform(panel, KEYS))
    names = CANDIDATES[family]

    def task(segment, weeks, values):
        return weekly_models.select_model(names, values[:, :-2], values[:, -2] == 1, values[:, -1], scaled)

    out = weekly_models.solve_weeks(rows, KEYS, [TARGET, *names, "is_train", "draw"], task,
                                    weekly_models.MODEL_SCHEMA)
    return out.select(
        F.lit(family).alias("family"), *KEYS, "term", "estimate", "std_error", "p_value", "vif",
        "elasticity", "elasticity_raw",
        F.when(F.col("term") != config.INTERCEPT, polarity()).alias("polarity"), "n_train", "train_r2",
        "train_adj_r2", "test_r2", "cv_mse", "n_candidates", "n_after_aic", "status")


def model_selection_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each family's model of each sub-category was reached.

    For the four model jobs, on the same training weeks and candidates: the
    aliased predictors set aside, every step of the AIC search and every
    pruning drop, one row per step, so an analyst can audit why a predictor
    is in or out of a final model. The families' designs are stacked, so one
    moment pass and one solve cover all of them.
    """
    study = Study(spark, data_dir, materialise=True)
    train, order, _ = stacked_designs(study, FAMILIES, CANDIDATES)
    trace = models.selection_trace(train, MODEL_KEYS, TARGET, order)
    return study.intermediates.release(trace.select(
        "family", *KEYS, "step", "stage", "action", "term", "criterion", "value", "n_terms",
        "is_final"))


def linear_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, "linear")


def multiplicative_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, "multiplicative")


def koyck_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, "koyck")


def distributed_lag_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, "distributed_lag")


def _unpivot(df: DataFrame, columns, name: str, extra=()) -> DataFrame:
    typed = df.selectExpr(*KEYS, *extra, *[f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in columns])
    return typed.unpivot([*KEYS, *extra], list(columns), "term", name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
