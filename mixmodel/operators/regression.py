"""Grouped least squares: Spark aggregates moments, executors solve them.

``segment_design`` marks which predictors a segment can use (not null for
the whole segment) and keeps rows complete in those. ``partial_moments``
reduces each segment (or segment and fold) to its count, means and centred
cross-products within each input partition; that pass scales with rows and
needs no shuffle. ``solve_segments`` then pools a segment's partials and
solves them with NumPy in one grouped step; when several solves share the
same moments, ``segment_moments`` pools them once and ``run_segments``
solves each pooled row in ``mapInPandas``. A grouped step holds at most one
partial per input partition: no segment's rows are ever gathered in one
place."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.session import ship_package

def _q(name: str) -> str:
    return f"`{name}`"


def segment_design(df: DataFrame, keys: Sequence[str], target: str,
                   candidates: Sequence[str], passthrough: Sequence[str] = (),
                   allowed: dict[str, str] | None = None) -> DataFrame:
    """Rows usable for a fit of ``target`` on ``candidates`` per segment.

    A predictor null in every row of a segment is left out of that segment
    (``used`` mask, one flag per candidate, and its values set to 0); rows
    with a null target or a null used predictor are skipped. ``allowed``
    optionally maps a candidate to a SQL condition restricting the segments
    that may use it. Expressions are built as SQL text: one projection per
    step, whatever the number of candidates.
    """
    allowed = allowed or {}
    seg = ", ".join(_q(k) for k in keys)
    head = [_q(k) for k in keys] + [_q(c) for c in passthrough]
    has = [f"(count({_q(c)}) OVER (PARTITION BY {seg}) > 0) AND ({allowed.get(c, 'true')})"
           for c in candidates]
    marked = df.selectExpr(
        *head, f"CAST({_q(target)} AS DOUBLE) AS {_q(target)}",
        *[f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in candidates],
        *[f"{h} AS `_has_{i}`" for i, h in enumerate(has)])
    ok = " AND ".join([f"{_q(target)} IS NOT NULL"] + [
        f"({_q(c)} IS NOT NULL OR NOT `_has_{i}`)" for i, c in enumerate(candidates)])
    used = ", ".join(f"`_has_{i}`" for i in range(len(candidates)))
    return marked.filter(ok).selectExpr(
        *head, _q(target),
        *[f"CASE WHEN `_has_{i}` THEN {_q(c)} ELSE 0D END AS {_q(c)}"
          for i, c in enumerate(candidates)],
        f"array({used}) AS used" if candidates else "CAST(array() AS array<boolean>) AS used")


def partial_moments(design: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Count, means and centred cross-products (upper triangle, row-major)
    of each group's rows within each input partition (``mapInPandas``, no
    shuffle). Each partial is (p + 1)^2 numbers whatever the row count."""
    import numpy as np

    ship_package(design.sparkSession)
    cols = list(columns)
    group_cols = list(keys) + list(by)
    iu = np.triu_indices(len(cols))
    schema = _moment_schema(design, group_cols)
    out_cols = group_cols + ["n", "means", "comoments", "used"]

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            records = []
            for _, g in pdf.groupby(group_cols, sort=False, dropna=False):
                x = g[cols].to_numpy(dtype=float)
                mu = x.mean(axis=0)
                d = x - mu
                c = d.T @ d
                first = g.iloc[0]
                rec = {k: first[k] for k in group_cols}
                rec.update(n=len(x), means=mu.tolist(), comoments=c[iu].tolist(),
                           used=list(first["used"]))
                records.append(rec)
            yield pd.DataFrame.from_records(records, columns=out_cols)

    return design.select(*group_cols, *cols, "used").mapInPandas(partial, schema)


def _moment_schema(design: DataFrame, group_cols: Sequence[str]) -> str:
    types = dict(design.dtypes)
    return ", ".join(f"{c} {types[c]}" for c in group_cols) + (
        ", n bigint, means array<double>, comoments array<double>, used array<boolean>")


def pool_partials(pdf: pd.DataFrame, group_cols: Sequence[str], m: int) -> dict:
    """Merge one group's partial moments with the parallel update of means
    and co-moments; returns the group's moment record."""
    import numpy as np

    iu = np.triu_indices(m)
    n = pdf["n"].to_numpy(dtype=float)
    means = np.stack([np.asarray(v, dtype=float) for v in pdf["means"]])
    co = np.stack([np.asarray(v, dtype=float) for v in pdf["comoments"]])
    total = n.sum()
    mu = (n[:, None] * means).sum(axis=0) / total
    d = means - mu
    outer = np.einsum("ki,kj->kij", d, d)[:, iu[0], iu[1]]
    c = co.sum(axis=0) + (n[:, None] * outer).sum(axis=0)
    first = pdf.iloc[0]
    rec = {k: first[k] for k in group_cols}
    rec.update(n=int(total), means=mu.tolist(), comoments=c.tolist(), used=list(first["used"]))
    return rec


def segment_moments(design: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """One moment row per segment (and ``by`` group), for several solves.

    Two stages: ``partial_moments`` per input partition, then the partials of
    a group are pooled. A group's pooling step holds at most one partial per
    input partition, never its rows.
    """
    group_cols = list(keys) + list(by)
    m = len(columns)
    schema = _moment_schema(design, group_cols)
    out_cols = group_cols + ["n", "means", "comoments", "used"]

    def pool(pdf):
        return pd.DataFrame.from_records([pool_partials(pdf, group_cols, m)], columns=out_cols)

    return partial_moments(design, keys, columns, by).groupBy(*group_cols).applyInPandas(
        pool, schema)


def _task_records(row: dict, m: int, task: Callable, key_cols: Sequence[str]) -> list[dict]:
    from mixmodel.functions.linalg import SegmentMoments

    mom = SegmentMoments(row["n"], row["means"], row["comoments"], m)
    used = [i + 1 for i, u in enumerate(row["used"]) if u]
    out = []
    for rec in task(mom, used, row):
        rec.update({k: row[k] for k in key_cols})
        out.append(rec)
    return out


def solve_segments(design: DataFrame, keys: Sequence[str], names: Sequence[str],
                   task: Callable, schema: str, by: Sequence[str] = (),
                   partials: DataFrame | None = None) -> DataFrame:
    """Apply ``task`` (as in ``run_segments``) to each segment's moments,
    pooling and solving in the same grouped step: partial moments per input
    partition, then one ``applyInPandas`` per segment that merges its
    partials and solves them. For moments used by a single solve.

    ``partials`` may be given from ``partial_moments`` over ``names``,
    possibly split by finer groups (such as folds); they are pooled over
    everything but ``keys`` and ``by``."""
    ship_package(design.sparkSession)
    names = list(names)
    m = len(names)
    key_cols = list(keys) + list(by)
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]

    def apply(pdf):
        row = pool_partials(pdf, key_cols, m)
        return pd.DataFrame.from_records(_task_records(row, m, task, key_cols), columns=out_cols)

    if partials is None:
        partials = partial_moments(design, keys, names, by)
    return partials.groupBy(*key_cols).applyInPandas(apply, schema)


def run_segments(moments: DataFrame, keys: Sequence[str], names: Sequence[str],
                 task: Callable, schema: str, by: Sequence[str] = ()) -> DataFrame:
    """Apply ``task(mom, used, row)`` to every moment row with NumPy.

    ``names`` are the moment columns (target first); ``used`` lists the
    indices of usable predictors in candidate order. ``task`` returns a list
    of dicts; the segment keys are added to each.
    """
    ship_package(moments.sparkSession)
    names = list(names)
    m = len(names)
    key_cols = list(keys) + list(by)
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]

    def apply(batches):
        for pdf in batches:
            records = []
            for row in pdf.to_dict("records"):
                records.extend(_task_records(row, m, task, key_cols))
            yield pd.DataFrame.from_records(records, columns=out_cols)

    return moments.mapInPandas(apply, schema)


def coefficients_map(coefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per segment with its estimates as a map term -> estimate.

    Aliased terms count 0, so that a row that misses one has no prediction."""
    estimate = F.coalesce("estimate", F.lit(0.0)).alias("estimate")
    return coefs.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("term", estimate))).alias("coef"))


def predict(rows: DataFrame, coef_map: DataFrame, keys: Sequence[str],
            predictors: Sequence[str], out: str = "predicted") -> DataFrame:
    """Intercept plus each estimated coefficient times the row's value.

    Predictors that the segment does not use count as 0; a null value of a
    used one, or a segment without a fit, gives a null prediction. A static expression over the candidate list,
    evaluated in codegen after a join on the segment keys.
    """
    joined = rows.join(coef_map, list(keys), "left")
    terms = [f"coalesce(try_element_at(coef, '{config.INTERCEPT}'), 0D)"]
    for c in predictors:
        est = f"try_element_at(coef, '{c}')"
        terms.append(f"CASE WHEN {est} IS NOT NULL THEN {est} * {_q(c)} ELSE 0D END")
    fitted = F.expr(" + ".join(terms))
    return joined.withColumn(out, F.when(F.col("coef").isNotNull(), fitted)).drop("coef")


def correlation_r2(df: DataFrame, keys: Sequence[str], actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """Pearson r of actual and predicted per segment, and its square; null
    for a constant side or fewer than two rows."""
    r = F.try_divide(F.covar_samp(actual, predicted),
                     F.stddev_samp(actual) * F.stddev_samp(predicted))
    return (df.filter(F.col(predicted).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.when(F.count(F.lit(1)) >= 2, r).alias("r"))
            .withColumn("r2", F.col("r") * F.col("r")))
