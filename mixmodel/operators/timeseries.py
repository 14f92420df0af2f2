"""Carry-over, lags, moving averages and their gap filling on the weekly panel.

Time is row position within a segment ordered by week (ROWS frames): weeks
without sales are absent and lags step over them. All operators share one
window specification, ``partitionBy(keys).orderBy("week")``, so Spark plans a
single exchange and sort for the whole lag panel. No operator collects a
segment: every frame is either bounded or a running first/last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window

from mixmodel import config

LAGGED: tuple[str, ...] = ("gmv", "promotion_off", "list_price")


def series_window(keys: Sequence[str], order: str = "week"):
    return Window.partitionBy(*keys).orderBy(order)


def _spec(keys: Sequence[str], frame: str = "", order: str = "week") -> str:
    """SQL window specification over a segment ordered by ``order``."""
    part = ", ".join(f"`{k}`" for k in keys)
    return f"(PARTITION BY {part} ORDER BY `{order}` {frame})"


def adstock_expr(x: str, keys: Sequence[str], decay: float | str = config.ADSTOCK_DECAY) -> str:
    """``a[t] = x[t] + decay * a[t-1]`` from ``a = 0``, a null x read as 0.
    The decay is a number or the name of a double column, constant per segment.

    The recursion is a fold over the segment's whole history up to the row;
    segments are weekly series, so histories are short.
    """
    frame = _spec(keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    rate = f"`{decay}`" if isinstance(decay, str) else f"{float(decay)!r}D"
    return (f"aggregate(collect_list(coalesce(CAST(`{x}` AS DOUBLE), 0D)) OVER {frame}, 0D, "
            f"(acc, v) -> v + {rate} * acc)")


def adstock(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
            channels: Sequence[str] = config.CHANNELS,
            decay: float | str = config.ADSTOCK_DECAY) -> DataFrame:
    """Add ``<channel>_adstock`` for each channel."""
    return panel.selectExpr("*", *[f"{adstock_expr(c, keys, decay)} AS `{c}_adstock`"
                                   for c in channels])


def lag_columns(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                columns: Sequence[str] = LAGGED) -> DataFrame:
    """Previous row's value of each column, null on a segment's first row."""
    w = _spec(keys)
    return panel.selectExpr("*", *[f"lag(`{c}`, 1) OVER {w} AS `{c}_lag1`" for c in columns])


def rolling_mean(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                 column: str = "list_price",
                 widths: Sequence[int] = config.MA_WIDTHS) -> DataFrame:
    """Trailing mean over the current and k-1 previous rows, as ``ma_k``;
    null unless all k values exist."""
    out = []
    for k in widths:
        w = _spec(keys, f"ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW")
        out.append(f"CASE WHEN count(`{column}`) OVER {w} = {k} "
                   f"THEN avg(`{column}`) OVER {w} END AS `ma_{k}`")
    return panel.selectExpr("*", *out)


def impute_moving_average(df: DataFrame, radii: dict[str, int],
                          keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    """Fill nulls with the mean of nearby original values on both sides.

    For a null at row i the radius starts at ``radii[column]`` and widens until
    at least two original values lie within it; filled values never feed
    other fills, and a series with fewer than two values stays null.

    Past the starting radius, the two nearest values decide the radius, and
    every value inside it is one of the two nearest on either side. Those four
    come from running first/last windows, so the fill is exact with linear
    cost and no collected series.
    """
    before = _spec(keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    after = _spec(keys, "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING")
    out = df.selectExpr("*", f"row_number() OVER {_spec(keys)} AS `_pos`")

    def point(c: str) -> str:
        return f"CASE WHEN `{c}` IS NOT NULL THEN named_struct('p', `_pos`, 'v', `{c}`) END"

    near = []
    for c in radii:
        near += [f"last({point(c)}, true) OVER {before} AS `_{c}_l1`",
                 f"first({point(c)}, true) OVER {after} AS `_{c}_r1`"]
    out = out.selectExpr("*", *near)
    second = []
    for c in radii:
        second += [f"last(CASE WHEN `{c}` IS NOT NULL THEN `_{c}_l1` END, true) OVER {before}"
                   f" AS `_{c}_l2`",
                   f"first(CASE WHEN `{c}` IS NOT NULL THEN `_{c}_r1` END, true) OVER {after}"
                   f" AS `_{c}_r2`"]
    out = out.selectExpr("*", *second)

    filled = []
    for c, r in radii.items():
        frame = _spec(keys, f"ROWS BETWEEN {r} PRECEDING AND {r} FOLLOWING")
        cands = ("filter(array(" + ", ".join(
            f"named_struct('d', abs(`_{c}_{s}`.p - `_pos`), 'v', `_{c}_{s}`.v)"
            for s in ("l1", "l2", "r1", "r2")) + "), s -> s.d IS NOT NULL)")
        reach = (f"CASE WHEN size({cands}) >= 2 THEN "
                 f"element_at(array_sort(transform({cands}, s -> s.d)), 2) END")
        inside = f"filter({cands}, s -> s.d <= {reach})"
        wide = (f"try_divide(aggregate({inside}, 0D, (a, s) -> a + s.v), "
                f"CAST(size({inside}) AS DOUBLE))")
        filled.append(
            f"CASE WHEN `{c}` IS NOT NULL THEN `{c}` "
            f"WHEN count(`{c}`) OVER {frame} >= 2 "
            f"THEN sum(`{c}`) OVER {frame} / count(`{c}`) OVER {frame} "
            f"WHEN ({reach}) IS NOT NULL THEN {wide} END AS `{c}`")
    helpers = {"_pos"} | {f"_{c}_{s}" for c in radii for s in ("l1", "l2", "r1", "r2")}
    kept = [f"`{c}`" for c in out.columns if c not in helpers and c not in radii]
    order = [c for c in df.columns]
    result = out.selectExpr(*kept, *filled)
    return result.select(*order)


def lag_inputs(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    """Lags and moving averages before filling."""
    return rolling_mean(lag_columns(panel, keys), keys)


FILL_RADII: dict[str, int] = {
    "gmv_lag1": 1, "promotion_off_lag1": 1, "list_price_lag1": 1,
    **{f"ma_{k}": k for k in config.MA_WIDTHS},
}


def filled_lag_inputs(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    return impute_moving_average(lag_inputs(panel, keys), FILL_RADII, keys)


def price_ratios(filled: DataFrame) -> DataFrame:
    """List price against last week and recent averages; relative change in
    discount. A null operand or a zero divisor gives null."""
    out = ["try_divide(list_price, list_price_lag1) AS list_price_wrt_lag1"]
    out += [f"try_divide(list_price, ma_{k}) AS list_price_wrt_ma_{k}" for k in config.MA_WIDTHS]
    out.append("try_divide(promotion_off - promotion_off_lag1, promotion_off_lag1) "
               "AS promotion_off_change")
    return filled.selectExpr("*", *out)


def lag_panel(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
              decay: float = config.ADSTOCK_DECAY) -> DataFrame:
    """The weekly panel plus carry-over, filled lags and price ratios;
    units and list price are dropped."""
    out = price_ratios(filled_lag_inputs(adstock(panel, keys, decay=decay), keys))
    return out.select(*keys, *config.LAG_PANEL_COLUMNS)
