"""DuckDB SQL stating what the panel jobs in ``panels`` return.

Built on the cleaned and tagged lines of ``prep_sql``; run over the raw
tables registered as views under their names.
"""

from __future__ import annotations

from mixmodel import config
from mixmodel.plans import prep_sql

_SEGMENTS_TEST = "AND p.sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio')"


def _panel_cte(tagged_cte: str) -> str:
    sums = ", ".join(f"sum(t.{c}) AS {c}" for c in config.SUM_COLUMNS)
    means = ", ".join(f"avg(t.{c}) AS {c}" for c in config.MEAN_COLUMNS)
    maxima = ", ".join(f"max(m.{c}) AS {c}" for c in config.CHANNELS)
    return (tagged_cte + "," + prep_sql.MONTHLY_NPS_CTE + "," + prep_sql.WEEKLY_MEDIA_CTE + f""",
panel AS (
  SELECT t.sub_category, t.week, sum(t.gmv) AS gmv, {sums}, {means}, max(n.nps) AS nps, {maxima}
  FROM tagged t JOIN nps n ON t.year = n.year AND t.month = n.month
                JOIN media m ON t.year = m.year AND t.month = m.month
  GROUP BY t.sub_category, t.week)""")


PANEL_CTE = _panel_cte(prep_sql.TAGGED_LINES_CTE)
ALL_SEGMENTS_PANEL_CTE = _panel_cte(
    prep_sql.TAGGED_LINES_CTE.replace(_SEGMENTS_TEST, "AND p.sub_category IS NOT NULL"))

WEEKLY_PANEL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"
WEEKLY_PANEL_ALL_SEGMENTS = "WITH " + ALL_SEGMENTS_PANEL_CTE + "\nSELECT * FROM panel"

_W = "PARTITION BY sub_category ORDER BY week"

PREVIOUS_WEEK_VALUES = "WITH " + PANEL_CTE + f"""
SELECT sub_category, week, lag(gmv) OVER ({_W}) AS gmv_lag1,
       lag(promotion_off) OVER ({_W}) AS promotion_off_lag1,
       lag(list_price) OVER ({_W}) AS list_price_lag1
FROM panel"""

TRAILING_PRICE_MEANS = "WITH " + PANEL_CTE + "\nSELECT sub_category, week, " + ", ".join(
    f"CASE WHEN count(list_price) OVER ({_W} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) = {k}"
    f" THEN avg(list_price) OVER ({_W} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) END"
    f" AS ma_{k}" for k in config.MA_WIDTHS) + "\nFROM panel"

CHANNEL_CARRY_OVER = "WITH " + PANEL_CTE + "\nSELECT sub_category, week, " + ", ".join(
    f"list_reduce(list(coalesce({c}, 0.0)) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND "
    f"CURRENT ROW), lambda a, x: x + 0.5 * a) AS {c}_adstock" for c in config.CHANNELS) \
    + "\nFROM panel"

SEGMENT_Z_SCORES = "WITH " + PANEL_CTE + "\nSELECT sub_category, week, gmv, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - avg({c}) OVER (PARTITION BY sub_category)) / "
    f"nullif(stddev_samp({c}) OVER (PARTITION BY sub_category), 0) AS {c}"
    for c in config.PANEL_PREDICTORS) + "\nFROM panel"

LOGGED_PANEL = "WITH " + PANEL_CTE + "\nSELECT sub_category, week, " + ", ".join(
    f"CASE WHEN {c} < 0 THEN NULL WHEN {c} = 0 THEN ln(0.00001) ELSE ln({c}) END AS {c}"
    for c in ("gmv",) + config.PANEL_PREDICTORS) + "\nFROM panel"

CONSTANT_FEATURES = "WITH " + PANEL_CTE + """,
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT sub_category, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM panel"
    for c in config.PANEL_PREDICTORS) + """)
SELECT sub_category, feature, count(v) < 2 OR min(v) = max(v) AS is_constant,
       count(DISTINCT v) AS distinct_values
FROM long GROUP BY sub_category, feature"""

REVENUE_CHANNEL_TRENDS = "WITH " + PANEL_CTE + """,
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT sub_category, '{c}' AS channel, gmv AS y, {c} AS x FROM panel WHERE {c} IS NOT NULL"
    for c in config.TREND_CHANNELS) + """),
s AS (
  SELECT sub_category, channel, regr_count(y, x) AS n, regr_slope(y, x) AS slope,
         regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy
  FROM long GROUP BY sub_category, channel)
SELECT sub_category, channel, n,
       CASE WHEN sxx > 0 THEN slope END AS slope,
       CASE WHEN sxx > 0 THEN intercept END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       CASE WHEN sxx > 0 AND n >= 3
            THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se
FROM s"""
