"""DuckDB SQL stating what the jobs in ``response`` return, over the raw tables."""

from __future__ import annotations

from mixmodel.plans.prep_sql import PARSED_LINES_CTE, WEEKLY_MEDIA_CTE

# Valid lines of every sub-category, with product and customer.
_ALL_VALID_CTE = PARSED_LINES_CTE + r""",
every AS (
  SELECT sub_category, fsn_id, cust_id, year, month, CAST(ts AS DATE) AS day, gmv, units, product_mrp,
         CAST(floor((dayofyear(ts) - 1) / 7) + 1 + 53 * (year(ts) - 2015) - 25 AS INTEGER) AS week,
         (product_mrp - gmv / units) / product_mrp AS promotion_off
  FROM parsed
  WHERE ((year = 2015 AND month >= 7) OR (year = 2016 AND month <= 6)) AND ts IS NOT NULL
    AND gmv IS NOT NULL AND units IS NOT NULL AND sla IS NOT NULL AND payment_type IS NOT NULL
    AND vertical IS NOT NULL AND product_procurement_sla IS NOT NULL
    AND product_mrp > 0 AND gmv <= product_mrp * units)"""

_VALID_CTE = _ALL_VALID_CTE + """,
valid AS (
  SELECT * FROM every WHERE sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio'))"""

PRODUCT_SLOPES = "WITH " + _VALID_CTE + """,
weekly AS (
  SELECT sub_category, fsn_id, week, sum(units)::DOUBLE AS u, sum(gmv) / sum(units) AS p
  FROM valid GROUP BY ALL),
fits AS (
  SELECT sub_category, fsn_id, count(*) FILTER (u > 0 AND p > 0) AS weeks,
         max(p) FILTER (u > 0 AND p > 0) > min(p) FILTER (u > 0 AND p > 0) * (1 + 1e-9) AS priced,
         max(u) FILTER (u > 0 AND p > 0) = min(u) FILTER (u > 0 AND p > 0) AS flat,
         regr_slope(ln(u), ln(p)) FILTER (u > 0 AND p > 0) AS slope,
         regr_sxx(ln(u), ln(p)) FILTER (u > 0 AND p > 0) AS sxx,
         regr_syy(ln(u), ln(p)) FILTER (u > 0 AND p > 0) AS syy
  FROM weekly GROUP BY ALL)
SELECT sub_category, fsn_id, weeks,
       CASE WHEN priced AND weeks > 1 THEN CASE WHEN flat THEN 0 ELSE slope END END AS elasticity,
       CASE WHEN priced AND weeks > 2 THEN CASE WHEN flat THEN 0 ELSE
         sqrt(greatest(syy - slope * slope * sxx, 0) / (weeks - 2) / sxx) END END AS std_error,
       CASE WHEN priced AND weeks > 1 AND NOT flat THEN slope * slope * sxx / syy END AS r2
FROM fits"""

EVENT_AND_ORDINARY_DAYS = "WITH " + _VALID_CTE + r""",
during AS (
  SELECT DISTINCT event_name, CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) AS day
  FROM sale_days WHERE regexp_matches(trim(sale_date), '^\d{4}-\d{2}-\d{2}$')
    AND CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) BETWEEN DATE '2015-07-01' AND DATE '2016-06-30'),
year_days AS (
  SELECT CAST(range AS DATE) AS day FROM range(DATE '2015-07-01', DATE '2016-07-01', INTERVAL 1 DAY)),
spans AS (
  SELECT event_name, day, true AS e FROM during
  UNION ALL
  SELECT DISTINCT d.event_name, y.day, false FROM year_days y JOIN during d ON abs(y.day - d.day) <= 14
  WHERE y.day NOT IN (SELECT day FROM during)),
segments AS (
  SELECT unnest(['CameraAccessory', 'GamingAccessory', 'HomeAudio']) AS sub_category),
counted AS (
  SELECT event_name, count(*) FILTER (e) AS event_days, count(*) FILTER (NOT e) AS baseline_days
  FROM spans GROUP BY ALL),
sold AS (
  SELECT s.event_name, v.sub_category, sum(gmv) FILTER (e) AS g1, sum(gmv) FILTER (NOT e) AS g0,
         avg(promotion_off) FILTER (e) AS d1, avg(promotion_off) FILTER (NOT e) AS d0
  FROM spans s JOIN valid v ON v.day = s.day GROUP BY ALL),
daily AS (
  SELECT c.event_name, g.sub_category, event_days, baseline_days,
         coalesce(g1, 0) / event_days AS e1, CASE WHEN baseline_days > 0 THEN coalesce(g0, 0) / baseline_days END AS e0,
         d1, d0
  FROM counted c CROSS JOIN segments g
  LEFT JOIN sold s ON s.event_name = c.event_name AND s.sub_category = g.sub_category)
SELECT event_name, sub_category, event_days, baseline_days, e1 AS event_daily_gmv, e0 AS baseline_daily_gmv,
       CASE WHEN e0 <> 0 THEN e1 / e0 END AS lift, d1 AS event_discount, d0 AS baseline_discount
FROM daily"""

MONTHLY_REVENUE_CHANGES = "WITH " + _VALID_CTE + """,
sold AS (
  SELECT sub_category, fsn_id, year * 12 + month - 1 AS m, sum(gmv) AS g, sum(units)::DOUBLE AS u,
         sum(product_mrp * units) AS l
  FROM valid GROUP BY ALL),
total AS (SELECT sub_category, m, sum(g) AS g, sum(u) AS u FROM sold GROUP BY ALL),
kept AS (
  SELECT a.sub_category, a.m, sum(a.u * (a.l / a.u - b.l / b.u)) AS lists,
         sum(a.u * (a.g / a.u - b.g / b.u)) AS prices
  FROM sold a JOIN sold b ON a.sub_category = b.sub_category AND a.fsn_id = b.fsn_id AND a.m = b.m + 1
  GROUP BY ALL),
effects AS (
  SELECT a.sub_category, a.m, a.g - b.g AS change, (a.u - b.u) * b.g / b.u AS volume,
         coalesce(lists, 0) AS lists, coalesce(prices - lists, 0) AS discounts
  FROM total a JOIN total b ON a.sub_category = b.sub_category AND a.m = b.m + 1
  LEFT JOIN kept k ON k.sub_category = a.sub_category AND k.m = a.m)
SELECT sub_category, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       change AS gmv_change, volume AS volume_effect, change - volume - lists - discounts AS mix_effect,
       lists AS list_price_effect, discounts AS discount_effect
FROM effects"""

RETURNING_CUSTOMERS = "WITH " + _ALL_VALID_CTE + "," + WEEKLY_MEDIA_CTE + r""",
bought AS (
  SELECT cust_id, year * 12 + month - 1 AS m, gmv, min(year * 12 + month - 1) OVER (PARTITION BY cust_id) AS c
  FROM every WHERE regexp_matches(cust_id, '^-?[0-9]+$')),
sizes AS (SELECT c, count(DISTINCT cust_id) AS cohort_size FROM bought GROUP BY c),
later AS (SELECT c, cohort_size, unnest(range(c, 2016 * 12 + 6)) AS m FROM sizes)
SELECT CAST(l.c // 12 AS INTEGER) AS cohort_year, CAST(l.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(l.m - l.c AS INTEGER) AS months_later, any_value(cohort_size) AS cohort_size,
       count(DISTINCT cust_id) AS active_customers, coalesce(sum(gmv), 0) AS gmv,
       (SELECT 4.3 * (coalesce(tv, 0) + coalesce(digital, 0) + coalesce(sponsorship, 0)
                      + coalesce(content_marketing, 0) + coalesce(online_marketing, 0) + coalesce(affiliates, 0)
                      + coalesce(sem, 0) + coalesce(radio, 0) + coalesce(other, 0))
        FROM media WHERE year * 12 + month - 1 = l.c) AS media_spend
FROM later l LEFT JOIN bought b ON b.c = l.c AND b.m = l.m
GROUP BY l.c, l.m"""
