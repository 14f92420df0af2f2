"""DuckDB SQL stating what the line-level and sheet jobs in ``prep`` return.

Each constant runs over the raw tables registered as views under their
names (order_lines, nps_sheet, media_sheet, product_sheet, sale_days). The
tests compare every job with its statement here.
"""

from __future__ import annotations

from mixmodel.sources.schemas import ORDER_LINES

# Order lines with the order time parsed strictly as yyyy-MM-dd HH:mm:ss.
PARSED_LINES_CTE = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM order_lines)"""

# Distinct valid sale dates.
SALE_DATES_CTE = r"""
cal AS (
  SELECT DISTINCT CAST(try_strptime(trim(sale_date), '%Y-%m-%d') AS DATE) AS d
  FROM sale_days
  WHERE regexp_matches(trim(sale_date), '^\d{4}-\d{2}-\d{2}$')
    AND try_strptime(trim(sale_date), '%Y-%m-%d') IS NOT NULL)"""

# Product-sheet data rows: after the 'Product' header, integer frequency,
# first listing of a vertical wins.
PRODUCT_LIST_CTE = r"""
products AS (
  SELECT vertical, frequency FROM (
    SELECT c1 AS vertical, CAST(trim(c2) AS BIGINT) AS frequency,
           row_number() OVER (PARTITION BY c1 ORDER BY row_no) AS rn
    FROM product_sheet
    WHERE row_no > (SELECT min(row_no) FROM product_sheet WHERE trim(c1) = 'Product')
      AND c1 IS NOT NULL AND regexp_matches(trim(c2), '^-?\d+$'))
  WHERE rn = 1)"""

# Cleaned lines of the analysed year and the three modelled sub-categories.
CLEAN_LINES_CTE = PARSED_LINES_CTE + "," + SALE_DATES_CTE + r""",
clean AS (
  SELECT p.ts AS order_ts, p.year, p.month,
         CAST(floor((dayofyear(p.ts) - 1) / 7) + 1 + 53 * (year(p.ts) - 2015) - 25 AS INTEGER) AS week,
         p.order_id, p.order_item_id, p.sub_category, p.vertical, p.gmv, p.units, p.product_mrp,
         p.sla, CASE WHEN p.product_procurement_sla < 0 THEN 0 ELSE p.product_procurement_sla END
           AS product_procurement_sla,
         CASE WHEN p.payment_type = 'COD' THEN 1 ELSE 0 END AS is_cod,
         CASE WHEN c.d IS NOT NULL THEN 1 ELSE 0 END AS special_sale,
         p.gmv / p.units AS list_price,
         (p.product_mrp - p.gmv / p.units) / p.product_mrp AS promotion_off
  FROM parsed p LEFT JOIN cal c ON CAST(p.ts AS DATE) = c.d
  WHERE ((p.year = 2015 AND p.month >= 7) OR (p.year = 2016 AND p.month <= 6))
    AND p.sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio')
    AND p.ts IS NOT NULL AND p.gmv IS NOT NULL AND p.units IS NOT NULL AND p.sla IS NOT NULL
    AND p.payment_type IS NOT NULL AND p.vertical IS NOT NULL
    AND p.product_procurement_sla IS NOT NULL AND p.product_mrp IS NOT NULL
    AND p.product_mrp > 0 AND p.gmv <= p.product_mrp * p.units)"""

# Mean list price per vertical, the eight tags, and the tagged lines.
TAGGED_LINES_CTE = CLEAN_LINES_CTE + "," + PRODUCT_LIST_CTE + r""",
avg_mrp AS (
  SELECT vertical, avg(product_mrp) AS avg_mrp, count(*) AS line_count FROM clean GROUP BY vertical),
tags AS (
  SELECT p.vertical, p.frequency, a.avg_mrp,
         CAST(a.avg_mrp > 5000 AS INTEGER) AS premium_product,
         CAST(a.avg_mrp < 5000 AND p.frequency > 5000 AS INTEGER) AS mass_product,
         CAST(a.avg_mrp < 5000 AND p.frequency < 5000 AS INTEGER) AS aspiring_product,
         CAST(a.avg_mrp < 5000 AS INTEGER) AS product_under_5000,
         CAST(a.avg_mrp >= 5000 AND a.avg_mrp < 10000 AS INTEGER) AS product_btwn_5000_10000,
         CAST(a.avg_mrp >= 10000 AND a.avg_mrp < 15000 AS INTEGER) AS product_btwn_10000_15000,
         CAST(a.avg_mrp >= 15000 AND a.avg_mrp < 20000 AS INTEGER) AS product_btwn_15000_20000,
         CAST(a.avg_mrp > 20000 AS INTEGER) AS product_above_20000
  FROM products p JOIN avg_mrp a ON p.vertical = a.vertical),
tagged AS (
  SELECT c.*, t.premium_product, t.mass_product, t.aspiring_product, t.product_under_5000,
         t.product_btwn_5000_10000, t.product_btwn_10000_15000, t.product_btwn_15000_20000,
         t.product_above_20000
  FROM clean c JOIN tags t ON c.vertical = t.vertical)"""

KEPT_PERIOD_LINES = """
SELECT order_item_id, year, month, sub_category, gmv FROM order_lines
WHERE (year = 2015 AND month >= 7) OR (year = 2016 AND month <= 6)"""

SEGMENT_LINE_COUNTS = """
SELECT sub_category, count(*) AS line_count, sum(gmv) AS gmv_sum,
       count(*) FILTER (WHERE gmv IS NULL) AS null_gmv
FROM order_lines WHERE sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio')
GROUP BY sub_category"""

COMPLETE_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT order_item_id, ts AS order_ts FROM parsed
WHERE ts IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND gmv IS NOT NULL
  AND units IS NOT NULL AND payment_type IS NOT NULL AND sla IS NOT NULL
  AND sub_category IS NOT NULL AND vertical IS NOT NULL AND product_mrp IS NOT NULL
  AND product_procurement_sla IS NOT NULL"""

REVENUE_BOUNDED_LINES = """
SELECT order_item_id, gmv, units, product_mrp FROM order_lines
WHERE product_mrp > 0 AND gmv <= product_mrp * units"""

CLAMPED_PROCUREMENT_DELAY = """
SELECT order_item_id,
       CASE WHEN product_procurement_sla < 0 THEN 0 ELSE product_procurement_sla END
         AS product_procurement_sla
FROM order_lines"""

CASH_ON_DELIVERY_FLAGS = """
SELECT order_item_id, payment_type, CASE WHEN payment_type = 'COD' THEN 1 ELSE 0 END AS is_cod
FROM order_lines"""

PARSED_ORDER_TIMES = "WITH " + PARSED_LINES_CTE + """
SELECT order_item_id, order_date, ts AS order_ts FROM parsed"""

WEEK_NUMBERS = "WITH " + PARSED_LINES_CTE + """
SELECT order_day, CAST(floor((dayofyear(order_day) - 1) / 7) + 1 AS INTEGER) AS week_of_year,
       CAST(floor((dayofyear(order_day) - 1) / 7) + 1 + 53 * (year(order_day) - 2015) - 25
            AS INTEGER) AS week
FROM (SELECT DISTINCT CAST(ts AS DATE) AS order_day FROM parsed WHERE ts IS NOT NULL)
WHERE order_day BETWEEN DATE '2015-07-01' AND DATE '2016-06-30'"""

ORDER_DAY_NAMES = "WITH " + PARSED_LINES_CTE + """
SELECT CAST(ts AS DATE) AS order_day, dayname(CAST(ts AS DATE)) AS weekday,
       count(*) AS line_count
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2"""

UNIT_PRICES_AND_DISCOUNTS = """
SELECT order_item_id, gmv / units AS list_price,
       (product_mrp - gmv / units) / product_mrp AS promotion_off
FROM order_lines"""

YEAR_MONTH_LABELS = """
SELECT year, month, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS label,
       count(*) AS line_count
FROM order_lines WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

SALE_DAY_FLAGS = "WITH " + PARSED_LINES_CTE + "," + SALE_DATES_CTE + """
SELECT p.order_item_id,
       CASE WHEN p.ts IS NULL THEN NULL WHEN c.d IS NOT NULL THEN 1 ELSE 0 END AS special_sale
FROM parsed p LEFT JOIN cal c ON CAST(p.ts AS DATE) = c.d"""

VALID_SALE_DATES = "WITH " + SALE_DATES_CTE + """
SELECT d AS sale_date FROM cal"""

MONTH_NUMBER = """CASE lower(substr(regexp_extract(trim(label), '^([A-Za-z]{3,})''(\\d{2})$', 1), 1, 3))
    WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5
    WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10
    WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END"""

NPS_CELLS = ", ".join(f"c{i}" for i in range(2, 14))

MONTHLY_NPS_CTE = f"""
nps_label AS (SELECT * FROM nps_sheet WHERE lower(trim(c1)) = 'month'),
nps_value AS (
  SELECT * FROM nps_sheet
  WHERE row_no = (SELECT min(row_no) FROM nps_sheet WHERE row_no > (SELECT min(row_no) FROM nps_label))),
nps_cells AS (
  SELECT unnest(range(2, 14)) AS pos,
         unnest([{", ".join(f"l.c{i}" for i in range(2, 14))}]) AS label,
         unnest([{", ".join(f"v.c{i}" for i in range(2, 14))}]) AS value
  FROM nps_label l, nps_value v),
nps_parsed AS (
  SELECT pos,
         2000 + CAST(regexp_extract(trim(label), '^([A-Za-z]{{3,}})''(\\d{{2}})$', 2) AS INTEGER) AS year,
         {MONTH_NUMBER} AS month,
         TRY_CAST(trim(value) AS DOUBLE) AS nps
  FROM nps_cells WHERE regexp_matches(trim(label), '^([A-Za-z]{{3,}})''(\\d{{2}})$')),
nps AS (
  SELECT year, month, nps FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY pos) AS rn
    FROM nps_parsed WHERE month IS NOT NULL)
  WHERE rn = 1)"""

MONTHLY_NPS = "WITH " + MONTHLY_NPS_CTE + "\nSELECT year, month, nps FROM nps"

# Channel name by lower-case header text.
_CHANNEL_HEADS = [("tv", "tv"), ("digital", "digital"), ("sponsorship", "sponsorship"),
                  ("content_marketing", "content marketing"),
                  ("online_marketing", "online marketing"), ("affiliates", "affiliates"),
                  ("sem", "sem"), ("radio", "radio"), ("other", "other")]
_MEDIA_CELLS = list(range(3, 13))


def _channel_value(name: str) -> str:
    value = f"max(CASE WHEN h.channel = '{name}' THEN TRY_CAST(trim(d.text) AS DOUBLE) END) * 2325581.4"
    if name in ("radio", "other"):
        value = f"coalesce({value}, 0.0)"
    return f"{value} AS {name}"


WEEKLY_MEDIA_CTE = f"""
media_header AS (
  SELECT unnest(range(3, 13)) AS pos,
         unnest([{", ".join(f"c{i}" for i in _MEDIA_CELLS)}]) AS head
  FROM media_sheet WHERE row_no = (SELECT min(row_no) FROM media_sheet WHERE trim(c1) = 'Year')),
media_channels AS (
  SELECT pos, CASE lower(trim(head))
    {" ".join(f"WHEN '{h}' THEN '{n}'" for n, h in _CHANNEL_HEADS)} END AS channel
  FROM media_header),
media_rows AS (
  SELECT CAST(trim(c1) AS INTEGER) AS year, CAST(trim(c2) AS INTEGER) AS month,
         unnest(range(3, 13)) AS pos,
         unnest([{", ".join(f"c{i}" for i in _MEDIA_CELLS)}]) AS text
  FROM media_sheet
  WHERE row_no > (SELECT min(row_no) FROM media_sheet WHERE trim(c1) = 'Year')
    AND regexp_matches(trim(c1), '^-?\\d+$') AND regexp_matches(trim(c2), '^-?\\d+$')),
media AS (
  SELECT d.year, d.month, {", ".join(_channel_value(n) for n, _ in _CHANNEL_HEADS)}
  FROM media_rows d JOIN media_channels h ON d.pos = h.pos
  WHERE h.channel IS NOT NULL
  GROUP BY d.year, d.month)"""

WEEKLY_MEDIA_RATES = "WITH " + WEEKLY_MEDIA_CTE + "\nSELECT * FROM media"

VERTICAL_MEAN_PRICES = "WITH " + CLEAN_LINES_CTE + """
SELECT vertical, avg(product_mrp) AS avg_mrp, count(*) AS line_count FROM clean GROUP BY vertical"""

VERTICAL_TAGS = "WITH " + TAGGED_LINES_CTE + "\nSELECT * FROM tags"

CLEANED_LINES = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean"

REJECTION_COUNTS = "WITH " + ",".join(
    [PARSED_LINES_CTE, PRODUCT_LIST_CTE, MONTHLY_NPS_CTE, WEEKLY_MEDIA_CTE]) + """,
reasons AS (
  SELECT p.sub_category, p.gmv,
    CASE WHEN p.ts IS NULL THEN 'bad_time'
         WHEN p.gmv IS NULL OR p.units IS NULL OR p.sla IS NULL OR p.payment_type IS NULL
              OR p.vertical IS NULL OR p.product_procurement_sla IS NULL OR p.product_mrp IS NULL
              OR p.year IS NULL OR p.month IS NULL OR p.sub_category IS NULL THEN 'missing_value'
         WHEN p.product_mrp <= 0 THEN 'nonpositive_mrp'
         WHEN p.gmv > p.product_mrp * p.units THEN 'revenue_above_bound'
         WHEN p.vertical NOT IN (SELECT vertical FROM products) THEN 'unlisted_vertical'
         WHEN (p.year, p.month) NOT IN (SELECT (n.year, n.month) FROM nps n JOIN media m
                                        ON n.year = m.year AND n.month = m.month) THEN 'unlisted_month'
         ELSE 'kept' END AS reason
  FROM parsed p
  WHERE ((p.year = 2015 AND p.month >= 7) OR (p.year = 2016 AND p.month <= 6))
    AND p.sub_category IN ('CameraAccessory', 'GamingAccessory', 'HomeAudio'))
SELECT sub_category, reason, count(*) AS lines, sum(gmv) AS gmv_sum FROM reasons
GROUP BY sub_category, reason"""

_NUMERIC = [f.name for f in ORDER_LINES.fields
            if f.dataType.simpleString() in ("int", "bigint", "double")]

MISSING_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR {f.name} = 'NA'" if f.dataType.simpleString() == "string" else "")
    + ") AS missing, count(*) AS rows FROM order_lines"
    for f in ORDER_LINES.fields)

EXACT_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"CAST(avg({c}) AS DOUBLE) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM order_lines"
    for c in ("year", "month", "order_id", "order_item_id", "gmv", "units", "sla",
              "product_mrp", "product_procurement_sla"))

YEARLY_REVENUE = "WITH " + TAGGED_LINES_CTE + """
SELECT year(order_ts) AS year, sum(gmv) AS gmv FROM tagged GROUP BY 1"""

MONTHLY_SEGMENT_REVENUE = "WITH " + TAGGED_LINES_CTE + """
SELECT year, month, sub_category, sum(gmv) AS gmv, count(*) AS lines FROM tagged GROUP BY 1, 2, 3"""

WEEKLY_SEGMENT_REVENUE = "WITH " + TAGGED_LINES_CTE + """
SELECT sub_category, week, sum(gmv) AS gmv FROM tagged GROUP BY 1, 2"""

WEEKLY_SEGMENT_UNITS = "WITH " + TAGGED_LINES_CTE + """
SELECT sub_category, week, sum(units) AS units FROM tagged GROUP BY 1, 2"""

WEEKLY_UNITS_BY_PAYMENT = "WITH " + TAGGED_LINES_CTE + """
SELECT week, is_cod, sum(units) AS units FROM tagged GROUP BY 1, 2"""

WEEKLY_SALE_LINES = "WITH " + TAGGED_LINES_CTE + """
SELECT week, sum(special_sale) AS sale_lines FROM tagged GROUP BY 1"""

WEEKLY_MEAN_DISCOUNT = "WITH " + TAGGED_LINES_CTE + """
SELECT week, avg(promotion_off) AS promotion_off FROM tagged GROUP BY 1"""

WEEKLY_REVENUE = "WITH " + TAGGED_LINES_CTE + """
SELECT week, sum(gmv) AS gmv FROM tagged GROUP BY 1"""

WEEKLY_DISCOUNT_AND_REVENUE = "WITH " + TAGGED_LINES_CTE + """
SELECT week, avg(promotion_off) AS promotion_off, sum(gmv) AS gmv FROM tagged GROUP BY 1"""

TOP_PERIODS = "WITH " + TAGGED_LINES_CTE + """,
periods AS (
  SELECT 'year' AS grain, CAST(year(order_ts) AS VARCHAR) AS period, year(order_ts) AS o1, 0 AS o2,
         sum(gmv) AS gmv FROM tagged GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'month', CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR), year, month, sum(gmv)
  FROM tagged GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'week', CAST(week AS VARCHAR), week, 0, sum(gmv) FROM tagged GROUP BY 1, 2, 3)
SELECT grain, rank, period, gmv FROM (
  SELECT grain, CAST(row_number() OVER (PARTITION BY grain ORDER BY gmv DESC, o1, o2) AS INTEGER)
           AS rank, period, gmv FROM periods)
WHERE rank <= 3"""
