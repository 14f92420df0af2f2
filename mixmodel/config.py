"""Domain constants and defaults shared by the operators.

Every value here is a parameter default; operators accept overrides.
"""

from __future__ import annotations

# Segment key of the modelled study.
SEGMENT_KEYS: tuple[str, ...] = ("sub_category",)

# The three modelled product sub-categories.
SEGMENTS: tuple[str, ...] = ("CameraAccessory", "GamingAccessory", "HomeAudio")

# The analysed year: July 2015 to June 2016, inclusive, as (year, month).
PERIOD_START: tuple[int, int] = (2015, 7)
PERIOD_END: tuple[int, int] = (2016, 6)

# Layout of the order-time text.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# Week numbering: seven-day blocks from 1 January; the first analysed day
# (2015-07-01) is block 26 of 2015 and becomes week 1.
WEEK_BASE_YEAR = 2015
WEEK_OFFSET = 25
WEEKS_PER_YEAR = 53

# Media spend arrives in crore per month; one crore per month becomes
# 10^7 / 4.3 rupees per week, rounded as in the study.
WEEKLY_RATE = 2325581.4

# Media channels, in panel order, with their sheet header text.
CHANNELS: tuple[str, ...] = (
    "tv", "digital", "sponsorship", "content_marketing", "online_marketing",
    "affiliates", "sem", "radio", "other",
)
CHANNEL_HEADERS: dict[str, str] = {
    "tv": "TV",
    "digital": "Digital",
    "sponsorship": "Sponsorship",
    "content_marketing": "Content Marketing",
    "online_marketing": "Online marketing",
    "affiliates": "Affiliates",
    "sem": "SEM",
    "radio": "Radio",
    "other": "Other",
}
# Channels whose blank months mean no spend.
ZERO_FILLED_CHANNELS: tuple[str, ...] = ("radio", "other")
# Channels reported by the revenue-trend query.
TREND_CHANNELS: tuple[str, ...] = CHANNELS[:7]

# Product tiers and price bands (thresholds on mean list price and listed
# frequency). A mean of exactly 5000 has no tier; exactly 20000 has no band.
TIER_PRICE = 5000.0
TIER_FREQUENCY = 5000
TAG_COLUMNS: tuple[str, ...] = (
    "premium_product", "mass_product", "aspiring_product", "product_under_5000",
    "product_btwn_5000_10000", "product_btwn_10000_15000",
    "product_btwn_15000_20000", "product_above_20000",
)

# Weekly panel layout: sums, means over lines and maxima over lines.
SUM_COLUMNS: tuple[str, ...] = ("units", "is_cod", "special_sale") + TAG_COLUMNS
MEAN_COLUMNS: tuple[str, ...] = (
    "sla", "product_mrp", "product_procurement_sla", "list_price", "promotion_off",
)
MAX_COLUMNS: tuple[str, ...] = ("nps",) + CHANNELS
PANEL_COLUMNS: tuple[str, ...] = (
    ("week", "gmv") + SUM_COLUMNS + MEAN_COLUMNS + MAX_COLUMNS
)
# Columns that are never predictors: they determine revenue by construction.
NON_PREDICTORS: tuple[str, ...] = ("week", "gmv", "units", "list_price")
PANEL_PREDICTORS: tuple[str, ...] = tuple(
    c for c in PANEL_COLUMNS if c not in NON_PREDICTORS
)

# Lag panel: carry-over, lags and price ratios.
ADSTOCK_DECAY = 0.5
ADSTOCK_COLUMNS: tuple[str, ...] = tuple(f"{c}_adstock" for c in CHANNELS)
MA_WIDTHS: tuple[int, ...] = (2, 3, 4)
LAG_FEATURES: tuple[str, ...] = (
    ADSTOCK_COLUMNS
    + ("gmv_lag1", "promotion_off_lag1", "list_price_wrt_lag1")
    + tuple(f"list_price_wrt_ma_{k}" for k in MA_WIDTHS)
    + ("promotion_off_change",)
)
LAG_PANEL_COLUMNS: tuple[str, ...] = (
    tuple(c for c in PANEL_COLUMNS if c not in ("units", "list_price")) + LAG_FEATURES
)

# Train/test split and cross-validation.
TRAIN_FRACTION = 0.8
TRAIN_SEED = 100
CV_FOLDS = 5
CV_SEED = 29

# Log transform: exact zeros become this before the logarithm.
LOG_ZERO = 0.00001

# Model selection thresholds.
P_MAX = 0.005
VIF_MAX = 10.0
# Weeks needed per predictor where a segment has as many predictors as weeks.
WEEKS_PER_TERM = 3
# Relative pivot tolerance on squared residual norms when detecting aliasing.
ALIAS_TOLERANCE = 1e-10
# Weights of an aliased term smaller than this are reported as zero.
ALIAS_WEIGHT_EPS = 1e-8

INTERCEPT = "(Intercept)"
