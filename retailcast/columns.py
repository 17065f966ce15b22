"""Shared column names and the grouping keys for each time series aggregation level."""

from collections.abc import Sequence

STORE = "store_id"
PRODUCT = "product_id"
DATE = "sale_date"

# Daily store-level measures and their names after aggregation.
REPORTED_SALES = "store_net_sales"
REPORTED_UNITS = "store_units"
SALES = "net_sales"
UNITS = "units"

DRIVERS = (
    "avg_discount_pct",
    "promo_sku_share",
    "stockout_sku_share",
    "marketing_spend",
    "temp_c",
    "rain_mm",
    "humidity_pct",
)
DATE_FIELDS = ("day_of_week", "month_num")
CALENDAR_FIELDS = ("is_holiday", *DATE_FIELDS)

# Tree model features.
HISTORY_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "roll_mean_7",
    "roll_mean_28",
    "roll_std_7",
)
FEATURES = (*HISTORY_FEATURES, *DRIVERS, *CALENDAR_FIELDS)

# Regression features. Monday is the reference category and has no indicator.
WEEKDAY_INDICATORS = ("dow_1", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6")
REGRESSORS = (*DRIVERS, "is_holiday", *WEEKDAY_INDICATORS)

# Key columns that identify a series. With no keys, the whole chain is a single series.
Keys = Sequence[str]
CHAIN_KEYS: Keys = ()
STORE_KEYS: Keys = (STORE,)
PRODUCT_KEYS: Keys = (PRODUCT,)
STORE_PRODUCT_KEYS: Keys = (STORE, PRODUCT)

# The intended grain of the daily reports.
STORE_DAY_KEYS: Keys = (STORE, DATE)
