"""Mappings from model name to forecast column for each model comparison."""

from retailcast.operators.baselines import SEASONAL_NAIVE

BOOSTING = "gradient_boosting"

SARIMA_MODELS = {"sarima": "forecast", SEASONAL_NAIVE: "baseline"}
SARIMAX_MODELS = {"sarimax": "forecast", SEASONAL_NAIVE: "baseline"}
CALENDAR_MODELS = {"calendar_regression": "forecast", SEASONAL_NAIVE: "baseline"}
BOOSTING_MODELS = {BOOSTING: "forecast", SEASONAL_NAIVE: "baseline"}
TREE_MODELS = {
    "random_forest": "forest_forecast",
    BOOSTING: "boosting_forecast",
    SEASONAL_NAIVE: "baseline",
}
