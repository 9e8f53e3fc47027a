"""Estimated metrics: sketches, regression models and forecasts."""
