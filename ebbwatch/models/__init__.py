"""Propensity, forecasting and clustering models trained on order history with Spark ML."""
