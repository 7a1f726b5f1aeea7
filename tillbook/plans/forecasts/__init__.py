"""Forecasting and backtesting."""
