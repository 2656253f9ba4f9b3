"""Forecasting and prediction jobs. Each trains on rows before a cutoff and writes evaluation metrics for later rows."""
