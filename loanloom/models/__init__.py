"""Forecasting, scoring and segmentation models trained on account history."""
