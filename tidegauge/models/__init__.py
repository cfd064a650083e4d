"""Forecasting, scoring and segmentation models built on the activity tables."""
