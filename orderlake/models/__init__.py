"""Segmentation, forecasting, risk and recommendation models trained on curated orders."""
