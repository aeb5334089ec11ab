"""Scoring, forecasting and segmentation models trained on transaction data."""
