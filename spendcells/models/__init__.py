"""Segmentation, forecasting and recommendation models."""
