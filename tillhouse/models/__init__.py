"""Forecasts, scores and recommendations learned from the order history."""
