"""Prediction, segmentation and recommendation models trained on chart data."""
