"""Scoring, forecasting and recommendation models trained on the marts."""
