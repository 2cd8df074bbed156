"""Fitted models: similarity, clustering, effects, forecasts and predictions."""
