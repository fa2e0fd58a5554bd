"""Fitted models: forecasts, propensities, clusters and lifetime value."""
