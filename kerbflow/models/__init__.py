"""Forecasting models.

Each job trains a model on the earlier data and saves it. It then reloads the model and returns
predictions alongside the actual values for the holdout set, the most recent fifth of the periods.
"""
