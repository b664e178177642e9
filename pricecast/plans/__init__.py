"""Composed jobs: inputs from raw tables, baselines, training, forecasting, reports."""
