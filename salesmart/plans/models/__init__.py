"""Forecasting and prediction models, trained only on historical data so they can be backtested."""

from datetime import date

# Models are trained on orders before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 7, 1)
