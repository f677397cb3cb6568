"""Next-close forecasting across all symbols: datasets, models, scoring and evaluation."""
