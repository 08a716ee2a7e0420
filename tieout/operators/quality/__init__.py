"""Data quality checks for source data and derived models. Each returns result rows instead of failing fast."""
