"""Cross-series regressors and per-series seasonal forecasters."""
