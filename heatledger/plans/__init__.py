"""End-to-end plans: loading raw tables, rebuilding the model and the daily run."""
