"""Models trained on historical data: forecasts, sensor baselines and container clusters."""
