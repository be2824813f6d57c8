"""Statistical models: fund styles, peers, forecasts and quote anomaly detection."""
