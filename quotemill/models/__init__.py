"""Models trained on price bars: forecasting, clustering and anomaly detection."""
