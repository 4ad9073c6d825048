"""Features, the anomaly model and its evaluation."""
