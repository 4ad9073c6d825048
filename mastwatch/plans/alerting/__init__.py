"""Entry points for alerts, alert explanations and help desk tickets."""
