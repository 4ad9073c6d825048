"""Data sources and sinks: tables, message logs, saved models and external services."""
