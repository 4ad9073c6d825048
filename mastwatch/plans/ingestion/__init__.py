"""Ingestion of raw messages into stored measurements, and data quality monitoring."""
