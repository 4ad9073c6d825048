"""Rollups, dashboard panels and listings."""
