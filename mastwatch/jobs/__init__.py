"""Idempotent warehouse batch jobs. Rerunning an interrupted job does not write duplicate rows."""
