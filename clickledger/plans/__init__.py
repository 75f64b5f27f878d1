"""Batch jobs that read stored input, apply operators and keep output tables up to date."""
