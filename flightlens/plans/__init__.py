"""Batch jobs that compose operators into pipeline stages and write tables, models and reports to a directory."""
