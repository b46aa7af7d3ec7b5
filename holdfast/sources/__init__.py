"""Readers and writers for tables, CSV deliveries, models, baselines and the run registry."""
