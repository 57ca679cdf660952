"""Declared schemas, raw-table readers, the table store, landing jobs and generators."""
