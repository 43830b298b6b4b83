"""Readers and sinks with fixed schemas."""

from bracketeer.sources.tables import read_csv_table, read_table, write_predictions_csv

__all__ = ["read_table", "read_csv_table", "write_predictions_csv"]
