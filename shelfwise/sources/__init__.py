"""Sources and sinks: Parquet tables, catalogue CSV files, vector TSV files."""

from shelfwise.sources.tables import read_table

__all__ = ["read_table"]
