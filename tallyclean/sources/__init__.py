"""Sources and sinks: Parquet tables, the CSV export feed, stage tables, CSV and JSON files."""
