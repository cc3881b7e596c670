"""Data sources and sinks: Parquet inputs, XLSX workbooks and snapshots."""
