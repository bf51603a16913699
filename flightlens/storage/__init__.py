"""Storage I/O for CSV, Parquet, reports, and intermediate results in the cluster's shared directory."""
