"""Table sources and sinks: typed Parquet scans, warehouse and JDBC reads, CSV graph exports."""
