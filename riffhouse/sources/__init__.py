"""Sources and sinks: declared schemas, Parquet tables, CSV files and JDBC."""
