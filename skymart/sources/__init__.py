"""Table sources and sinks: Parquet directories, stores, CSV files and relational databases."""
