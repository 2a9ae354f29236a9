"""Sources and sinks: Parquet tables, CSV files, landed intake lines and saved model artifacts."""
