"""Raw data ingestion and data quality checks."""
