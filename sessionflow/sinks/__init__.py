"""Writers: parquet tables, topic records and database tables."""
