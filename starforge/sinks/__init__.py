"""Writers for Parquet tables, the Spark catalog, relational databases and landing folders."""
