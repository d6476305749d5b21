"""Reading and writing tables: Parquet folders, CSV, dated snapshots, JDBC."""
