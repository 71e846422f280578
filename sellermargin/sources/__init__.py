"""Reading the seller tables: declared schemas, checked loading, Parquet, JDBC, stored reports."""
