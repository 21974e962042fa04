"""Readers and writers: CSV extracts, JDBC, Parquet layouts and the SQL catalog."""
