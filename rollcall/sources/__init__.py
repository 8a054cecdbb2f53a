"""Reading and writing: header CSV with typing, Parquet tables, JDBC, report export and the
landing-folder listing."""
