"""Built-in queries that take ``(spark, data_dir)`` and read named Parquet tables from that directory."""
