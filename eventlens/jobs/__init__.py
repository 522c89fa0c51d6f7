"""One (spark, tables_dir) entry point per analysis, reading the stored
Parquet tables and returning a lazy DataFrame."""
