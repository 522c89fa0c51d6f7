"""The named analyses as functions from DataFrames to DataFrames, and SQL
statements of their results (``sql``) used to check them."""
