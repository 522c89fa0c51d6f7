"""eventlens: Spark-native analytics for code-repository activity events,
a book and film catalog, and streams of tagged log lines.

The library is a set of functions from DataFrames to DataFrames, built only on
the public PySpark API. The caller owns the SparkSession and the paths.

Subpackages
-----------
schemas     fixed Spark schemas of every record the library reads or writes
sources     readers and writers: Parquet tables, JSON event lines, log files
functions   column expressions (second of minute, commit counts, years, eras,
            log-line fields)
operators   generic skew-aware building blocks: grouped measures, extremes,
            group tags joined back to rows, top-k with ties, sketches
plans       the named analyses over events, the catalog and log lines
streaming   Structured Streaming jobs with checkpointed state
jobs        one (spark, tables_dir) entry point per named analysis
"""

__version__ = "0.1.0"
