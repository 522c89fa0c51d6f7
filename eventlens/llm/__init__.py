"""Operators for preparing text corpora: personal data, duplicates, benchmark
leaks, fingerprints, tokens, secrets, chat formatting, languages and vectors.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables. Nothing else in the library imports this subpackage."""
