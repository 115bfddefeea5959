"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and search.

Operators take and return DataFrames. Intermediate results are checkpointed under `spark.checkpoint.dir`, so losing
an executor reruns only its in-flight tasks. The rest of the library does not depend on this package.
"""
