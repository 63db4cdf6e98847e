"""Operators for preparing language-model training data on Spark.

Tokenizing, filtering, near-duplicate detection, vector search, packing and
token files. Every operator takes and returns DataFrames; numpy and Arrow run
inside Spark tasks on bounded batches. ``queries`` holds one function of
``(spark, tables_dir)`` per operator.
"""
