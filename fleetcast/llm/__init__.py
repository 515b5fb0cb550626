"""Preparing large text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames, and a job
``(spark, source_dir)`` that applies it to a whole table of a folder holding
``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``labels.parquet``.
"""
