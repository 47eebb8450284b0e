"""Preparing text for training language models: filters, duplicates, mixes and token files.

Each module holds one operation as a function of DataFrames and a job, a
function of ``(spark, source_dir)`` that applies it to a whole source table.
"""
