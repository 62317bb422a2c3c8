"""Preparation of text corpora: tokens, duplicates, shards, mixes, extraction and scores.

Every operator takes and returns DataFrames; each module also has a ``*_job(spark, folder)``
function that runs its operator over a folder of Parquet tables.
"""
