"""Preparing text corpora for language models: filtering, deduplication, mixing, tokens and vector search.

Nothing outside this subpackage imports it. Every operator takes DataFrames and
returns a DataFrame; the functions of ``(spark, data_dir)`` at the end of each
module run the operator over the whole table in a folder of Parquet tables.
"""
