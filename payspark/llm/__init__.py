"""Operators for preparing text corpora: each module holds one operator on DataFrames, and
``queries`` applies them to a folder of Parquet tables."""
