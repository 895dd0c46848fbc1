"""Preparation of text corpora for training language models: filtering, de-duplication,
decontamination, annotation, sharding and packing of documents, and vector search.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables
stored as ``<data_dir>/<table>.parquet``.
"""
