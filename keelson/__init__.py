"""keelson: warehouse analytics on workforce, customer and sales tables, built on Spark.

The library is a set of functions from DataFrames to DataFrames (``keelson.operators``),
column expressions (``keelson.functions``), typed table access and versioned table
writes (``keelson.sources``), ready-made reports and loads over the standard tables
(``keelson.plans``) and incremental loads fed by Structured Streaming
(``keelson.streaming``).
"""

__version__ = "0.1.0"
