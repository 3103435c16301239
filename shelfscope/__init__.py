"""shelfscope: retail margin, leakage, stock-health and supplier analytics on Spark.

Every operator is a function from DataFrames to a DataFrame. Jobs compose them
into one lazy plan per question, so Catalyst can prune columns, push filters
into the Parquet scans and choose join strategies from the data's real size.
"""

__version__ = "0.1.0"
