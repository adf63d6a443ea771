"""tripstack: a taxi-trip lakehouse on Spark.

Raw trip files (Parquet and CSV) land in a bucket, are enriched into a silver
trips table, and are summarised into gold daily statistics that are published
to a relational datamart. Download manifests, raw landing and monitoring
events are handled by the same library. Every step is a DataFrame or
Structured Streaming job; see README.md for the module map.
"""

__version__ = "0.1.0"
