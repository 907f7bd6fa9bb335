"""adlens: advertising-log analytics and audience profiles on Apache Spark.

The package turns raw ad-serving logs into typed Parquet, reports the
request-to-spend funnel along many dimensions, tags users from their log
rows, merges the device IDs of one person with distributed connected
components, and keeps daily profiles in a day-partitioned store.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark SQL expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
