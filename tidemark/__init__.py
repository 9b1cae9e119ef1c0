"""tidemark: clickstream, access-log, sensor and text analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
public DataFrame/SQL API, so the same code plans through Catalyst for batch
tables and (where Spark allows) for Structured Streaming inputs.
"""

__version__ = "0.1.0"
