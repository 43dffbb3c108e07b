"""fleetlens: tracking analytics on Spark.

Ingest and validate JSON tracking messages from a topic or log files, keep
running counts and changelogs per vehicle, group and event type, flatten
nested records, roll events up into time buckets with late-data handling,
deliver results to topics, files and outside endpoints, and generate large,
repeatable synthetic datasets from JSON templates.

All work is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
