"""layerkit: reference-data ingestion, cleaning and history on Apache Spark.

The package is a set of DataFrame -> DataFrame functions grouped as:

- ``layerkit.sources``: parsers for landed files (CSV bytes, keyed JSON,
  HTML tables, ragged profile payloads) and table reads.
- ``layerkit.functions``: column expressions (trimming, padding, hashing,
  time-zone dates, infinity scrubbing).
- ``layerkit.operators``: relational building blocks (screening,
  deduplication, dense numbering, type-2 history merges, lookups, sinks).
- ``layerkit.plans``: end-to-end jobs that compose the operators over a
  folder of tables.
- ``layerkit.streaming``: Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
