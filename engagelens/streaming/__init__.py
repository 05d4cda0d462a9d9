"""Structured Streaming jobs over arriving export files.

* ``sources`` - file streams with declared schemas and bounded batches.
* ``sinks`` - exactly-once outputs: an epoch-keyed changelog for update-mode
  aggregates (with compaction) and Spark's file sink for appends.
* ``jobs`` - the streaming reports, the cleaned-table append stream and the
  latest-snapshot upsert.
"""
