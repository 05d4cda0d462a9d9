"""Video-engagement analytics on Spark.

The package turns raw trending-video exports into typed snapshot tables, engagement
metrics and ranked reports, and carries the surrounding data work: keyed joins to
viewers and their actions, data-quality counts, reproducible sampling, factor-model
recommendations and streaming versions of the main reports.

Layout:

* ``functions`` - Column expressions (parsing, tokenizing, hashing, category names).
* ``sources`` - table, CSV and Parquet readers and writers.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - ready-to-run queries and whole batch jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs over arriving export files.
"""

__version__ = "0.1.0"
