"""Ready-to-run queries and whole jobs over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame; jobs (``jobs``) run eagerly and
write their outputs. Modules group queries by the tables they start from:

* ``snapshots`` - cleaning, typing, row filters, derived columns, counts.
* ``reports`` - engagement reports and per-video history.
* ``text`` - title and document word, keyword and tag counts.
* ``regions`` - the regional export joined or combined with the main one.
* ``viewers`` - viewers and their actions.
* ``ratings`` - rating quality, the keyed split and the factor model.
* ``layout`` - sampling, repartitioning, caching, checkpoints, storage round trips.
* ``jobs`` - the whole batch jobs.

Each query's ``*_SQL`` constant restates it in plain SQL over the raw tables, for
tests that compare the two.
"""
