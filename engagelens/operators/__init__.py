"""``DataFrame -> DataFrame`` operators.

* ``cleaning`` - header trimming, typing, defaults, row filters.
* ``features`` - engagement, publish calendar, category names, enrichment.
* ``reports`` - ranked aggregates and per-group top-k.
* ``keywords`` - Unicode word and ASCII keyword counts.
* ``history`` - latest snapshot, daily growth and trending span per video.
* ``joins`` - viewer/action joins, category lookup, export comparisons.
* ``activity`` - per-viewer action counts.
* ``quality`` - quality counts, duplicates and row validation.
* ``approx`` - approximate quantiles and distinct counts.
* ``sampling`` - seeded and keyed samples and splits.
* ``materialize`` - even spreading, caching and checkpoints.
* ``regions`` - union of the main and regional exports.
* ``recommend`` - ALS factor model, predictions, RMSE and recommendations.
"""
