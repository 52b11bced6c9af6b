"""Spark-native analytics for rated film catalogues.

The package reads a film catalogue (films and their user ratings, or the raw
CSV lines of delivered files), normalises titles, years and genre lists, and
answers catalogue questions as Spark jobs: top-rated or newest films per
genre under optional filters, a reusable ratings mart with a parameterised
search function, file conversion, quarantine of unusable input, change-feed
merges and streaming refreshes.

Layout:

* ``functions``  column expressions (year, title, genre tokens, rating rules, CSV text)
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, ranking, ids)
* ``sources``    readers and writers (Parquet tables, raw lines, CSV, JDBC)
* ``plans``      end-to-end jobs; each has a ``*_job(spark, data_dir)`` entry point
* ``streaming``  Structured Streaming jobs over the rating feeds
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
