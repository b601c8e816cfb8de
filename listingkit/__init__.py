"""listingkit: restaurant-listing preparation and search as Spark DataFrame jobs.

The package turns a master table of restaurant listings into a city-partitioned
table, answers name searches over it, normalises listings into six-field text
documents, keeps keyed document collections up to date from change logs, and runs
filtered and relevance-ranked text search, all as DataFrame plans that Spark
distributes.

Layout:

* ``functions``  column builders (number rendering, labels, tokens, search predicates)
* ``sources``    table reads, CSV ingest and export, the city split, collections
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read the input tables from a folder
* ``streaming``  Structured Streaming versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
