"""partylake: sanctions-list feed processing and analytics on Spark.

The package turns the parsed sanctions feed (parties, identity documents,
locations, sanctions entries, relationships and the code dictionary) into
decoded, versioned and business-ready tables, and ships reusable DataFrame
operators for nested data, skewed joins, windows and incremental loads.

Layout:
  sources/    reading tables and XML, writing sinks and managed tables
  functions/  Column -> Column helpers (dates, keys, names, text, formats)
  operators/  DataFrame -> DataFrame building blocks (codes, decode, joins, ...)
  plans/      jobs: one function per query, taking (spark, base_dir)
  streaming/  incremental, late-data, change-feed and stream jobs
"""

__version__ = "0.1.0"
