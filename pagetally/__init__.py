"""Page-view analytics on Spark.

Hourly page-view dumps become one table of daily views per language and title,
partitioned by day; reports answer questions over any set of days. Everything is
expressed with DataFrames, Spark SQL and Structured Streaming so Catalyst can
prune partitions and columns, push filters into Parquet and plan partial
aggregation.

Subpackages:

* ``functions`` - column expressions: line splitting, count parsing, file-name
  parsing, day labels.
* ``sources``   - readers for dump files, daily files, tables and day lists.
* ``operators`` - filters, aggregates, joins, ordering, nesting, merges.
* ``plans``     - end-to-end jobs: ingest, daily-file loads, reports, the dump
  manifest and approximate summaries.
* ``sinks``     - CSV, delimited, gzip daily files, result tables, JDBC.
* ``streaming`` - incremental roll-up and running language counts.
* ``jobs``      - one ``(spark, root)`` entry point per job over a table folder.
"""

__version__ = "0.1.0"
