"""starmart: turn music-streaming activity logs and a song catalog into analysis-ready tables.

The library is built on Spark DataFrames, Spark SQL and Structured Streaming only:

* ``sources``   read the raw JSON/CSV logs, the song catalog and stored tables; stage them into typed tables.
* ``functions`` column expressions (time parts, hash keys, casts) and gapless row numbering.
* ``operators`` generic table operators: filters, deduplication and merge rules, joins, top-k,
  ordered comparisons, counts, data-quality checks and sinks.
* ``plans``     table builders (star-schema dimensions and facts, keyed lookup tables) and reports.
* ``jobs``      end-to-end batch loads that write tables.
* ``streaming`` Structured Streaming loads and continuous reports.

``starmart.queries`` exposes every job and report as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
