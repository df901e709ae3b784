"""lakeshore: Spark-native building blocks for a data lake and the marts on top of it.

The package loads operational tables, change-data topics, API pages and daily
file drops into a lake, reshapes them and builds marts. Every operator is a
plain DataFrame-to-DataFrame function (usable with ``df.transform``) or a
source/sink function, so Catalyst plans each job as a whole.

Subpackages:

- ``functions``  column expressions (parsing, hashing, time conversion, JSON)
- ``operators``  DataFrame transforms (joins, aggregates, dedup, incremental logic)
- ``sources``    readers (files, JDBC, topics, paged HTTP APIs)
- ``sinks``      writers (lake tables, versioned tables, CSV exports, topics)
- ``streaming``  change-data decoding and Structured Streaming jobs
- ``plans``      end-to-end jobs, one module per business domain
"""

__version__ = "0.1.0"
