"""kestrel: Spark-native analytics over food, sensor, post, text and media tables.

The package is a set of plain functions that take and return Spark DataFrames
or Columns.  Column names and constants are parameters; storage locations are
always passed in by the caller.

Layout
------
- ``functions``  column expressions (tokenising, tags, rounding, labels)
- ``sources``    scans and sinks (delimited text, JDBC, corpora, media, vectors)
- ``operators``  joins, aggregations and windows that make up the analyses
- ``plans``      end-to-end jobs that read the tables under a folder
- ``streaming``  Structured Streaming versions of the post and feed jobs
"""

from kestrel.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
