"""Event analytics on Spark: click-stream, advertising, marketing, login,
payment and sensor jobs expressed as DataFrame operators.

Subpackages:

* ``sources``   - readers and strict line parsers that split good rows from bad.
* ``functions`` - column expressions (window bounds, time formats, hashes, tokens).
* ``operators`` - DataFrame -> DataFrame building blocks (windows, top-N,
  watermarks, interval joins, patterns, stateful folds, user extension points).
* ``plans``     - the named jobs, each ``(spark, folder) -> DataFrame``.
* ``streaming`` - Structured Streaming forms of the stateful jobs.
* ``sinks``     - topic, search-index, key-value and table writers.
"""

__all__ = ["cli", "functions", "operators", "plans", "session", "sinks", "sources", "streaming"]
