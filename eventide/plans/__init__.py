"""Named jobs. Each plan is ``(spark, folder) -> DataFrame`` over the event
tables in ``folder``; the reference SQL constants beside them state the same
result in DuckDB over views named after the tables."""
