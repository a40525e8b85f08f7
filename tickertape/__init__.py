"""Daily price-series analytics on Spark.

The library turns company watchlists, cached daily price files and landed
vendor bar payloads into a clean daily price table, then answers four
questions over it: the best relative gain, the best compound monthly growth
in a window, the worst week-over-week return, and the end value of an
equal-weight whole-share portfolio whose leftover cash is reinvested.

Every operator takes and returns lazy DataFrames built from Spark built-in
functions, so the same code runs on a laptop or a large cluster.  The
sub-packages are:

``functions``  column expressions (strict parsing, dates, money, formatting)
``sources``    readers and writers for lists, renames, prices and payloads
``operators``  per-ticker series, returns, ranking, date ranges, portfolio
``plans``      whole reports: one list, every list, every stored request
``streaming``  Structured Streaming ingestion and request serving
``jobs``       ready-made jobs of ``(spark, data_dir)`` over the stored tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
