"""Spark-native operators for timestamped, geolocated incident records.

The package turns a raw incident feed into analysis-ready tables: typed CSV and
JSON-lines ingest, single-pass data-quality checks, cleaning with an audit,
calendar features, rule-based classification, count and rate summaries,
version-aware views of a feed that re-delivers records, spatial and time-series
reports, and idempotent loads. Every operator is a function from DataFrames to
a DataFrame built from native Spark expressions, so the same code runs on a
laptop and on a cluster.

Layout:

- ``functions``: column expressions (time parsing, text keys, exact rates, geo).
- ``sources``: readers that turn stored tables, CSV lines and log lines into
  typed DataFrames.
- ``operators``: DataFrame-to-DataFrame transformations and reports.
- ``plans``: composed batch jobs, sinks and the ``(spark, root)`` job catalog.
- ``streaming``: Structured Streaming jobs over the feed and the run logs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
