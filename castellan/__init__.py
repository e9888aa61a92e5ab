"""castellan: product and catalogue analytics on Spark DataFrames.

Layers:

* ``functions`` - column builders (dates, text, numeric, JSON) that stay inside
  Spark's generated code.
* ``sources`` - typed readers and writers: the Parquet tables, ``;``-separated
  text, sharded document exports and SQL ``INSERT`` dumps.
* ``operators`` - reusable DataFrame operators: histograms, skew-safe top-k,
  distributed dense numbering, two-level sessionisation, profiling and
  integrity audits, upserts.
* ``plans`` - the analytics jobs: cohort retention, A/B testing with a
  distributed bootstrap, campaign metrics, film catalogue cleaning and reports,
  social-network views and integrity checks.
* ``streaming`` - incremental versions of the daily and session jobs, built on
  Structured Streaming with restartable, idempotent table sinks.
"""

__version__ = "0.1.0"
