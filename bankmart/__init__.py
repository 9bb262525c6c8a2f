"""bankmart: a retail-banking warehouse and analytics library on Apache Spark.

It cleans customer, account, channel, churn and transaction extracts, loads them
into a star schema with repeatable upserts and stable surrogate keys, checks data
quality before anything is written, and reports on transaction growth,
customers, branches, channels, products and rule-based fraud signals.

Every job is a composition of DataFrame operations, so Catalyst prunes columns,
pushes filters into the Parquet scans and picks join strategies at run time.

Subpackages:

* ``functions`` -- column expressions (exact money arithmetic, bands, calendar
  parts, text coercion, business codes).
* ``operators`` -- reusable DataFrame operators (latest version per key,
  first row per key, upsert, surrogate keys, skew-safe sequence windows,
  global ranking, connected components, heavy hitters).
* ``sources`` -- readers and writers (Parquet sources, CSV, JDBC, a versioned
  table store with atomic switches).
* ``plans`` -- the business jobs: reports, cleansing pipelines, checks,
  warehouse loads and models.
* ``streaming`` -- incremental loads with Structured Streaming.
"""

__version__ = "0.1.0"
