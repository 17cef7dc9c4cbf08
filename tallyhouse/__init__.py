"""tallyhouse: restaurant operations analytics on Apache Spark.

The package turns raw point-of-sale checks, item lines, kitchen order lines,
store master tables, guest feedback and HR export pages into loadable fact
tables and reports. Every job is a plain function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole pipeline.

Layout:

* ``sources``: declared schemas and readers for the raw tables and the
  JSON payloads of HR export pages.
* ``functions``: column expressions (code tables, business dates, exact
  decimal means, null-skipping text concatenation).
* ``operators``: reusable DataFrame operators (filters, lookups, keyed
  upserts, key checks, top-k, quarantine rules).
* ``plans``: end-to-end jobs (sales fact, partner scores, employee roster)
  and the reports built on them.
* ``streaming``: Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
