"""leadlake: CRM sales analytics on Spark.

Landed API responses and raw change feeds of a CRM account become relational
tables, are kept current by cursor-based replace, merge and append loads, and
are modelled as a star schema of leads, managers and pipeline stages with
reports, data-quality checks and a load audit log.

Layout:

- ``functions``: column expressions (timestamps, keys, labels, text keys).
- ``sources``: reading stored tables and landed API responses.
- ``operators``: reusable DataFrame operators (versions, joins, nested data,
  incremental state, sinks, checks, graph components, sessions).
- ``plans``: the CRM models, reports and load jobs built from the operators.
- ``streaming``: Structured Streaming versions of the loads and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
