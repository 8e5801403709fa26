"""feedmart: commerce reporting rebuilt from a change-event feed, on Spark.

The package turns an append-only platform feed (account versions and status
events, orders, lines, payments, lifecycle events, promos, shipments, plus a
catalogue, currencies, daily FX fixings and a one-row cutoff) into the
point-in-time state a reporting warehouse needs, builds fifteen marts on top,
and reconciles two independent derivations of those marts row for row.

Layout:

* ``sources``   - declared schemas, feed loading, Parquet sinks.
* ``functions`` - Column-level helpers: clocks, exact money, exact ratios.
* ``operators`` - DataFrame-level building blocks: cutoff visibility, FX
  calendar and as-of rates, identity resolution, order status, parity.
* ``plans``     - staging, operational snapshot, legacy extract, models,
  marts, audits, the end-to-end builds and reports.
* ``streaming`` - Structured Streaming variants of two order-grain jobs and of the marts.
"""

from feedmart.policy import Policy

__all__ = ["Policy"]
