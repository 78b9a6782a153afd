"""Spark-native indicator lakehouse.

Landing tables flow into versioned Bronze snapshots, conformed Silver tables and
Gold actual-versus-target scorecards and segment-gap tables.  Every step is a
lazy DataFrame transformation or a Structured Streaming query, so Catalyst plans
each table as one job and the work spreads over the cluster.

Subpackages:

* ``functions``  column expressions shared by the operators (NaN handling, code
  text, own-period lookups, ISO stamps).
* ``sources``    landing, Bronze and Silver/Gold storage: CSV and Parquet scans,
  snapshot append, latest snapshot, partition overwrite, slice replacement,
  manifest reconciliation and catalog publishing.
* ``operators``  generic DataFrame -> DataFrame operators: conforming, lookups,
  indicator arithmetic, data-quality checks and profiling.
* ``streaming``  JSON correction events: parsing, quarantine, enrichment, keyed
  upserts and the checkpointed streaming jobs.
* ``plans``      the literacy pipeline that composes the operators into the
  Silver and Gold tables, plus the named queries over them.
"""

__version__ = "0.1.0"
