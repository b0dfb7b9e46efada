"""cuadre: table reconciliation and periodic-report loading on Spark.

Two families of jobs live here:

* Reconciliation compares a legacy warehouse extract with the same figures
  queried from a migrated platform, labels every pairing of rows as
  ``match``, ``missing``, ``extra`` or ``mismatch`` within an absolute
  tolerance and stores the result in partitions that are safe to rerun.
* Report loading turns wide periodic report submissions into typed cell
  facts resolved against effective-dated dimensions, gives every delivered
  file a batch id and replaces exactly the report slices it loads.

Everything is expressed with DataFrame and Spark SQL primitives so that
Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
