"""tierflow: revenue attribution, customer value tiers and retention reporting on Spark.

The package is a set of DataFrame-to-DataFrame operators (``tierflow.operators``), readers and
writers for the exports the report consumes (``tierflow.sources``), column expressions
(``tierflow.functions``), whole jobs (``tierflow.plans``) and Structured Streaming jobs
(``tierflow.streaming``).  Every operator is expressed with built-in Spark SQL functions, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["config", "session"]
