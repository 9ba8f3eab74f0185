"""foldscope: classify and summarise large collections of predicted protein structures on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  column expressions shared by every job (ids, suffixes, JSON classes, numbers).
* ``sources``    readers for whole structure files, tool TSV output, stats CSV and tar archives.
* ``sinks``      writers for exact-name report files, missing-id reports and atomically replaced tables.
* ``operators``  the relational work: hit aggregation, rendering, audit, run log, metrics, search.
* ``tool``       the batched, failure-isolating runner for the external domain-search command.
* ``plans``      whole jobs over a folder of tables, one function ``(spark, root)`` per job.
* ``streaming``  Structured Streaming versions of the jobs that follow live tool output and metrics.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (vectorised formatting, the tool runner, the search
# scorer) are shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
