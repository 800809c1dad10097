"""Event-stream analytics on Spark DataFrames.

The package turns raw message-bus records, text log lines and timed score rows
into analytics results: per-user change facts, first-seen dimensions, windowed
aggregates, top-N rankings, stream matching, changing-dimension lookups,
late-data handling and exact id-set algebra.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down as usual.

Layout:

* ``sources``   – table, line, bus and sink helpers
* ``functions`` – column expressions: JSON and line parsing, filling, formatting
* ``operators`` – reusable keyed, windowed and set operators
* ``plans``     – the batch jobs, one function per result
* ``streaming`` – the Structured Streaming forms of the continuous jobs
"""

__all__ = ["session"]

import sys as _sys

try:
    # Ship this package's functions (pandas group functions, stateful
    # processors) to Python workers by value, so executors need no copy of the
    # package on their path.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
