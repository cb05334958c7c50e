"""eventide: event-log and stream analytics on PySpark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``eventide.sources``   - declared-schema readers, log parsing and sinks.
* ``eventide.functions`` - column expressions (tokens, epoch times, payloads, user functions).
* ``eventide.operators`` - running aggregates, windows, late data, alerts, joins and
  event-sequence patterns, all skew-safe for very hot keys.
* ``eventide.plans``     - the ready-made jobs, each a function of ``(spark, base_dir)``.
* ``eventide.streaming`` - the Structured Streaming forms of the stateful jobs.
"""

__version__ = "0.1.0"
